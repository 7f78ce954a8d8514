-- Every edge of every ring of every shape, decoded from WKB. Offsets count hexadecimal digits.
WITH RECURSIVE shapes AS (SELECT uuid, hex(wkb_geometry) AS wkb FROM geo_shapes),
cursor (uuid, pos, polygon, ring, rings_left, little, corners) AS (
    SELECT uuid, 1, 0, 0, 0, true, 0 FROM shapes
    UNION ALL
    SELECT uuid,
           pos + if(at_header, 18, 8 + 32 * amount),
           polygon + at_header::INT,
           if(at_header, 0, ring + 1),
           CASE WHEN NOT at_header THEN rings_left - 1 WHEN is_multi THEN 0 ELSE amount END,
           is_little,
           if(at_header, 0, amount)
    FROM (
        SELECT *, rings_left = 0 AS at_header,
               if(at_header, substr(wkb, pos, 2) = '01', little) AS is_little,
               substr(wkb, pos + 2, 8) IN ('06000000', '00000006') AS is_multi,
               substr(wkb, pos + if(at_header, 10, 0), 8) AS word,
               ('0x' || if(is_little, word[7:8] || word[5:6] || word[3:4] || word[1:2], word))::INT
                   AS amount
        FROM cursor JOIN shapes USING (uuid)
        WHERE pos <= length(wkb)
    )
),
rings AS (
    SELECT uuid, polygon, ring, corners,
           list_transform(
               regexp_extract_all(substr(wkb, pos - 32 * corners, 32 * corners), '.{16}'),
               lambda word: unhex(if(
                   little, array_to_string(list_reverse(regexp_extract_all(word, '..')), ''), word
               ))::BIT::DOUBLE
           ) AS xy
    FROM cursor JOIN shapes USING (uuid)
    WHERE corners > 0
)
SELECT uuid, polygon, ring,
       xy[2 * i - 1] AS x1, xy[2 * i] AS y1, xy[2 * i + 1] AS x2, xy[2 * i + 2] AS y2
FROM (SELECT *, unnest(range(1, corners)) AS i FROM rings)
