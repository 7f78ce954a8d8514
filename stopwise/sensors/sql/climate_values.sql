SELECT split_part(cell.header, '.', 1) AS sensor_unit_id, split_part(cell.header, '.', 2) AS measure,
       measured_at, cell.reading AS reading
FROM (SELECT measured_at, unnest(cells) AS cell FROM temp_humidity)
WHERE NOT isnan(cell.reading) AND regexp_full_match(cell.header, '[^.]+[.](temperature|humidity)')
