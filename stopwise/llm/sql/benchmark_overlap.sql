-- Every window of every item is looked up at every place of every document.
WITH document_words AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM item_words
), document_windows AS (
    SELECT serial, place, ahead[1 : width] AS passage
    FROM (
        SELECT serial, place,
            list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
    ), (SELECT DISTINCT width FROM item_words)
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT serial, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM document_windows JOIN item_windows USING (passage)
    ) GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN hits USING (serial)
