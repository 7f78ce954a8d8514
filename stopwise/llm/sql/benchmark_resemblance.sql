-- Importance weights of hashed words. DuckDB has no crc32, so it is folded over each distinct word's bytes.
WITH words AS (
    SELECT doc_id, in_corpus, word, count(*) AS n
    FROM (
        SELECT doc_id, in_corpus, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
        FROM (SELECT doc_id, true AS in_corpus, text FROM documents
            UNION ALL SELECT NULL, false, text FROM benchmark)
    )
    GROUP BY ALL
), spelled AS (
    SELECT word,
        list_transform(regexp_extract_all(hex(word), '..'), lambda pair: ('0x' || pair)::BIGINT) AS bytes
    FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        flatten(list_transform(bytes, lambda byte: list_transform(range(8), lambda i: (byte >> i) & 1))),
        lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
        4294967295::BIGINT)) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, sum(if(in_corpus, n, 0))::DOUBLE AS s, sum(if(in_corpus, 0, n))::DOUBLE AS t
    FROM words JOIN buckets USING (word)
    GROUP BY ALL
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT
            AS gain
    FROM counts
), weights AS (
    SELECT doc_id, sum(n) AS features, sum(n * gain) AS gained
    FROM words JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE in_corpus
    GROUP BY ALL
), scored AS (
    SELECT doc_id, coalesce(features, 0)::BIGINT AS n_features, coalesce(gained, 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
        count(*) FILTER (n_features >= 20) OVER () // 10 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= drawn, place, NULL) AS rank FROM ranked
