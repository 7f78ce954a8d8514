-- uses: delay_flags
WITH weighted AS (
    SELECT bpuic, isodow(operating_day) AS dow, 1 + 14 * flag AS weight, unnest(range(1, 8)) AS slot
    FROM delay_flags WHERE flag IS NOT NULL
)
SELECT bpuic, list(score ORDER BY slot) AS features
FROM (SELECT bpuic, slot, sum(if(dow = slot, weight, 0))::DOUBLE AS score FROM weighted GROUP BY ALL)
GROUP BY bpuic
