-- uses: previous_stop_forecast
WITH counts AS (
    SELECT threshold,
           count(*) FILTER (score >= threshold AND late = 1) AS tp,
           count(*) FILTER (score >= threshold AND late = 0) AS fp,
           count(*) FILTER (score < threshold AND late = 1) AS fn,
           count(*) FILTER (score < threshold AND late = 0) AS tn
    FROM (SELECT unnest([0.3, 0.5, 0.7])::DOUBLE AS threshold)
    LEFT JOIN previous_stop_forecast ON true
    GROUP BY threshold
)
SELECT *,
       ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1))
           / nullif(tp + fp + fn + tn, 0) AS weighted_precision,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS weighted_recall
FROM counts
