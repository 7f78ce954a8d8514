-- uses: previous_stop_forecast
WITH totals AS (
    SELECT row_number() OVER down AS point, score AS threshold,
           (sum(sum(late)) OVER down)::BIGINT AS tp, (sum(sum(1 - late)) OVER down)::BIGINT AS fp
    FROM previous_stop_forecast
    GROUP BY score
    WINDOW down AS (ORDER BY score DESC)
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM totals
