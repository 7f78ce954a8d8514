-- uses: late_roc_pr_curve, late_threshold_sweep
WITH slices AS (
    SELECT (fpr - lag(fpr, 1, 0) OVER down) * (tpr + lag(tpr, 1, 0) OVER down) / 2 AS roc,
           (tpr - lag(tpr, 1, 0) OVER down)
               * ("precision" + coalesce(lag("precision") OVER down, "precision")) / 2 AS pr
    FROM late_roc_pr_curve
    WHERE tpr + fpr IS NOT NULL
    WINDOW down AS (ORDER BY point)
)
SELECT tp + fp + fn + tn AS n_rows,
       (SELECT sum(roc) FROM slices) AS auc_roc, (SELECT sum(pr) FROM slices) AS auc_pr,
       weighted_recall AS accuracy,
       ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / nullif(n_rows, 0) AS weighted_f1
FROM late_threshold_sweep
WHERE threshold = 0.5
