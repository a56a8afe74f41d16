SELECT company, month, b1_total, b2_total, f1_total, other_total,
       b2_total - b1_total AS b1_to_b2, f1_total - b2_total AS b2_to_f1
FROM (
    SELECT company, month,
           sum(amount) FILTER (phase = 'B1') AS b1_total,
           sum(amount) FILTER (phase = 'B2') AS b2_total,
           sum(amount) FILTER (phase = 'F1') AS f1_total,
           sum(amount) FILTER (phase IS NULL OR phase NOT IN ('B1', 'B2', 'F1')) AS other_total
    FROM silver_snapshot
    GROUP BY company, month
)
