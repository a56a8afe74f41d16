-- Line count, total and mean amount by month, company, business area and phase.
SELECT month, company, business_area, phase,
       count(*)::BIGINT AS row_count, sum(amount) AS total, avg(amount) AS mean
FROM silver_snapshot
GROUP BY ALL
