SELECT dataset, measure, min(v) AS min_value,
    quantile_cont(v, 0.01) AS p1, quantile_cont(v, 0.05) AS p5, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
    quantile_cont(v, 0.99) AS p99, max(v) AS max_value
FROM (FROM datasets, measures) LEFT JOIN measure_values USING (dataset, measure)
GROUP BY ALL
