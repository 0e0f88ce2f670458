SELECT dataset, measure, count(*) FILTER (v < 0) AS n_negative, count(*) FILTER (v = 0) AS n_zero,
    min(v) AS min_value, max(v) AS max_value
FROM (FROM datasets, measures) LEFT JOIN measure_values USING (dataset, measure)
GROUP BY ALL
