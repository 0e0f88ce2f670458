WITH grid AS (
    SELECT dataset, measure, n, std_value * pow(n, -0.2) AS h, point_no::INT AS point_no,
        min_value + (point_no - 1) * (max_value - min_value) / 199 AS x
    FROM measure_stats, generate_series(1, 200) points(point_no)
    WHERE min_value < max_value
)
SELECT dataset, measure, point_no, x, if(estimate < 1e-30, 0, estimate) AS density
FROM (
    SELECT dataset, measure, point_no, x,
        sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS estimate
    FROM grid JOIN measure_values USING (dataset, measure)
    GROUP BY dataset, measure, point_no, x, n, h
)
