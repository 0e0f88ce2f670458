SELECT dataset, measure, n AS n_values, mean_value, std_value, min_value,
    q1 AS p25, median_value AS p50, q3 AS p75, max_value
FROM measure_stats
