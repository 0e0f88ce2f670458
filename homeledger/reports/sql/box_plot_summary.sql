SELECT dataset, measure, least(q1, min(v) FILTER (v >= lower_bound)) AS whisker_lo,
    q1, median_value, q3, greatest(q3, max(v) FILTER (v <= upper_bound)) AS whisker_hi,
    count(*) FILTER (v < lower_bound OR v > upper_bound) AS n_fliers
FROM measure_stats LEFT JOIN measure_values USING (dataset, measure)
GROUP BY dataset, measure, q1, median_value, q3
