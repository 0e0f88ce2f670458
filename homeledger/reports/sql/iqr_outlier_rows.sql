SELECT dataset, listing_key, measure, v AS measure_value, if(v < lower_bound, 'low', 'high') AS side
FROM measure_values JOIN measure_stats USING (dataset, measure)
WHERE v < lower_bound OR v > upper_bound
