WITH paired AS (
    SELECT measure, extract_month, v, true AS is_later FROM measure_values WHERE dataset = 'sold'
    UNION ALL
    SELECT measure, (extract_month + INTERVAL 1 MONTH)::DATE, v, false
    FROM measure_values WHERE dataset = 'sold'
)
SELECT measure, extract_month, n_values, n_previous,
    max(abs(n_through / n_values - n_previous_through / n_previous)) AS ks_distance
FROM (
    SELECT measure, extract_month,
        count(*) FILTER (is_later) OVER pair AS n_values,
        count(*) FILTER (NOT is_later) OVER pair AS n_previous,
        count(*) FILTER (is_later) OVER (pair ORDER BY v) AS n_through,
        count(*) FILTER (NOT is_later) OVER (pair ORDER BY v) AS n_previous_through
    FROM paired WINDOW pair AS (PARTITION BY measure, extract_month)
)
WHERE n_values > 0 AND n_previous > 0
GROUP BY ALL
