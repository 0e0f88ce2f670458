SELECT dataset, extract_month, column_name, n_rows, n_rows - n_present AS null_count,
    100 * null_count / n_rows AS null_pct, lag(null_pct) OVER history AS previous_null_pct,
    ((null_pct > 90) != (previous_null_pct > 90)) IS TRUE AS crossed_90pct
FROM column_counts
WHERE is_residential AND column_name != 'extract_month'
WINDOW history AS (PARTITION BY dataset, column_name ORDER BY extract_month)
