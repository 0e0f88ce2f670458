SELECT dataset, column_name, n_homes - n_values AS null_count,
    100 * null_count / nullif(n_homes, 0) AS null_pct, is_sparse AS gt_90pct_missing,
    row_number() OVER (PARTITION BY dataset ORDER BY n_values, column_name)::INT AS report_rank
FROM home_columns
