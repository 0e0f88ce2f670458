SELECT dataset, n_homes AS rows_before, n_homes AS rows_after, count(*)::INT AS columns_before,
    (count(*) FILTER (fate = 'kept') + 12)::INT AS columns_after,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (fate = 'sparse'), '')
        AS dropped_sparse,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (fate = 'twin'), '')
        AS dropped_twins
FROM (
    SELECT *,
        CASE WHEN coalesce(is_sparse_typed, is_sparse) AND NOT is_core THEN 'sparse'
             WHEN n_different_typed = 0 THEN 'twin'
             ELSE 'kept' END AS fate
    FROM home_columns LEFT JOIN twin_counts ON twin_column = column_name
)
GROUP BY dataset, n_homes
