SELECT c.dataset, scope, c.column_name, ordinal,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    coalesce(sum(n_present) FILTER (scope = 'all' OR is_residential), 0)::BIGINT AS n_present,
    coalesce(sum(n_rows) FILTER (scope = 'all' OR is_residential), 0)::BIGINT AS n_rows,
    max(ordinal) OVER (PARTITION BY c.dataset) AS n_columns
FROM (SELECT *, unnest(['all', 'residential']) AS scope FROM stored_columns) c
LEFT JOIN column_counts USING (dataset, column_name)
GROUP BY c.dataset, scope, c.column_name, ordinal, column_type
