SELECT dataset, prune_rule, column_name,
    row_number() OVER (PARTITION BY dataset, prune_rule ORDER BY ordinal)::INT AS ordinal,
    n_values AS n_present, n_homes AS n_rows
FROM home_columns, unnest(['all_sparse', 'spare_core']) rules(prune_rule)
WHERE NOT is_sparse OR (is_core AND prune_rule = 'spare_core')
