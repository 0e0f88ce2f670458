SELECT dataset, coalesce(array_to_string(raised, ','), '') AS flags, len(raised)::INT AS n_flags,
    count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS pct
FROM homes
GROUP BY dataset, raised
