SELECT dataset, property_type, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS pct,
    if(property_type IS NULL, NULL, row_number() OVER (
        PARTITION BY dataset, property_type IS NULL ORDER BY count(*) DESC, property_type
    ))::INT AS chart_rank
FROM stored_rows
GROUP BY dataset, property_type
