SELECT dataset, basis,
    if(basis = 'all_rows', count(extract_month), count(price = earlier_price)) AS n_base,
    100 * count(*) FILTER (price > earlier_price) / nullif(n_base, 0) AS above_pct,
    100 * count(*) FILTER (price < earlier_price) / nullif(n_base, 0) AS below_pct,
    100 * count(*) FILTER (price = earlier_price) / nullif(n_base, 0) AS at_pct
FROM (SELECT dataset, unnest(['both_present', 'all_rows']) AS basis FROM datasets)
LEFT JOIN homes USING (dataset)
GROUP BY dataset, basis
