SELECT dataset, count(extract_month) AS n_rows, n_rows - count(rate_30yr_fixed) AS n_unmatched,
    100 * n_unmatched / nullif(n_rows, 0) AS unmatched_pct,
    min(year_month) AS min_month, max(year_month) AS max_month
FROM datasets LEFT JOIN homes USING (dataset)
GROUP BY dataset
