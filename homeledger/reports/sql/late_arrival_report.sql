SELECT dataset, year_month, datediff('month', month_date::DATE, extract_month)::INT AS months_late,
    count(*) AS n_rows,
    100 * sum(count(*)) OVER (PARTITION BY dataset, year_month ORDER BY months_late)
        / sum(count(*)) OVER (PARTITION BY dataset, year_month) AS cumulative_pct
FROM homes
WHERE month_date IS NOT NULL
GROUP BY dataset, year_month, months_late
