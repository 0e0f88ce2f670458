SELECT dataset, listing_key, month_date_text AS date_text, year_month,
    CASE WHEN month_date_text IS NULL THEN 'missing_date'
         WHEN month_date IS NULL THEN 'invalid_date'
         WHEN year_month > (SELECT min(year_month) FROM monthly_rates)
             AND year_month < (SELECT max(year_month) FROM monthly_rates) THEN 'gap_in_series'
         ELSE 'outside_series' END AS reason
FROM homes
WHERE rate_30yr_fixed IS NULL
