SELECT *, row_number() OVER (ORDER BY year_month DESC) <= 5 AS in_last_five FROM monthly_rates
