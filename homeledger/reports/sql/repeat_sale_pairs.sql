SELECT *, lag(close_day) OVER home AS previous_day, lag(close_price) OVER home AS previous_price,
    (close_day - previous_day)::INT AS days_held,
    100 * (close_price / previous_price - 1) AS change_pct
FROM (
    SELECT left(postal_code, 5) AS postal_code,
        regexp_replace(trim(lower(unparsed_address), ' '), ' +', ' ', 'g') AS address,
        close_date::DATE AS close_day, max(close_price) AS close_price
    FROM sales
    WHERE close_date IS NOT NULL AND close_price > 0 AND postal_code IS NOT NULL AND address != ''
    GROUP BY 1, 2, 3
)
WINDOW home AS (PARTITION BY postal_code, address ORDER BY close_day)
QUALIFY previous_day IS NOT NULL
