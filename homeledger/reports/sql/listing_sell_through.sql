SELECT strftime(listing_day, '%Y-%m') AS year_month, count(*) AS n_listings,
    count(duration) AS n_sold, count(*) FILTER (duration <= 90) AS n_sold_in_90_days,
    100 * n_sold / n_listings AS sell_through_pct, median(duration) AS median_days_to_close
FROM (
    SELECT listing_day, (
        SELECT min(close_date::DATE - listing_day) FROM sales s
        WHERE s.listing_key = l.listing_key AND close_date::DATE >= listing_day
    ) AS duration
    FROM (
        SELECT listing_key, min(listing_contract_date::DATE) AS listing_day FROM listings GROUP BY 1
    ) l
    WHERE listing_key IS NOT NULL AND listing_day IS NOT NULL
)
GROUP BY year_month
