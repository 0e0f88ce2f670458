WITH spells AS (
    SELECT min(county_or_parish) AS county, min(listing_contract_date)::DATE AS first_day,
        least(min(purchase_contract_date), min(close_date), min(contract_status_change_date)
            FILTER (mls_status IN ('Expired', 'Withdrawn', 'Canceled')))::DATE AS end_day
    FROM (
        FROM listings WHERE listing_key IS NOT NULL AND county_or_parish IS NOT NULL
        QUALIFY extract_month = max(extract_month) OVER (PARTITION BY listing_key)
    )
    GROUP BY listing_key
)
SELECT county AS county_or_parish, month_end, count(*) AS n_active,
    avg(month_end - first_day) AS mean_age_days,
    count(*) / (
        SELECT nullif(count(*), 0) FROM sales s
        WHERE s.county_or_parish = county AND last_day(close_date) = month_end
    ) AS months_of_supply
FROM spells,
    (SELECT last_day(DATE '2024-01-01' + to_months(i::INT)) AS month_end FROM range(27) steps(i))
WHERE first_day <= month_end AND (month_end < end_day) IS NOT FALSE
GROUP BY county, month_end
