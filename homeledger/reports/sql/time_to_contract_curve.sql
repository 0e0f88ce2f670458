WITH outcomes AS (
    SELECT county_or_parish, floor(days_on_market)::BIGINT AS duration_days,
        purchase_contract_date IS NOT NULL AS is_contract
    FROM listings
    WHERE listing_key IS NOT NULL AND county_or_parish IS NOT NULL AND days_on_market >= 0
    QUALIFY row_number() OVER (
        PARTITION BY listing_key
        ORDER BY extract_month DESC, duration_days DESC, is_contract DESC, county_or_parish) = 1
)
SELECT *, product(1 - n_contracts / n_at_risk) OVER (
    PARTITION BY county_or_parish ORDER BY duration_days) AS share_unsold
FROM (
    SELECT county_or_parish, duration_days,
        sum(count(*)) OVER (PARTITION BY county_or_parish ORDER BY duration_days DESC)::BIGINT
            AS n_at_risk,
        count(*) FILTER (is_contract) AS n_contracts
    FROM outcomes GROUP BY county_or_parish, duration_days
)
WHERE n_contracts > 0
