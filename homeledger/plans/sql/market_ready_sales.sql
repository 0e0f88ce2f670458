WITH cleared AS (
    SELECT listing_key, extract_month, close_date::DATE AS close_day,
        if(close_price > 0, close_price, NULL) AS close_price,
        if(original_list_price > 0, original_list_price, NULL) AS original_list_price,
        if(living_area > 0, living_area, NULL) AS living_area,
        if(days_on_market >= 0, days_on_market, NULL) AS days_on_market,
        purchase_contract_date::DATE AS signed, listing_contract_date::DATE AS listed
    FROM sales WHERE listing_key IS NOT NULL),
chosen AS (
    FROM cleared QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY
        extract_month DESC, close_price DESC, original_list_price DESC, living_area DESC,
        days_on_market DESC, close_day DESC, signed DESC, listed DESC) = 1),
fenced AS (
    SELECT listing_key, v, quantile_cont(v, [0.25, 0.75]) OVER (PARTITION BY measure) AS q
    FROM chosen
    UNPIVOT (v FOR measure IN (close_price, original_list_price, living_area, days_on_market)))
SELECT * EXCLUDE (signed, listed), close_price / living_area AS price_per_sqft,
    close_price / original_list_price AS price_ratio,
    if(signed >= listed, signed - listed, NULL)::INT AS listing_to_contract_days,
    if(close_day >= signed, close_day - signed, NULL)::INT AS contract_to_close_days,
    listing_key IN (SELECT listing_key FROM fenced
        WHERE v < q[1] - 1.5 * (q[2] - q[1]) OR v > q[2] + 1.5 * (q[2] - q[1])) AS is_outlier
FROM chosen
