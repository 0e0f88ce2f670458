WITH located AS (
    SELECT listing_key, close_date::DATE AS close_day, close_price, latitude, longitude
    FROM sales
    WHERE listing_key IS NOT NULL AND close_date IS NOT NULL AND close_price > 0 AND in_region
    QUALIFY row_number() OVER (
        PARTITION BY listing_key
        ORDER BY (extract_month, close_day, close_price, latitude, longitude) DESC) = 1
),
pairs AS (
    SELECT s.listing_key, c.listing_key AS comp_key,
        round(2 * 6371000 * asin(sqrt(
            pow(sin(radians(c.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(c.latitude))
                * pow(sin(radians(c.longitude - s.longitude) / 2), 2))))::INT AS distance_m,
        c.close_price AS comp_price
    FROM located s JOIN located c ON c.latitude BETWEEN s.latitude - 0.03 AND s.latitude + 0.03
    WHERE s.close_day - c.close_day BETWEEN 1 AND 180
)
SELECT listing_key,
    row_number() OVER (PARTITION BY listing_key ORDER BY distance_m, comp_key)::INT AS comp_rank,
    comp_key, distance_m, comp_price
FROM pairs
WHERE distance_m <= 3000
QUALIFY comp_rank <= 5
