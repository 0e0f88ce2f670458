WITH states AS (
    SELECT dataset, listing_key, max(close_price) AS close_price, max(list_price) AS list_price,
        max(living_area) AS living_area, max(close_date::DATE) AS close_day,
        bool_or(mls_status = 'Closed') AS is_closed
    FROM (
        FROM typed_rows WHERE listing_key IS NOT NULL
        QUALIFY extract_month = max(extract_month) OVER (PARTITION BY dataset, listing_key)
    )
    GROUP BY ALL
)
FROM (
    SELECT listing_key, unnest([
        if(l.dataset IS NULL, 'not_in_listing', NULL),
        if(s.dataset IS NULL AND l.is_closed, 'not_in_sold', NULL),
        if(s.close_price != l.close_price, 'close_price', NULL),
        if(s.list_price != l.list_price, 'list_price', NULL),
        if(s.living_area != l.living_area, 'living_area', NULL),
        if(s.close_day != l.close_day, 'close_date', NULL)
    ]) AS problem
    FROM (FROM states WHERE dataset = 'sold') s
    FULL JOIN (FROM states WHERE dataset = 'listing') l USING (listing_key)
)
WHERE problem IS NOT NULL
