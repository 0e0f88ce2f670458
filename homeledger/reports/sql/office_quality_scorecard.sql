SELECT nullif(regexp_replace(trim(lower(list_office_name), ' '), ' +', ' ', 'g'), '') AS office,
    count(*) AS n_rows,
    count(*) FILTER (invalid_closeprice_flag OR invalid_livingarea_flag OR invalid_dom_flag
        OR invalid_bedrooms_flag OR invalid_bathrooms_flag) AS n_numeric,
    count(*) FILTER (listing_after_close_flag OR purchase_after_close_flag
        OR negative_timeline_flag) AS n_date,
    count(*) FILTER (missing_coord_flag OR zero_coord_flag OR positive_longitude_flag
        OR implausible_coord_flag) AS n_geographic,
    100 * count(*) FILTER (len(raised) > 0) / count(*) AS flagged_pct
FROM listings
GROUP BY office
