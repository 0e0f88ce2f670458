WITH sides AS (
    SELECT county_or_parish, close_price, side,
        regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS office
    FROM sales UNPIVOT (name FOR side IN (list_office_name, buyer_office_name))
    WHERE county_or_parish IS NOT NULL AND office != ''
)
SELECT county_or_parish,
    row_number() OVER (PARTITION BY county_or_parish ORDER BY count(*) DESC, office)::INT
        AS office_rank,
    office, count(*) AS n_sides, count(*) FILTER (side = 'list_office_name') AS n_list_sides,
    sum(close_price) AS volume,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY county_or_parish) AS share_pct
FROM sides
GROUP BY county_or_parish, office
QUALIFY office_rank <= 10
