-- The views that the SQL definitions share: typed rows, flags, rates and parsed extracts.
WITH
datasets(dataset) AS (VALUES ('sold'), ('listing')),

stored_rows AS (
    SELECT 'sold' AS dataset, * FROM sold
    UNION ALL BY NAME
    SELECT 'listing' AS dataset, * FROM listing
),

stored_columns AS (
    SELECT 'sold' AS dataset, column_name, row_number() OVER ()::INT AS ordinal, column_type
    FROM (DESCRIBE sold)
    UNION ALL
    SELECT 'listing', column_name, row_number() OVER ()::INT, column_type FROM (DESCRIBE listing)
),

-- What a valid date and a valid number look like.
patterns(date_pattern, number_pattern) AS (VALUES (
    ' *(\d{3}[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})? *',
    ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
)),

date_columns(column_name) AS (VALUES
    ('close_date'), ('listing_contract_date'), ('purchase_contract_date'),
    ('contract_status_change_date')
),

measures(place, measure) AS (VALUES
    (1, 'close_price'), (2, 'list_price'), (3, 'original_list_price'), (4, 'living_area'),
    (5, 'lot_size_acres'), (6, 'bedrooms_total'), (7, 'bathrooms_total_integer'),
    (8, 'days_on_market'), (9, 'year_built')
),

number_columns(column_name) AS (
    SELECT measure FROM measures
    UNION ALL SELECT unnest(['lot_size_square_feet', 'latitude', 'longitude'])
),

core_columns AS (
    SELECT dataset, column_name
    FROM datasets, (
        FROM date_columns UNION ALL FROM number_columns
        UNION ALL SELECT unnest(['county_or_parish', 'city', 'postal_code', 'mls_area_major',
                                 'property_type', 'property_sub_type', 'list_office_name'])
    )
    UNION ALL SELECT 'sold', 'buyer_office_name'
),

typed_rows AS (
    SELECT dataset, listing_key, extract_month, property_type, property_sub_type, mls_status,
        county_or_parish, city, postal_code, mls_area_major, list_office_name, unparsed_address,
        buyer_office_name, public_remarks, view_yn,
        if(dataset = 'sold', close_date, listing_contract_date) AS month_date_text,
        if(isnan(COLUMNS('(_price|living_area|_acres|_feet|_market|_built)$|rooms_total')),
           NULL, COLUMNS('(_price|living_area|_acres|_feet|_market|_built)$|rooms_total')),
        if(regexp_full_match(COLUMNS('_date$'), date_pattern),
           try_cast(trim(COLUMNS('_date$')) AS TIMESTAMP), NULL),
        if(regexp_full_match(COLUMNS('itude$'), number_pattern)
               AND isfinite(try_cast(COLUMNS('itude$') AS DOUBLE)),
           try_cast(COLUMNS('itude$') AS DOUBLE), NULL)
    FROM stored_rows, patterns
),

valid_rates AS (
    SELECT try_cast(trim(observation_date) AS TIMESTAMP) AS rate_date,
        try_cast(series_value AS DOUBLE) AS rate,
        try_cast(series_value AS DECIMAL(24, 9)) AS exact_rate
    FROM weekly_rates, patterns
    WHERE regexp_full_match(observation_date, date_pattern) AND rate_date IS NOT NULL
        AND regexp_full_match(series_value, number_pattern) AND isfinite(rate)
),

monthly_rates AS (
    SELECT strftime(rate_date, '%Y-%m') AS year_month, count(*) AS n_observations,
        round_even((sum(exact_rate) * 1000)::DOUBLE / count(*), 0) / 1000 AS rate_30yr_fixed
    FROM valid_rates GROUP BY 1
),

-- The residential rows of both tables: typed, dated, enriched and flagged.
homes AS (
    SELECT *, list_filter([
        if(invalid_closeprice_flag, 'invalid_closeprice_flag', NULL),
        if(invalid_livingarea_flag, 'invalid_livingarea_flag', NULL),
        if(invalid_dom_flag, 'invalid_dom_flag', NULL),
        if(invalid_bedrooms_flag, 'invalid_bedrooms_flag', NULL),
        if(invalid_bathrooms_flag, 'invalid_bathrooms_flag', NULL),
        if(listing_after_close_flag, 'listing_after_close_flag', NULL),
        if(purchase_after_close_flag, 'purchase_after_close_flag', NULL),
        if(negative_timeline_flag, 'negative_timeline_flag', NULL),
        if(missing_coord_flag, 'missing_coord_flag', NULL),
        if(zero_coord_flag, 'zero_coord_flag', NULL),
        if(positive_longitude_flag, 'positive_longitude_flag', NULL),
        if(implausible_coord_flag, 'implausible_coord_flag', NULL)
    ], lambda name: name IS NOT NULL) AS raised
    FROM (
        SELECT *,
            if(dataset = 'sold', close_date, listing_contract_date) AS month_date,
            strftime(month_date, '%Y-%m') AS year_month,
            if(dataset = 'sold', close_price, list_price) AS price,
            if(dataset = 'sold', list_price, original_list_price) AS earlier_price,
            latitude BETWEEN 30 AND 43 AND longitude BETWEEN -125 AND -114 AS in_region,
            (close_price <= 0) IS TRUE AS invalid_closeprice_flag,
            (living_area <= 0) IS TRUE AS invalid_livingarea_flag,
            (days_on_market < 0) IS TRUE AS invalid_dom_flag,
            (bedrooms_total < 0) IS TRUE AS invalid_bedrooms_flag,
            (bathrooms_total_integer < 0) IS TRUE AS invalid_bathrooms_flag,
            (listing_contract_date > close_date) IS TRUE AS listing_after_close_flag,
            (purchase_contract_date > close_date) IS TRUE AS purchase_after_close_flag,
            (purchase_contract_date < listing_contract_date) IS TRUE AS negative_timeline_flag,
            latitude IS NULL OR longitude IS NULL AS missing_coord_flag,
            (latitude = 0 OR longitude = 0) IS TRUE AS zero_coord_flag,
            (longitude > 0) IS TRUE AS positive_longitude_flag,
            in_region IS FALSE AS implausible_coord_flag
        FROM typed_rows WHERE property_type = 'Residential'
    ) LEFT JOIN monthly_rates USING (year_month)
),
sales AS (FROM homes WHERE dataset = 'sold'),
listings AS (FROM homes WHERE dataset = 'listing'),

-- One row per home and profiled measure that it has, and the statistics of each measure.
measure_values AS (
    SELECT dataset, listing_key, extract_month, measure, v
    FROM homes UNPIVOT (v FOR measure IN (
        close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
        bathrooms_total_integer, days_on_market, year_built))
),

measure_stats AS (
    SELECT dataset, measure, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, max(v) AS max_value, quantile_cont(v, 0.25) AS q1,
        median(v) AS median_value, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM (FROM datasets, measures) LEFT JOIN measure_values USING (dataset, measure)
    GROUP BY dataset, measure
),

-- The number of values in each stored column, per extract and for residential and other rows.
column_counts AS (
    SELECT source AS dataset, extract AS extract_month, is_residential, column_name,
        count(*) AS n_rows,
        count(*) FILTER (text IS NOT NULL
            AND NOT (column_type = 'DOUBLE' AND text IN ('nan', '-nan'))) AS n_present
    FROM (
        SELECT dataset AS source, extract_month AS extract,
            (property_type = 'Residential') IS TRUE AS is_residential,
            COLUMNS(* EXCLUDE (dataset))::VARCHAR
        FROM stored_rows
    )
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (source, extract, is_residential))))
    JOIN stored_columns ON dataset = source AND column_name = name
    GROUP BY ALL
),

home_columns AS (
    SELECT dataset, column_name, ordinal,
        coalesce(sum(n_rows), 0)::BIGINT AS n_homes,
        coalesce(sum(n_present), 0)::BIGINT AS n_values,
        10 * (n_homes - n_values) > 9 * n_homes AS is_sparse,
        (dataset, column_name) IN (SELECT (dataset, column_name) FROM core_columns) AS is_core
    FROM stored_columns
    LEFT JOIN (FROM column_counts WHERE is_residential) USING (dataset, column_name)
    GROUP BY dataset, column_name, ordinal
),

-- Where quoting is broken, each line counts as a record.
archived_records AS (
    SELECT file_path, record_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT *, if(regexp_full_match(',' || record_text, '(,("([^"]|"")*"|([^,"\n][^,\n]*)?))+'),
                     [record_text], string_split(record_text, chr(10))) AS texts
        FROM extract_records
    )
),

-- The landing area: headers and records cut into fields. Broken quoting gives no fields.
csv_lines AS (
    SELECT file_path, split_part(file_path, '/', 1) AS dataset, record_id,
        if(regexp_full_match(',' || text, '(,("([^"]|"")*"|([^,"\r\n][^,\r\n]*)?))+'),
           list_transform(
               regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)),
           NULL) AS fields
    FROM (
        SELECT file_path, NULL AS record_id, regexp_replace(header_text, '^\x{FEFF}', '') AS text
        FROM extract_files
        UNION ALL
        SELECT file_path, [record_id, line_no], text FROM archived_records
        WHERE text != '' AND file_path IN (SELECT file_path FROM extract_files)
    )
    WHERE regexp_full_match(file_path, '(sold|listing)/[^/]*\.csv')
),
headers AS (FROM csv_lines WHERE record_id IS NULL),

header_columns AS (
    SELECT dataset, file_path, position, concat_ws('_', name, nullif(
        row_number() OVER (PARTITION BY file_path, name ORDER BY position) - 1, 0)) AS column_name
    FROM (SELECT *, unnest(fields) AS name, generate_subscripts(fields, 1) AS position FROM headers)
),

records AS (
    SELECT r.*, (len(r.fields) <= len(h.fields)) IS TRUE AS is_loaded,
        is_loaded AND (r.fields[list_position(h.fields, 'property_type')] = 'Residential') IS TRUE
            AS is_residential
    FROM csv_lines r JOIN headers h USING (file_path)
    WHERE r.record_id IS NOT NULL
),

-- One row per well-formed record and header column: its text, and that text parsed.
record_fields AS (
    SELECT dataset, file_path, record_id, is_residential, column_name,
        if(fields[position] IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ), NULL, fields[position]) AS text,
        if(regexp_full_match(text, date_pattern), try_cast(trim(text) AS TIMESTAMP), NULL)
            AS moment,
        if(regexp_full_match(text, number_pattern) AND isfinite(try_cast(text AS DOUBLE)),
           try_cast(text AS DOUBLE), NULL) AS number,
        if(regexp_full_match(text, '\d{1,18}'), try_cast(text AS BIGINT), NULL) AS id
    FROM records JOIN header_columns USING (dataset, file_path), patterns
    WHERE is_loaded
),

-- Each twin of the residential listings against its base column.
twin_counts AS (
    WITH cells AS (
        SELECT row_no, column_name,
            if(column_type = 'DOUBLE',
               if(text LIKE '%nan', NULL, try_cast(text AS DOUBLE) + 0)::VARCHAR, text) AS raw,
            CASE WHEN column_name LIKE 'close_date%' THEN
                     if(regexp_full_match(raw, date_pattern),
                        try_cast(trim(raw) AS TIMESTAMP)::VARCHAR, NULL)
                 WHEN column_name LIKE '%itude%' THEN
                     if(regexp_full_match(raw, number_pattern)
                            AND isfinite(try_cast(raw AS DOUBLE)),
                        (try_cast(raw AS DOUBLE) + 0)::VARCHAR, NULL)
                 ELSE raw END AS typed
        FROM (
            SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
            FROM listing WHERE property_type = 'Residential'
        ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
        JOIN (FROM stored_columns WHERE dataset = 'listing') USING (column_name), patterns
    )
    SELECT c.column_name AS twin_column, c.column_name[:-3] AS base_column,
        count(*) FILTER (twin.raw IS DISTINCT FROM base.raw) AS n_different_raw,
        count(*) FILTER (twin.typed IS DISTINCT FROM base.typed) AS n_different_typed,
        10 * (count(twin.row_no) - count(twin.typed)) > 9 * count(twin.row_no) AS is_sparse_typed
    FROM stored_columns c
    LEFT JOIN cells twin USING (column_name)
    LEFT JOIN cells base ON base.row_no = twin.row_no AND base.column_name = twin.column_name[:-3]
    WHERE c.dataset = 'listing' AND suffix(c.column_name, '_1')
    GROUP BY c.column_name
)
