WITH flags(family, names) AS (VALUES
    ('numeric', ['invalid_closeprice_flag', 'invalid_livingarea_flag', 'invalid_dom_flag',
                 'invalid_bedrooms_flag', 'invalid_bathrooms_flag']),
    ('date', ['listing_after_close_flag', 'purchase_after_close_flag', 'negative_timeline_flag']),
    ('geographic', ['missing_coord_flag', 'zero_coord_flag', 'positive_longitude_flag',
                    'out_of_state_flag', 'implausible_coord_flag'])
),
rules AS (
    SELECT dataset, rule_set, flag, family
    FROM datasets, unnest(['regional', 'two_tier']) sets(rule_set), flags, unnest(names) f(flag)
    WHERE rule_set = 'two_tier' OR flag != 'out_of_state_flag'
)
SELECT dataset, rule_set, flag, family, count(*) FILTER (
    CASE WHEN flag = 'out_of_state_flag'
         THEN latitude NOT BETWEEN 30 AND 42.5 OR longitude NOT BETWEEN -124.5 AND -114
         WHEN flag = 'implausible_coord_flag' AND rule_set = 'two_tier'
         THEN abs(latitude) > 90 OR abs(longitude) > 180
         ELSE list_contains(raised, flag) END) AS n_flagged
FROM rules LEFT JOIN homes USING (dataset)
GROUP BY ALL
