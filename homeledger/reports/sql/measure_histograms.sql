WITH layouts AS (
    SELECT *, max_value - min_value AS span,
        if(span = 0, 1, ceil(greatest(
            log2(n) + 1, least(2 * sqrt(n), span * cbrt(n) / nullif(2 * (q3 - q1), 0))
        )))::INT AS n_bins
    FROM measure_stats WHERE n > 0
),
filled AS (
    SELECT dataset, measure,
        if(span = 0, 1, least(n_bins, floor((v - min_value) * n_bins / span) + 1))::INT AS bin_no,
        count(*) AS n_in_bin
    FROM measure_values JOIN layouts USING (dataset, measure) GROUP BY ALL
)
SELECT dataset, measure, bin_no,
    if(span = 0, min_value - 0.5, min_value + (bin_no - 1) * span / n_bins) AS bin_lo,
    if(span = 0, min_value + 0.5, min_value + bin_no * span / n_bins) AS bin_hi,
    coalesce(n_in_bin, 0) AS n_values, n_values / (n * (bin_hi - bin_lo)) AS density, mean_value
FROM (SELECT *, unnest(generate_series(1, n_bins))::INT AS bin_no FROM layouts)
LEFT JOIN filled USING (dataset, measure, bin_no)
