SELECT file_path, first_file, count(*) AS n_records
FROM (
    SELECT file_path, min(file_path) OVER (PARTITION BY dataset, text) AS first_file
    FROM archived_records JOIN (SELECT file_path, dataset FROM headers) USING (file_path)
    WHERE text != ''
)
WHERE file_path != first_file
GROUP BY ALL
