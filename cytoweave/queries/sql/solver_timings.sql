WITH ends AS (
    SELECT run_id, phase, micros, if(json_valid(attrs), attrs, NULL) AS attrs FROM phases WHERE micros IS NOT NULL
), sizes AS (
    SELECT run_id, length(attrs ->> 'n_cells')::INT AS size_class FROM ends
    WHERE phase = 'load' AND regexp_full_match(json_extract(attrs, 'n_cells')::VARCHAR, '[1-9][0-9]*')
)
SELECT if(json_type(attrs, 'solver') = 'VARCHAR', attrs ->> 'solver', NULL) AS solver, size_class,
    count(*) AS n_runs, median(micros / 1e6) AS median_seconds, max(micros / 1e6) AS max_seconds
FROM ends LEFT JOIN sizes USING (run_id) WHERE phase = 'pca' GROUP BY 1, 2
