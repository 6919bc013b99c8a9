SELECT attrs.tool AS tool, coalesce(e.rule, 'valid') AS rule, count(DISTINCT run_id) AS n_files,
    count(e.rule) AS n_errors, min(run_id) AS first_run_id
FROM pca_outputs LEFT JOIN pca_errors e USING (run_id) GROUP BY 1, 2
