SELECT run_id, if(n = 0, 'OK', 'INVALID') AS verdict,
    CASE WHEN n = 0 THEN 0 WHEN file_state <> 'ok' THEN 2 ELSE 1 END AS status_code, n::INT AS n_errors,
    if(n = 0, embedding.shape[1], NULL) AS n_cells, if(n = 0, loadings.shape[1], NULL) AS n_genes,
    if(n = 0, embedding.shape[2], NULL) AS n_components, if(n = 0, attrs.tool, NULL) AS tool,
    if(n = 0, attrs.tool_version, NULL) AS tool_version, if(n = 0, attrs.solver, NULL) AS solver
FROM (SELECT *, (SELECT count(*) FROM pca_errors e WHERE e.run_id = o.run_id) AS n FROM pca_outputs o)
