SELECT run_id, rule, subject FROM pca_errors
