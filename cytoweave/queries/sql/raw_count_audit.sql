SELECT sample_id,
    CASE WHEN layer IS DISTINCT FROM 'counts' THEN 'other_layer'
        WHEN cell_idx NOT IN (SELECT cell_idx FROM cells) THEN 'unknown_cell'
        WHEN gene_idx IS NULL OR gene_idx NOT IN (SELECT gene_idx FROM genes) THEN 'unknown_gene'
        WHEN cnt IS NULL OR NOT isfinite(cnt) OR cnt < 0 THEN 'bad_value'
        WHEN cnt = 0 THEN 'zero'
        ELSE 'usable'
    END AS status,
    count(*) AS n_rows, count(DISTINCT cell_idx) AS n_cells,
    count(*) - count(DISTINCT (cell_idx, gene_idx)) AS n_repeats
FROM raw_counts GROUP BY 1, 2
