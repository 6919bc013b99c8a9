SELECT axis, pos, id, origin, count(*) OVER (PARTITION BY axis, id) > 1 AS is_repeated, name, feature_type, genome
FROM (
    SELECT 'gene' AS axis, gene_pos AS pos, gene_id AS id,
        CASE WHEN feature_id IS NOT NULL THEN 'feature_id' WHEN legacy_id IS NOT NULL THEN 'legacy_id'
            ELSE 'position' END AS origin,
        gene_id AS name, 'Gene Expression' AS feature_type, '' AS genome
    FROM stored_genes
    UNION ALL
    SELECT 'cell', cell_pos, cell_id, if(try(decode(barcode)) IS NULL, 'position', 'barcode'), NULL, NULL, NULL
    FROM stored_cells
)
