SELECT cell_pos, gene_pos, coalesce(cnt, 0) AS cnt, value
FROM stored_dense
JOIN sound USING (cell_pos) JOIN cells ON barcode = cell_id
JOIN stored_genes USING (gene_pos) JOIN genes USING (gene_id)
LEFT JOIN counts USING (cell_idx, gene_idx)
WHERE cnt > 0 OR value > 0
