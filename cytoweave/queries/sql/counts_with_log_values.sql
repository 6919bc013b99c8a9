SELECT barcode AS cell_id, gene_id, cnt, value
FROM normalized JOIN kept USING (cell_idx) JOIN genes USING (gene_idx)
