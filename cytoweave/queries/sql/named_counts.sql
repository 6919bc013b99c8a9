SELECT barcode AS cell_id, gene_id, cnt, n_rows
FROM counts JOIN cells USING (cell_idx) JOIN genes USING (gene_idx)
