SELECT barcode AS cell_id, gene_id, cell_pos, value
FROM normalized JOIN kept USING (cell_idx) JOIN genes USING (gene_idx)
