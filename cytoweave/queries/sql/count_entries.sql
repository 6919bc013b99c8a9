SELECT barcode AS cell_id, gene_id, cnt FROM counts JOIN cells USING (cell_idx) JOIN genes USING (gene_idx)
