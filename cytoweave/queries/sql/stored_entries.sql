SELECT cell_pos, gene_pos, cell_id, gene_id, value
FROM stored JOIN sound USING (cell_pos) JOIN stored_genes USING (gene_pos)
