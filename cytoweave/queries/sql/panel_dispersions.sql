SELECT gene AS gene_pos, n_cells, mean, variance, score, rank <= 200 AS selected FROM stored_dispersions
