SELECT gene_id, mean, variance, log_dispersion, bin, score, rank, rank <= 500 AS selected
FROM dispersions JOIN genes ON gene = gene_idx
