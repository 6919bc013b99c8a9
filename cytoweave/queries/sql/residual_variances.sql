SELECT gene_id, total, residual_variance, rank, rank <= 500 AS selected
FROM residual_ranks JOIN genes USING (gene_idx)
