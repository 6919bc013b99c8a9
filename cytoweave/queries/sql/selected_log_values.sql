SELECT barcode AS cell_id, gene_id, new_pos, value
FROM normalized JOIN kept USING (cell_idx) JOIN genes USING (gene_idx)
JOIN (SELECT gene, (rank() OVER (ORDER BY gene) - 1)::INT AS new_pos FROM dispersions WHERE rank <= 500)
    ON gene = gene_idx
