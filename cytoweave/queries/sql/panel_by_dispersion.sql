SELECT cell_pos, gene_pos, new_pos, value
FROM stored JOIN (
    SELECT gene, (rank() OVER (ORDER BY gene) - 1)::INT AS new_pos FROM stored_dispersions WHERE rank <= 200
) ON gene = gene_pos
