SELECT cell_pos, list(value ORDER BY gene_pos) AS vec, (count(*) FILTER (value <> 0))::INT AS n_nonzero
FROM stored_dense JOIN stored_dispersions ON gene = gene_pos WHERE rank <= 200 GROUP BY cell_pos
