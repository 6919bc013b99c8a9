SELECT row_number() OVER (ORDER BY gene_pos, cell_pos) - 1 AS entry_no, gene_pos, cell_no, value
FROM stored JOIN (SELECT cell_pos, rank() OVER (ORDER BY cell_pos) - 1 AS cell_no FROM sound) USING (cell_pos)
