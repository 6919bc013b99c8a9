SELECT sample_id, cell_type, gene_id, count(*) AS n_cells, count(*) FILTER (cnt > 0) AS n_expressing,
    sum(cnt) AS total, avg(value) AS mean_value
FROM dense JOIN genes USING (gene_idx) GROUP BY ALL HAVING total > 0
