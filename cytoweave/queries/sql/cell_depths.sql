SELECT barcode AS cell_id, cell_idx IN (SELECT cell_idx FROM kept) AS kept,
    coalesce(sum(cnt), 0) AS depth, count(cnt) AS n_genes,
    1e4 / sum(cnt) AS scale_factor, max(cnt) / sum(cnt) AS top_share
FROM cells LEFT JOIN counts USING (cell_idx) GROUP BY cell_idx, barcode
