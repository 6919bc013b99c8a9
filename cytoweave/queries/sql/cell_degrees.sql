SELECT cell_idx,
    (SELECT count(*) FROM links WHERE a = cell_idx) AS degree,
    (SELECT coalesce(sum(w), 0) FROM links WHERE a = cell_idx) AS strength,
    (SELECT count(*) FROM lists WHERE b = cell_idx) AS listed_by,
    (SELECT count(*) FROM lists p JOIN lists q ON p.a = q.b AND p.b = q.a WHERE p.a = cell_idx) AS n_mutual
FROM cells
