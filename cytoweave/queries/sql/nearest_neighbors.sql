SELECT p.cell_id,
    row_number() OVER (PARTITION BY p.line_no ORDER BY list_distance(p.vec, q.vec), q.line_no)::INT AS rank,
    q.cell_id AS neighbor_id, list_distance(p.vec, q.vec) AS distance
FROM points p JOIN points q ON p.line_no <> q.line_no QUALIFY rank <= 14
