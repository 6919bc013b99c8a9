WITH axis AS (
    SELECT cell_idx, barcode, rank() OVER (ORDER BY cell_idx) - 1 AS row_no FROM cells
), dist AS (
    SELECT a AS cell_idx, count(*) AS n, list(row_no ORDER BY row_no) AS indices, list(d ORDER BY row_no) AS data
    FROM lists JOIN axis ON b = cell_idx GROUP BY a
), conn AS (
    SELECT a AS cell_idx, count(*) AS n, list(row_no ORDER BY row_no) AS indices, list(w ORDER BY row_no) AS data
    FROM links JOIN axis ON b = cell_idx GROUP BY a
)
SELECT row_no, barcode AS cell_id,
    coalesce(sum(dist.n) OVER earlier, 0)::BIGINT AS dist_start,
    coalesce(dist.indices, []) AS dist_indices, coalesce(dist.data, []) AS dist_data,
    coalesce(sum(conn.n) OVER earlier, 0)::BIGINT AS conn_start,
    coalesce(conn.indices, []) AS conn_indices, coalesce(conn.data, []) AS conn_data
FROM axis LEFT JOIN dist USING (cell_idx) LEFT JOIN conn USING (cell_idx)
WINDOW earlier AS (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
