WITH typed AS (
    SELECT cell_id, cell_type, vec FROM points JOIN cells ON barcode = cell_id WHERE cell_type IS NOT NULL
), means AS (
    SELECT p.cell_id, q.cell_type AS other, avg(list_distance(p.vec, q.vec) ** 2) AS mean_square
    FROM typed p JOIN typed q ON p.cell_id <> q.cell_id GROUP BY ALL
), sides AS (
    SELECT cell_id, cell_type, max(mean_square) FILTER (other = cell_type) AS a,
        min(mean_square) FILTER (other <> cell_type) AS b,
        first(other ORDER BY mean_square, other) FILTER (other <> cell_type) AS nearest_type
    FROM typed LEFT JOIN means USING (cell_id) GROUP BY ALL
)
SELECT cell_id, cell_type, nearest_type,
    coalesce(CASE WHEN greatest(a, b) >= 1e-9 THEN (b - a) / greatest(a, b) END, 0) AS silhouette
FROM sides
