WITH coordinates AS (
    SELECT cell_type, unnest(range(20)) AS dim, unnest(vec) AS x FROM points JOIN cells ON barcode = cell_id
    WHERE cell_type IS NOT NULL AND captured_at < '2024-03-01'
), centres AS (
    SELECT cell_type, list(mean ORDER BY dim) AS centre
    FROM (SELECT cell_type, dim, avg(x) AS mean FROM coordinates GROUP BY ALL) GROUP BY ALL
), nearest AS (
    SELECT *, (SELECT min({d: list_distance(vec, centre), type: cell_type}) FROM centres) AS best FROM points
)
SELECT cell_id, line_no, best.type AS assigned_type, if(best.d < 1e-9, 0, best.d) AS distance FROM nearest
