WITH classed AS (
    SELECT *,
        CASE WHEN a NOT IN (SELECT cell_idx FROM cells) OR b NOT IN (SELECT cell_idx FROM cells) THEN 'unknown'
            WHEN a = b THEN 'loop'
            WHEN v IS NULL OR NOT isfinite(v) OR v < 0 OR (graph = 'weights' AND v = 0) THEN 'bad'
            ELSE 'good'
        END AS class
    FROM (
        SELECT 'distances' AS graph, cell_idx AS a, neighbor_idx AS b, dist AS v FROM stored_distances
        UNION ALL SELECT 'weights', cell_idx, neighbor_idx, weight FROM stored_weights
    )
), pairs AS (
    SELECT graph, a, b, if(graph = 'weights', max(v), min(v)) AS v, count(*) AS n
    FROM classed WHERE class = 'good' GROUP BY graph, a, b
)
SELECT * FROM (
    SELECT graph, count(*) AS n_rows, count(*) FILTER (class = 'unknown') AS n_unknown,
        count(*) FILTER (class = 'loop') AS n_loops, count(*) FILTER (class = 'bad') AS n_bad
    FROM classed GROUP BY graph
) JOIN (
    SELECT p.graph, count(*) AS n_pairs, sum(p.n - 1)::BIGINT AS n_repeats,
        count(*) FILTER (q.v IS NULL) AS n_one_way, count(*) FILTER (q.v <> p.v) AS n_unequal,
        (SELECT count(*) FROM cells) - count(DISTINCT p.a) AS n_empty
    FROM pairs p LEFT JOIN pairs q ON p.graph = q.graph AND p.a = q.b AND p.b = q.a GROUP BY p.graph
) USING (graph)
