WITH RECURSIVE cut AS (
    SELECT * FROM (SELECT *, unnest([3, 5, 10, 15]) AS k FROM lists)
    QUALIFY row_number() OVER (PARTITION BY k, a ORDER BY d, b) < k
), steps AS (
    SELECT k, a, b, count(*) AS n FROM (SELECT k, a, b FROM cut UNION ALL SELECT k, b, a FROM cut) GROUP BY ALL
), reach(k, root, node) AS (
    SELECT k, a, a FROM (SELECT cell_idx AS a, unnest([3, 5, 10, 15]) AS k FROM cells)
    ANTI JOIN (SELECT * FROM steps WHERE b < a) USING (k, a)
    UNION
    SELECT reach.k, root, b FROM reach JOIN steps ON a = node AND reach.k = steps.k WHERE b > root
), sizes AS (
    SELECT k, count(*) AS size FROM (SELECT k, node, min(root) AS root FROM reach GROUP BY ALL) GROUP BY k, root
)
SELECT k AS n_neighbors, n_edges, n_mutual, mean_distance, max_listed_by, n_components, largest
FROM (SELECT k, count(*) AS n_components, max(size) AS largest FROM sizes GROUP BY k)
JOIN (SELECT k, count(*) AS n_edges, count(*) FILTER (n = 2) AS n_mutual FROM steps WHERE a < b GROUP BY k) USING (k)
JOIN (SELECT k, avg(d) AS mean_distance FROM cut GROUP BY k) USING (k)
JOIN (SELECT k, max(n) AS max_listed_by FROM (SELECT k, count(*) AS n FROM cut GROUP BY k, b) GROUP BY k) USING (k)
