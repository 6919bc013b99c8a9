WITH RECURSIVE reach(root, node) AS (
    SELECT cell_idx, cell_idx FROM cells WHERE cell_idx NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT root, b FROM reach JOIN links ON a = node WHERE b > root
)
SELECT node AS cell_idx, min(root) AS component, count(*) OVER (PARTITION BY min(root)) AS size
FROM reach GROUP BY node
