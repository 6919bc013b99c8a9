WITH RECURSIVE inner_links AS (
    SELECT a, b FROM typed_links WHERE type_a = type_b
), reach(root, node) AS (
    SELECT cell_idx, cell_idx FROM cells WHERE cell_idx NOT IN (SELECT a FROM inner_links WHERE b < a)
    UNION
    SELECT root, b FROM reach JOIN inner_links ON a = node WHERE b > root
), members AS (
    SELECT barcode, cell_type, count(*) OVER piece AS size, min(barcode) OVER piece AS least_barcode
    FROM (SELECT node, min(root) AS root FROM reach GROUP BY node) JOIN cells ON node = cell_idx
    WINDOW piece AS (PARTITION BY root)
)
SELECT barcode AS cell_id, cell_type, (dense_rank() OVER (ORDER BY size DESC, least_barcode) - 1)::VARCHAR AS cluster,
    size
FROM members
