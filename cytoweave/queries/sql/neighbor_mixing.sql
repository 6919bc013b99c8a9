WITH listed AS (
    SELECT a, x.cell_type = y.cell_type AS alike, y.batch
    FROM lists JOIN cells x ON a = x.cell_idx JOIN cells y ON b = y.cell_idx
), shares AS (
    SELECT a, count(*) / sum(count(*)) OVER (PARTITION BY a) AS p FROM listed WHERE batch IS NOT NULL GROUP BY a, batch
)
SELECT a AS cell_idx, count(*) AS n_neighbors, avg(alike::INT) AS type_purity,
    (SELECT 1 / sum(p * p) FROM shares WHERE shares.a = listed.a) AS batch_diversity
FROM listed GROUP BY a
