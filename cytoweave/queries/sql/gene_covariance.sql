WITH vectors AS (
    SELECT gene_pos, count(*) AS n, var_samp(value) AS variance, list(centred ORDER BY cell_pos) AS centred,
        list((value <> 0)::INT::DOUBLE ORDER BY cell_pos) AS present
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY gene_pos) AS centred FROM stored_dense) GROUP BY gene_pos
), pairs AS (
    SELECT a.gene_pos AS gene_a, b.gene_pos AS gene_b,
        list_dot_product(a.centred, b.centred) / nullif(a.n - 1, 0) AS c,
        CASE WHEN least(a.variance, b.variance) >= 1e-12 THEN c / sqrt(a.variance * b.variance) END AS r,
        list_dot_product(a.present, b.present)::BIGINT AS n_both
    FROM vectors a JOIN vectors b ON a.gene_pos <= b.gene_pos
)
SELECT gene_a, gene_b, if(abs(c) < 1e-9, 0, c) AS covariance, if(abs(r) < 1e-9, 0, r) AS correlation, n_both
FROM pairs
