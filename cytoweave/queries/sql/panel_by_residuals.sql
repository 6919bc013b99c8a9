WITH aligned AS (
    SELECT cell_idx, gene_idx, coalesce(cnt, 0) AS cnt
    FROM (
        SELECT cell_idx, unnest((SELECT list(gene_idx) FROM genes SEMI JOIN stored_genes USING (gene_id))) AS gene_idx
        FROM cells WHERE barcode IN (SELECT cell_id FROM sound)
    ) LEFT JOIN counts USING (cell_idx, gene_idx)
), expected AS (
    SELECT *, sqrt(count(*) OVER (PARTITION BY gene_idx)) AS bound,
        sum(cnt) OVER (PARTITION BY gene_idx) * sum(cnt) OVER (PARTITION BY cell_idx) / sum(cnt) OVER () AS mu
    FROM aligned
), scores AS (
    SELECT gene_id,
        var_pop(if(mu > 0, greatest(-bound, least(bound, (cnt - mu) / sqrt(mu + mu * mu / 100))), 0)) AS score
    FROM expected JOIN genes USING (gene_idx) GROUP BY gene_id
), chosen AS (
    SELECT gene_pos FROM stored_genes LEFT JOIN scores USING (gene_id)
    ORDER BY round(score, 6) DESC NULLS LAST, gene_pos LIMIT 200
)
SELECT cell_pos, gene_pos, new_pos, value
FROM stored JOIN (SELECT gene_pos, (rank() OVER (ORDER BY gene_pos) - 1)::INT AS new_pos FROM chosen) USING (gene_pos)
