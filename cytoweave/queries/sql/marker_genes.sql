WITH sides AS (
    SELECT tested AS cell_type, gene_idx,
        count(*) FILTER (inside) AS n_in, count(*) FILTER (NOT inside) AS n_out,
        avg(value) FILTER (inside) AS mean_in, avg(value) FILTER (NOT inside) AS mean_out,
        sqrt(var_samp(value) FILTER (inside) / n_in + var_samp(value) FILTER (NOT inside) / n_out) AS error,
        avg((cnt > 0)::INT) FILTER (inside) AS share_in
    FROM (
        SELECT gene_idx, cnt, value, tested, tested = cell_type AS inside
        FROM (SELECT *, unnest((SELECT list(DISTINCT cell_type) FROM kept)) AS tested FROM dense)
    ) GROUP BY 1, 2
), tests AS (
    SELECT *, (mean_in - mean_out) / error AS t FROM sides
    WHERE n_in >= 2 AND n_out >= 2 AND error > 1e-6 AND mean_in - mean_out > 1e-6
)
SELECT cell_type, row_number() OVER (PARTITION BY cell_type ORDER BY round(t, 6) DESC, gene_idx)::INT AS rank,
    gene_id, t, mean_in, mean_out, share_in
FROM tests JOIN genes USING (gene_idx) QUALIFY rank <= 25
