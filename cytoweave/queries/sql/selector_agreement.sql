SELECT n AS number_selected, count(*) FILTER (x <= n AND y <= n) AS n_shared,
    n_shared / count(*) FILTER (x <= n OR y <= n) AS jaccard,
    sum(total) FILTER (x <= n) / nullif(sum(total), 0) AS dispersion_share,
    sum(total) FILTER (y <= n) / nullif(sum(total), 0) AS residual_share
FROM (
    SELECT d.rank AS x, r.rank AS y, total, unnest([100, 200, 500, 1000, 2000]) AS n
    FROM dispersions d JOIN residual_ranks r ON gene = gene_idx
) GROUP BY n
