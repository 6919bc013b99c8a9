WITH ballots AS (
    WITH moments AS (
        SELECT sample_id, gene_idx AS gene, avg(scaled) AS mean, var_samp(scaled) AS variance
        FROM dense GROUP BY 1, 2 HAVING count(*) >= 2
    ), binned AS (
        SELECT *,
            CASE WHEN variance / nullif(mean, 0) >= 1e-9 THEN ln(variance / mean) END AS log_dispersion,
            greatest(1, ceil((ln(1 + mean) - min(ln(1 + mean)) OVER s)
                / nullif(max(ln(1 + mean)) OVER s - min(ln(1 + mean)) OVER s, 0) * 20))::INT AS bin
        FROM moments WINDOW s AS (PARTITION BY sample_id)
    ), scored AS (
        SELECT *,
            CASE WHEN log_dispersion IS NULL THEN NULL
                WHEN count(log_dispersion) OVER b = 1 THEN 1e0
                WHEN stddev_samp(log_dispersion) OVER b >= 1e-9
                    THEN (log_dispersion - avg(log_dispersion) OVER b) / stddev_samp(log_dispersion) OVER b
            END AS score
        FROM binned WINDOW b AS (PARTITION BY sample_id, bin)
    )
    SELECT * REPLACE (CASE WHEN abs(score) < 1e-9 THEN 0e0 ELSE score END AS score),
        row_number() OVER (PARTITION BY sample_id ORDER BY round(score, 6) DESC NULLS LAST, gene)::INT AS rank
    FROM scored
), tally AS (
    SELECT gene_id, gene_idx, count(rank) AS votes, avg(rank) AS mean_rank
    FROM genes LEFT JOIN (SELECT * FROM ballots WHERE score IS NOT NULL AND rank <= 500) ON gene = gene_idx
    GROUP BY ALL
)
SELECT gene_id, votes, mean_rank, row_number() OVER (ORDER BY votes DESC, mean_rank, gene_idx)::INT AS rank,
    rank <= 500 AS selected
FROM tally
