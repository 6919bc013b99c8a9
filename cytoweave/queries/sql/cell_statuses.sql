WITH depths AS (
    SELECT cell_idx, barcode, cells.sample_id, coalesce(sum(cnt), 0) AS depth, count(cnt) AS n_genes
    FROM cells LEFT JOIN counts USING (cell_idx) GROUP BY 1, 2, 3
), measures AS (
    SELECT cell_idx, sample_id, unnest([0, 1]) AS measure, unnest([ln(1 + depth), ln(1 + n_genes)]) AS value
    FROM depths WHERE depth > 0
), offsets AS (
    SELECT *, value - median(value) OVER (PARTITION BY sample_id, measure) AS off FROM measures
), outliers AS (
    SELECT cell_idx, off, median(abs(off)) OVER (PARTITION BY sample_id, measure) AS mad
    FROM offsets QUALIFY mad >= 1e-9 AND abs(off) > 5 * mad + 1e-9
)
SELECT barcode AS cell_id, sample_id, depth, n_genes,
    CASE WHEN depth = 0 THEN 'empty' WHEN min(off) < 0 THEN 'low' WHEN min(off) > 0 THEN 'high' ELSE 'pass' END AS status
FROM depths LEFT JOIN outliers USING (cell_idx) GROUP BY 1, 2, 3, 4
