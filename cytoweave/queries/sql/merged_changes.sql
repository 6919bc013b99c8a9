WITH entries AS (
    SELECT cell_idx, gene_idx, sum(cnt) AS total, sum(cnt) FILTER (counted_at < '2024-03-01') AS earlier,
        count(*) FILTER ((counted_at < '2024-03-01') IS NOT TRUE) AS n_later
    FROM usable GROUP BY ALL
)
SELECT barcode AS cell_id, gene_id,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN n_later > 0 THEN 'update' ELSE 'rescale' END AS change,
    ln(1 + 1e4 * earlier / sum(earlier) OVER c) AS old_value, ln(1 + 1e4 * total / sum(total) OVER c) AS new_value
FROM entries JOIN kept USING (cell_idx) JOIN genes USING (gene_idx)
WINDOW c AS (PARTITION BY cell_idx) QUALIFY sum(n_later) OVER c > 0
