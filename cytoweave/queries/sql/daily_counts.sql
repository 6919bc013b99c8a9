SELECT counted_at::DATE AS day, sample_id, count(*) AS n_rows,
    count(*) FILTER (is_usable IS NOT TRUE) AS n_unusable, coalesce(sum(cnt) FILTER (is_usable), 0) AS molecules
FROM (
    SELECT *, isfinite(cnt) AND cnt > 0 AND cell_idx IN (SELECT cell_idx FROM cells)
        AND gene_idx IN (SELECT gene_idx FROM genes) AS is_usable
    FROM raw_counts WHERE layer = 'counts'
) GROUP BY 1, 2
