WITH runs AS (
    SELECT cell_idx, list(place ORDER BY place) AS indices, list(cnt ORDER BY place) AS data, count(*) AS n
    FROM counts JOIN (SELECT gene_idx, (rank() OVER (ORDER BY gene_idx) - 1)::INT AS place FROM genes) USING (gene_idx)
    GROUP BY cell_idx
)
SELECT cell_pos, barcode AS cell_id,
    (sum(coalesce(n, 0)) OVER (ORDER BY cell_pos) - coalesce(n, 0))::BIGINT AS first_entry,
    coalesce(indices, []) AS indices, coalesce(data, []) AS data
FROM kept LEFT JOIN runs USING (cell_idx)
