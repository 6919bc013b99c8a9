WITH members AS (
    SELECT labelling, cell_idx, coalesce('label ' || label, 'cell ' || cell_idx) AS grp
    FROM (
        SELECT cell_idx, unnest(['cell_type', 'sort_gate', 'batch']) AS labelling,
            unnest([cell_type, sort_gate, batch]) AS label
        FROM cells
    )
), weights AS (
    SELECT x.labelling, x.grp, sum(w) AS k, sum(if(x.grp = y.grp, w / 2, 0)) AS inside
    FROM links JOIN members x ON a = x.cell_idx JOIN members y ON b = y.cell_idx AND x.labelling = y.labelling
    GROUP BY ALL
), sums AS (
    SELECT labelling, s, coalesce(k, 0) AS k, coalesce(inside, 0) AS inside, (SELECT sum(w) FROM edges) AS m
    FROM (SELECT labelling, grp, count(*) AS s FROM members GROUP BY ALL) LEFT JOIN weights USING (labelling, grp)
)
SELECT labelling, count(*) AS n_groups, sum(inside / m - (k / (2 * m)) ** 2) AS modularity,
    sum(inside / m - 0.5 * (k / (2 * m)) ** 2) AS rb, sum(inside - 1e-2 * s * (s - 1) / 2) AS cpm
FROM sums GROUP BY labelling
