WITH widths AS (
    SELECT a AS cell, median(d * d) AS s2
    FROM (SELECT a, d FROM lists UNION ALL SELECT cell_idx, 0 FROM cells) GROUP BY a
), pairs AS (
    SELECT a, b, min(d) AS d FROM (SELECT a, b, d FROM lists UNION ALL SELECT b, a, d FROM lists) GROUP BY ALL
), kernels AS (
    SELECT a, b, x.s2 + y.s2 AS t,
        if(t = 0, (d = 0)::INT, sqrt(2 * sqrt(x.s2 * y.s2) / t) * exp(-d * d / t)) AS w
    FROM pairs JOIN widths x ON a = x.cell JOIN widths y ON b = y.cell
)
SELECT a AS cell_idx, b AS neighbor_idx, if(w < 1e-9, 0, w) AS weight FROM kernels
