WITH scoped AS (
    SELECT unnest(['all', 'sample']) AS scope, unnest([NULL, sample_id]) AS sample_id, cell_type, sort_gate
    FROM cells WHERE cell_type IS NOT NULL AND sort_gate IS NOT NULL
), sized AS (
    SELECT scope, sample_id, count(*) OVER (PARTITION BY scope, sample_id)::DOUBLE AS n,
        count(*) OVER (PARTITION BY scope, sample_id, cell_type) AS a,
        count(*) OVER (PARTITION BY scope, sample_id, sort_gate) AS b,
        count(*) OVER (PARTITION BY scope, sample_id, cell_type, sort_gate) AS ab
    FROM scoped
), sums AS (
    SELECT scope, sample_id, n, sum(ab - 1) / 2 AS together, sum(a + b - 2) / 4 AS most,
        sum(a - 1) * sum(b - 1) / (2 * n * (n - 1)) AS chance,
        avg(ln(n * ab / (a * b))) AS information, avg(ln(n / a) + ln(n / b)) / 2 AS entropy
    FROM sized GROUP BY scope, sample_id, n
), scores AS (
    SELECT *, CASE WHEN n >= 2 THEN if(most = chance, 1, (together - chance) / (most - chance)) END AS x,
        CASE WHEN n >= 2 THEN if(entropy = 0, 1, information / entropy) END AS y
    FROM sums
)
SELECT scope, sample_id, n::BIGINT AS n_cells, if(abs(x) < 1e-9, 0, x) AS ari, if(abs(y) < 1e-9, 0, y) AS nmi
FROM scores
