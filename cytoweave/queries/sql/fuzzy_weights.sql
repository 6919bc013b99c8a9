WITH RECURSIVE owners AS (
    SELECT a, list(d) AS ds, coalesce(min(d) FILTER (d > 0), 0) AS rho, log2(count(*) + 1) AS target,
        1e-3 * sum(d) / (count(*) + 1) AS narrowest, 1e3 * max(d) AS widest
    FROM lists GROUP BY a
), bisection(a, step, low, high) AS (
    SELECT a, 0, narrowest, widest FROM owners
    UNION ALL
    SELECT a, step + 1, if(reached, low, mid), if(reached, mid, high)
    FROM (
        SELECT *, list_sum(list_transform(ds, lambda d: if(d <= rho, 1, exp((rho - d) / mid)))) >= target AS reached
        FROM (SELECT *, sqrt(low * high) AS mid FROM bisection JOIN owners USING (a) WHERE step < 60)
    )
), memberships AS (
    SELECT a, b, if(d <= rho, 1, exp((rho - d) / high)) AS m
    FROM lists JOIN owners USING (a) JOIN bisection USING (a) WHERE step = 60
), unions AS (
    SELECT a, b, sum(x) + sum(y) - sum(x) * sum(y) AS w
    FROM (SELECT a, b, m AS x, 0 AS y FROM memberships UNION ALL SELECT b, a, 0, m FROM memberships) GROUP BY ALL
)
SELECT a AS cell_idx, b AS neighbor_idx, if(w < 1e-9, 0, w) AS weight FROM unions
