WITH strengths AS (SELECT type_a AS label, sum(w) AS k FROM typed_links GROUP BY ALL)
SELECT low AS type_a, high AS type_b, n_edges, weight,
    x.k * y.k / (if(low = high, 4, 2) * sum(weight) OVER ()) AS expected
FROM (
    SELECT least(type_a, type_b) AS low, greatest(type_a, type_b) AS high, count(*) AS n_edges, sum(w) AS weight
    FROM typed_links WHERE a < b GROUP BY ALL
) JOIN strengths x ON low = x.label JOIN strengths y ON high = y.label
