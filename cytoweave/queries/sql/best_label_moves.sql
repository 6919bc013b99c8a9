WITH masses AS (
    SELECT type_a AS label, sum(w) AS mass, sum(sum(w)) OVER () AS two_m FROM typed_links GROUP BY type_a
), own AS (
    SELECT a, sum(w) AS k, sum(if(type_a = type_b, w, 0)) - k * (mass - k) / two_m AS own_fit
    FROM typed_links JOIN masses ON label = type_a GROUP BY a, mass, two_m
), moves AS (
    SELECT a AS cell_idx, type_a AS cell_type, type_b AS better_type, sum(w) - k * mass / two_m - own_fit AS gain
    FROM typed_links JOIN masses ON label = type_b JOIN own USING (a)
    WHERE type_a <> type_b GROUP BY a, type_a, type_b, k, mass, two_m, own_fit
)
SELECT * FROM moves WHERE round(gain, 6) > 0
QUALIFY row_number() OVER (PARTITION BY cell_idx ORDER BY round(gain, 6) DESC, better_type) = 1
