SELECT run_id, phase, n_starts,
    CASE WHEN n_starts = 0 THEN 'no_start' WHEN micros IS NULL THEN 'open' ELSE 'done' END AS status, micros
FROM phases
