-- The terms that the statements share. Only those that a statement uses are evaluated.
WITH usable AS (
    SELECT * FROM raw_counts
    WHERE layer = 'counts' AND isfinite(cnt) AND cnt > 0
        AND cell_idx IN (SELECT cell_idx FROM cells) AND gene_idx IN (SELECT gene_idx FROM genes)
), counts AS (
    SELECT cell_idx, gene_idx, sum(cnt) AS cnt, count(*) AS n_rows FROM usable GROUP BY ALL
), listed_ids AS (
    SELECT line_no, regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS cell_id
    FROM kept_lines WHERE cell_id <> ''
), kept AS (
    SELECT cells.*, first_line, row_number() OVER (ORDER BY first_line) - 1 AS cell_pos
    FROM cells JOIN (SELECT cell_id, min(line_no) AS first_line FROM listed_ids GROUP BY ALL) ON barcode = cell_id
), normalized AS (
    SELECT cell_idx, gene_idx, cnt, 1e4 * cnt / sum(cnt) OVER (PARTITION BY cell_idx) AS scaled,
        ln(1 + scaled) AS value
    FROM counts SEMI JOIN kept USING (cell_idx)
), dense AS (
    SELECT cell_idx, sample_id, cell_type, gene_idx,
        coalesce(cnt, 0) AS cnt, coalesce(scaled, 0) AS scaled, coalesce(value, 0) AS value
    FROM (SELECT cell_idx, sample_id, cell_type, unnest((SELECT list(gene_idx) FROM genes)) AS gene_idx FROM kept)
    LEFT JOIN normalized USING (cell_idx, gene_idx)
), dispersions AS (
    WITH moments AS (
        SELECT 0 AS sample_id, gene_idx AS gene, avg(scaled) AS mean, var_samp(scaled) AS variance
        FROM dense GROUP BY gene_idx
    ), binned AS (
        SELECT *,
            CASE WHEN variance / nullif(mean, 0) >= 1e-9 THEN ln(variance / mean) END AS log_dispersion,
            greatest(1, ceil((ln(1 + mean) - min(ln(1 + mean)) OVER s)
                / nullif(max(ln(1 + mean)) OVER s - min(ln(1 + mean)) OVER s, 0) * 20))::INT AS bin
        FROM moments WINDOW s AS (PARTITION BY sample_id)
    ), scored AS (
        SELECT *,
            CASE WHEN log_dispersion IS NULL THEN NULL
                WHEN count(log_dispersion) OVER b = 1 THEN 1e0
                WHEN stddev_samp(log_dispersion) OVER b >= 1e-9
                    THEN (log_dispersion - avg(log_dispersion) OVER b) / stddev_samp(log_dispersion) OVER b
            END AS score
        FROM binned WINDOW b AS (PARTITION BY sample_id, bin)
    )
    SELECT * REPLACE (CASE WHEN abs(score) < 1e-9 THEN 0e0 ELSE score END AS score),
        row_number() OVER (PARTITION BY sample_id ORDER BY round(score, 6) DESC NULLS LAST, gene)::INT AS rank
    FROM scored
), residuals AS (
    SELECT cell_idx, gene_idx, cnt,
        CASE WHEN mu > 0 THEN greatest(-bound, least(bound, (cnt - mu) / sqrt(mu + mu * mu / 100))) ELSE 0 END AS r
    FROM (
        SELECT *, sqrt((SELECT count(*) FROM kept)) AS bound,
            total * depth / nullif((SELECT sum(cnt) FROM normalized), 0) AS mu
        FROM dense
        JOIN (SELECT gene_idx, sum(cnt) AS total FROM dense GROUP BY ALL) USING (gene_idx)
        JOIN (SELECT cell_idx, sum(cnt) AS depth FROM dense GROUP BY ALL) USING (cell_idx)
    )
), residual_ranks AS (
    SELECT gene_idx, sum(cnt) AS total, var_pop(r) AS residual_variance,
        row_number() OVER (ORDER BY round(var_pop(r), 6) DESC, gene_idx)::INT AS rank
    FROM residuals GROUP BY gene_idx
), stored_genes AS (
    SELECT *, coalesce(feature_id, legacy_id, 'gene_' || gene_pos) AS gene_id FROM matrix_genes
), stored_cells AS (
    SELECT *, coalesce(try(decode(barcode)), 'cell_' || cell_pos) AS cell_id FROM matrix_cells
), stored_pairs AS (
    SELECT cell_pos, unnest(indices)::BIGINT AS gene_pos, unnest(data)::DOUBLE AS value FROM matrix_cells
), sound AS (
    SELECT cell_pos, cell_id, assayed_at FROM stored_cells
    WHERE len(indices) = len(data) AND cell_pos NOT IN (
        SELECT cell_pos FROM stored_pairs
        WHERE (gene_pos IN (SELECT gene_pos FROM matrix_genes) AND isfinite(value) AND value >= 0) IS NOT TRUE
    )
), stored AS (
    SELECT cell_pos, gene_pos, sum(value) AS value
    FROM stored_pairs SEMI JOIN sound USING (cell_pos) GROUP BY ALL HAVING sum(value) <> 0
), stored_dense AS (
    SELECT cell_pos, gene_pos, coalesce(value, 0) AS value
    FROM (SELECT cell_pos, unnest((SELECT list(gene_pos) FROM matrix_genes)) AS gene_pos FROM sound)
    LEFT JOIN stored USING (cell_pos, gene_pos)
), stored_dispersions AS (
    WITH moments AS (
        SELECT 0 AS sample_id, gene_pos AS gene, count(*) AS n_cells,
            avg(exp(value) - 1) AS mean, var_samp(exp(value) - 1) AS variance
        FROM stored_dense GROUP BY gene_pos
    ), binned AS (
        SELECT *,
            CASE WHEN variance / nullif(mean, 0) >= 1e-9 THEN ln(variance / mean) END AS log_dispersion,
            greatest(1, ceil((ln(1 + mean) - min(ln(1 + mean)) OVER s)
                / nullif(max(ln(1 + mean)) OVER s - min(ln(1 + mean)) OVER s, 0) * 20))::INT AS bin
        FROM moments WINDOW s AS (PARTITION BY sample_id)
    ), scored AS (
        SELECT *,
            CASE WHEN log_dispersion IS NULL THEN NULL
                WHEN count(log_dispersion) OVER b = 1 THEN 1e0
                WHEN stddev_samp(log_dispersion) OVER b >= 1e-9
                    THEN (log_dispersion - avg(log_dispersion) OVER b) / stddev_samp(log_dispersion) OVER b
            END AS score
        FROM binned WINDOW b AS (PARTITION BY sample_id, bin)
    )
    SELECT * REPLACE (CASE WHEN abs(score) < 1e-9 THEN 0e0 ELSE score END AS score),
        row_number() OVER (PARTITION BY sample_id ORDER BY round(score, 6) DESC NULLS LAST, gene)::INT AS rank
    FROM scored
), points AS (
    SELECT fields[1] AS cell_id, line_no, list_transform(fields[2:], lambda x: try_cast(x AS DOUBLE)) AS vec
    FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS fields FROM embedding_lines)
    WHERE len(fields) = 21 AND fields[1] NOT IN ('', 'cell_id') AND list_bool_and(list_transform(fields[2:],
        lambda x: regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)))
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_no) = 1
), lists AS (
    SELECT cell_idx AS a, neighbor_idx AS b, min(dist)::DOUBLE AS d FROM stored_distances
    WHERE a <> b AND isfinite(dist) AND dist >= 0
        AND cell_idx IN (SELECT cell_idx FROM cells) AND neighbor_idx IN (SELECT cell_idx FROM cells)
    GROUP BY ALL
), edges AS (
    SELECT least(cell_idx, neighbor_idx) AS a, greatest(cell_idx, neighbor_idx) AS b, max(weight)::DOUBLE AS w
    FROM stored_weights
    WHERE a <> b AND isfinite(weight) AND weight > 0
        AND cell_idx IN (SELECT cell_idx FROM cells) AND neighbor_idx IN (SELECT cell_idx FROM cells)
    GROUP BY ALL
), links AS (
    SELECT a, b, w FROM edges UNION ALL SELECT b, a, w FROM edges
), typed_links AS (
    SELECT a, b, w, x.cell_type AS type_a, y.cell_type AS type_b
    FROM links JOIN cells x ON a = x.cell_idx JOIN cells y ON b = y.cell_idx
    WHERE type_a IS NOT NULL AND type_b IS NOT NULL
), pca_errors AS (
    WITH readable AS (
        SELECT *, embedding.shape[2] AS k FROM pca_outputs WHERE file_state = 'ok'
    ), datasets AS (
        SELECT run_id, 'embedding' AS name, embedding IS NULL AS absent, embedding.dtype, embedding.shape, 2 AS ndim
        FROM readable
        UNION ALL SELECT run_id, 'loadings', loadings IS NULL, loadings.dtype, loadings.shape, 2 FROM readable
        UNION ALL SELECT run_id, 'variance', variance IS NULL, variance.dtype, variance.shape, 1 FROM readable
        UNION ALL SELECT run_id, 'variance_ratio', variance_ratio IS NULL, variance_ratio.dtype,
            variance_ratio.shape, 1 FROM readable
        UNION ALL SELECT run_id, 'cell_ids', cell_ids IS NULL, NULL, cell_ids.shape, 1 FROM readable
        UNION ALL SELECT run_id, 'gene_ids', gene_ids IS NULL, NULL, gene_ids.shape, 1 FROM readable
    ), checks AS (
        SELECT run_id, unnest([
            ('missing_attribute', 'format_version', attrs.format_version IS NULL),
            ('missing_attribute', 'tool', attrs.tool IS NULL),
            ('missing_attribute', 'tool_version', attrs.tool_version IS NULL),
            ('missing_attribute', 'solver', attrs.solver IS NULL),
            ('missing_attribute', 'n_components', attrs.n_components IS NULL),
            ('missing_attribute', 'random_state', attrs.random_state IS NULL),
            ('bad_attribute', 'format_version', attrs.format_version <> '1'),
            ('bad_attribute', 'tool', attrs.tool NOT IN ('tool_a', 'tool_b')),
            ('bad_attribute', 'solver', attrs.tool = 'tool_a' AND attrs.solver NOT IN ('arpack', 'randomized')
                OR attrs.tool = 'tool_b' AND attrs.solver <> 'irlba'),
            ('range', 'variance_ratio',
                len(list_filter(variance_ratio.vals, lambda x: NOT isnan(x) AND (x < 0 OR x > 1))) > 0),
            ('range', 'variance', len(list_filter(variance.vals, lambda x: x < 0)) > 0),
            ('sum', 'variance_ratio',
                list_count(variance_ratio.vals) = len(variance_ratio.vals)
                AND NOT isnan(list_sum(variance_ratio.vals)) AND list_sum(variance_ratio.vals) > 1.000001e0)
        ]) AS c FROM readable
        UNION ALL
        SELECT run_id, unnest([
            ('shape', 'loadings', loadings.shape[2] <> k),
            ('shape', 'variance', variance.shape[1] <> k),
            ('shape', 'variance_ratio', variance_ratio.shape[1] <> k),
            ('shape', 'n_components', attrs.n_components <> k),
            ('shape', 'cell_ids', cell_ids.shape[1] <> embedding.shape[1]),
            ('shape', 'gene_ids', gene_ids.shape[1] <> loadings.shape[1])
        ]) FROM readable WHERE run_id NOT IN (SELECT run_id FROM datasets WHERE absent)
    )
    SELECT run_id, 'io' AS rule, 'file' AS subject FROM pca_outputs WHERE file_state <> 'ok'
    UNION ALL SELECT run_id, c[1], c[2] FROM checks WHERE c[3]
    UNION ALL SELECT run_id, 'missing_dataset', name FROM datasets WHERE absent
    UNION ALL SELECT run_id, 'dtype', name FROM datasets WHERE dtype <> 'float64'
    UNION ALL SELECT run_id, 'ndim', name FROM datasets WHERE len(shape) <> ndim
), phases AS (
    SELECT s.run_id, s.phase, n_starts, epoch_us(e.ts) - epoch_us(started) AS micros, e.attrs
    FROM (
        SELECT run_id, phase, count(DISTINCT ts) FILTER (mark = 'start') AS n_starts,
            max(ts) FILTER (mark = 'start') AS started
        FROM phase_events WHERE mark IN ('start', 'end') GROUP BY ALL
    ) s
    LEFT JOIN phase_events e ON e.run_id = s.run_id AND e.phase = s.phase AND mark = 'end' AND e.ts >= started
    QUALIFY row_number() OVER (PARTITION BY s.run_id, s.phase ORDER BY e.ts, e.attrs NULLS LAST) = 1
)
