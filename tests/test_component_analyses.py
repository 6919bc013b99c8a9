"""Tests comparing the PCA analyses on full tables against a dense reference decomposition."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cytoweave.queries import components, monitoring, streams
from tests.brute_force import principal_components
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def stored(tables):
    return tables.matrix("stored_dense", "value", "cell_pos", "gene_pos")[1]


def pivot_components(pdf, index_col, value_col):
    return pdf.pivot(index=index_col, columns="pc", values=value_col).to_numpy()


def load_selected_matrix(tables, source, value_col, ranking_table):
    gene_col = "gene" if ranking_table == "dispersions" else "gene_idx"
    filtered_source = f"{source} JOIN kept USING (cell_idx) WHERE gene_idx IN (SELECT {gene_col} FROM {ranking_table} WHERE rank <= 500)"
    return tables.matrix(filtered_source, value_col, "barcode", "gene_idx")[1]


def validate_approximate_scores(result_df, dense):
    """Check that an approximate fit has valid loadings that reproduce its scores, then return the scores."""
    pdf = result_df.toPandas()
    loadings, scores = (
        pivot_components(pdf[pdf.axis == axis], "pos", "value")
        for axis in ("gene", "cell")
    )
    assert_allclose(loadings.T @ loadings, np.eye(20), atol=1e-7)
    assert (loadings.max(axis=0) >= -loadings.min(axis=0)).all()
    assert_allclose(scores, (dense - dense.mean(axis=0)) @ loadings, atol=1e-7)
    return scores


def test_exact_scores(spark, tables, stored):
    pdf = components.pca_exact_job(spark, tables.folder).toPandas()
    assert_allclose(
        pivot_components(pdf, "cell_pos", "score"),
        principal_components(stored, 20)[2],
        atol=1e-8,
    )
    (cell_ids,) = tables.columns("SELECT cell_id FROM sound ORDER BY cell_pos")
    assert pivot_components(pdf, "cell_pos", "cell_id")[:, 0].tolist() == cell_ids


def test_loadings(spark, tables, stored):
    pdf = components.pca_loadings(spark, tables.folder).toPandas()
    assert_allclose(
        pivot_components(pdf, "gene_pos", "loading"),
        principal_components(stored, 20)[1],
        atol=1e-8,
    )


def test_variances(spark, tables, stored):
    pcs, variances, ratios, cumulative = zip(
        *collect_sorted_tuples(components.pca_variance(spark, tables.folder))
    )
    assert pcs == tuple(range(1, 51))
    assert_allclose(variances, principal_components(stored, 50)[0])
    assert_allclose(ratios, np.array(variances) / stored.var(axis=0, ddof=1).sum())
    assert_allclose(cumulative, np.cumsum(ratios))


def test_scaled_scores(spark, tables, stored):
    std_devs = stored.std(axis=0, ddof=1)
    standardised = stored / np.where(std_devs < 1e-6, np.inf, std_devs)
    pdf = components.pca_scaled(spark, tables.folder).toPandas()
    assert_allclose(
        pivot_components(pdf, "cell_pos", "score"),
        principal_components(standardised, 20)[2],
        atol=1e-8,
    )


def test_randomized_solver_is_close_to_exact(spark, tables, stored):
    scores = validate_approximate_scores(
        components.pca_randomized_job(spark, tables.folder), stored
    )
    exact_variances = principal_components(stored, 20)[0]
    approx_variances = scores.var(axis=0, ddof=1)
    assert_allclose(approx_variances, exact_variances, rtol=0.03)
    assert approx_variances.sum() >= 0.995 * exact_variances.sum()
    assert_allclose(np.corrcoef(scores.T), np.eye(20), atol=1e-7)


def test_sampled_fit_retains_most_variance(spark, tables, stored):
    scores = validate_approximate_scores(
        components.pca_sampled_fit(spark, tables.folder), stored
    )
    assert (
        scores.var(axis=0, ddof=1).sum()
        >= 0.95 * principal_components(stored, 20)[0].sum()
    )


def test_new_cells_are_projected_with_reference_model(spark, tables, stored):
    is_reference = np.array(
        tables.columns(
            "SELECT (assayed_at < '2024-03-01') IS TRUE FROM sound ORDER BY cell_pos"
        )[0]
    )
    expected = (
        stored[~is_reference] - stored[is_reference].mean(axis=0)
    ) @ principal_components(stored[is_reference], 20)[1]
    pdf = components.project_new_cells(spark, tables.folder).toPandas()
    assert_allclose(pivot_components(pdf, "cell_pos", "score"), expected, atol=1e-8)


def test_streaming_model_matches_batch_model(spark, tables, stored):
    pdf = streams.stream_incremental_pca(spark, tables.folder).toPandas()
    variances, loadings, _ = principal_components(stored, 20)
    assert_allclose(pivot_components(pdf, "gene_pos", "loading"), loadings, atol=1e-8)
    assert_allclose(
        pivot_components(pdf, "gene_pos", "gene_mean")[:, 0], stored.mean(axis=0)
    )
    assert_allclose(pivot_components(pdf, "gene_pos", "variance")[0], variances)


@pytest.mark.parametrize(
    ("analysis", "source", "value", "ranking"),
    [
        (components.residual_pca, "residuals", "r", "residual_ranks"),
    ],
)
def test_scores_from_raw_counts(spark, tables, analysis, source, value, ranking):
    expected = principal_components(
        load_selected_matrix(tables, source, value, ranking), 20
    )[2]
    assert_allclose(
        pivot_components(analysis(spark, tables.folder).toPandas(), "cell_id", "score"),
        expected,
        atol=1e-8,
    )


def test_explained_variance_is_computed_per_sample(spark, tables):
    dense = load_selected_matrix(tables, "dense", "value", "dispersions")
    sample_ids = np.array(
        tables.columns("SELECT sample_id FROM kept ORDER BY barcode")[0], dtype=object
    )
    expected = {}
    for sample_id in set(sample_ids):
        sample_matrix = dense[sample_ids == sample_id]
        if len(sample_matrix) > 1:
            total_variance = sample_matrix.var(axis=0, ddof=1).sum()
            for pc, variance in enumerate(
                principal_components(sample_matrix, min(5, len(sample_matrix) - 1))[0],
                1,
            ):
                ratio = variance / total_variance if total_variance else None
                expected[sample_id, pc] = pytest.approx(
                    (len(sample_matrix), variance, ratio), abs=1e-9
                )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            components.pca_per_sample(spark, tables.folder)
        )
    } == expected


def test_phase_log_records_end_event_for_failed_phase(spark, tables, stored):
    null_fields = (None, None, None, None)
    success_events = [
        (1, "load", "start", *null_fields),
        (2, "load", "end", *stored.shape, None, None),
        (3, "pca", "start", *null_fields),
        (4, "pca", "end", None, None, "randomized", 20),
        (5, "write", "start", *null_fields),
        (6, "write", "end", *null_fields),
    ]
    failure_events = [*success_events[:3], (4, "pca", "end", *null_fields)]
    expected = [("bad", *event) for event in failure_events] + [
        ("good", *event) for event in success_events
    ]
    assert (
        collect_sorted_tuples(monitoring.pca_phase_log(spark, tables.folder))
        == expected
    )
