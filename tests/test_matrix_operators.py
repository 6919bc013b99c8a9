"""Tests for normalization, gene selection and PCA on small matrices against dense reference results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, expr, lit, when

from cytoweave.functions import sparse
from cytoweave.operators import covariance, moments, pca
from cytoweave.operators.dispersion import (
    rank_counts,
    rank_log_values,
    rank_sums,
    expm1_gene_sums,
)
from cytoweave.operators.gene_stats import merge_gene_sums
from cytoweave.operators.normalize import log_normalize
from cytoweave.operators.reshape import (
    to_gene_major_entries,
    from_dense_rows,
    compute_gene_offsets,
    subset_genes,
    to_dense_rows,
)
from cytoweave.sources.pca_output import read_model, build_variance_df, write_model
from tests.brute_force import principal_components
from tests.support import make_cell_matrix, collect_sorted_tuples


@pytest.fixture(scope="module")
def counts():
    """Return counts for three populations, with an empty cell, an unexpressed gene and one large outlier."""
    rng = np.random.default_rng(3)
    dense = rng.poisson(rng.gamma(0.4, 2, (3, 120))[rng.integers(0, 3, 90)]).astype(
        float
    )
    dense[5], dense[:, 7], dense[9, 11] = 0, 0, 5000
    return dense


def collect_dense_array(matrix):
    return np.array(
        [
            vec
            for _, vec in collect_sorted_tuples(
                to_dense_rows(matrix), "cell_pos", "vec"
            )
        ]
    )


def test_log_normalize_scales_to_target_depth_regardless_of_input_depth(spark, counts):
    values = collect_dense_array(log_normalize(make_cell_matrix(spark, counts)))
    assert_allclose(np.expm1(values).sum(axis=1), np.where(counts.any(axis=1), 1e4, 0))
    assert_allclose(
        collect_dense_array(log_normalize(make_cell_matrix(spark, 2 * counts))), values
    )


def test_reshaping_preserves_values(spark, counts):
    matrix = make_cell_matrix(spark, counts)
    assert_allclose(
        collect_dense_array(subset_genes(matrix, [11, 0, 7])), counts[:, [0, 7, 11]]
    )
    assert collect_sorted_tuples(
        from_dense_rows(to_dense_rows(matrix), matrix.genes).rows
    ) == collect_sorted_tuples(matrix.rows)

    entries, (genes, cells) = to_gene_major_entries(matrix), np.nonzero(counts.T)
    expected = list(zip(range(len(genes)), genes, cells, counts[cells, genes]))
    assert (
        collect_sorted_tuples(entries, "entry_no", "gene_no", "cell_no", "value")
        == expected
    )
    offsets = collect_sorted_tuples(
        compute_gene_offsets(entries, matrix.genes), "gene_no", "first_entry"
    )
    assert offsets == list(enumerate(np.searchsorted(genes, range(120))))


def test_dispersion_with_constant_genes_singleton_bins_and_ties(spark):
    gene_cases = {
        "never seen": ([0, 0, 0, 0], None, 4),
        "constant": ([3, 3, 3, 3], None, 5),
        "calm": ([2, 4, 2, 4], -(0.5**0.5), 3),
        "wild": ([0, 6, 0, 6], 0.5**0.5, 2),
        "twin": ([0, 60, 0, 60], None, 6),
        "other twin": ([60, 0, 60, 0], None, 7),
        "alone in its bin": ([900, 1100, 900, 1100], 1.0, 1),
    }
    ranked = rank_log_values(
        make_cell_matrix(
            spark, np.log1p([values for values, *_ in gene_cases.values()]).T
        )
    )
    actual = [
        row[1:] for row in collect_sorted_tuples(ranked, "gene_no", "score", "rank")
    ]
    assert actual == [
        pytest.approx((score, rank)) for _, score, rank in gene_cases.values()
    ]


@pytest.mark.parametrize("unit_variance", [False, True])
@pytest.mark.parametrize("dense_genes", [4096, 10], ids=["one pass", "iterated"])
def test_exact_pca_matches_reference_below_and_above_dense_gene_limit(
    spark, counts, monkeypatch, unit_variance, dense_genes
):
    monkeypatch.setattr(pca, "MAX_DENSE_GENES", dense_genes)
    values = np.log1p(counts)
    matrix = make_cell_matrix(spark, values)
    std_devs = values.std(axis=0, ddof=1)
    model = pca.fit_pca(matrix, 4, unit_variance=unit_variance)
    divisors = np.where(unit_variance & (std_devs > 0), std_devs, 1)
    variances, loadings, scores = principal_components(values / divisors, 4)
    assert_allclose(model.variances, variances)
    assert_allclose(model.loadings, loadings, atol=1e-7)
    assert_allclose(
        [vec for *_, vec in collect_sorted_tuples(pca.project(matrix, model))],
        scores,
        atol=1e-6,
    )


def test_seeded_randomized_solver_is_independent_of_partitioning(spark, counts):
    matrices = [
        make_cell_matrix(spark, np.log1p(counts), partitions) for partitions in (1, 6)
    ]
    first, second = (
        pca.fit_pca(matrix, 3, solver="randomized", seed=5) for matrix in matrices
    )
    assert_allclose(first.loadings, second.loadings, atol=1e-9)


@pytest.mark.parametrize("solver", ["exact", "randomized"])
def test_pca_rejects_too_many_components_and_handles_zero_variance(spark, solver):
    matrix = make_cell_matrix(spark, np.ones((3, 60)))
    with pytest.raises(pca.TooManyComponents):
        pca.fit_pca(matrix.where(lit(True)), 3, solver=solver)
    model = pca.fit_pca(matrix, 2, solver=solver)
    assert_allclose(model.loadings.T @ model.loadings, np.eye(2), atol=1e-12)
    assert collect_sorted_tuples(build_variance_df(spark, model)) == [
        (1, 0.0, None, None),
        (2, 0.0, None, None),
    ]


def test_saved_model_reproduces_scores_and_rejects_mismatched_genes(spark, run, counts):
    matrix = make_cell_matrix(spark, counts)
    draft = run.draft("loadings")
    model = pca.fit_pca(matrix, 2, unit_variance=True)
    write_model(draft, model)
    loaded_model = read_model(draft.publish())
    scores = [
        [vec for *_, vec in collect_sorted_tuples(pca.project(matrix, pca_model))]
        for pca_model in (loaded_model, model)
    ]
    assert_allclose(*scores, atol=1e-12)
    with pytest.raises(ValueError, match="genes"):
        pca.project(subset_genes(matrix, range(5)), loaded_model)


def test_fit_on_sample_selects_same_cells_regardless_of_partitioning(spark, counts):
    fits = [
        pca.fit_on_sample(make_cell_matrix(spark, counts, partitions), 2, 0.5, seed=1)
        for partitions in (1, 5)
    ]
    sampled_cells = [
        [pos for (pos,) in collect_sorted_tuples(sample.rows, "cell_pos")]
        for _, sample in fits
    ]
    assert sampled_cells[0] == sampled_cells[1] and 25 < len(sampled_cells[0]) < 65
    assert_allclose(
        fits[0][0].loadings,
        principal_components(counts[sampled_cells[0]], 2)[1],
        atol=1e-9,
    )
    assert_allclose(fits[0][0].means, counts.mean(axis=0))


@pytest.mark.parametrize(
    "speedup", [1000, 0], ids=["dense products", "sparse products"]
)
def test_covariance_across_multiple_panels_matches_numpy(
    spark, counts, monkeypatch, speedup
):
    monkeypatch.setattr(moments, "PANEL_VALUES", 120 * 50)
    monkeypatch.setattr(moments, "TILE_VALUES", 50)
    monkeypatch.setattr(sparse, "DENSE_SPEEDUP", speedup)
    a, b, covariances, correlations, n_both = zip(
        *collect_sorted_tuples(
            covariance.pairwise_covariance(make_cell_matrix(spark, counts))
        )
    )
    expressed = (counts > 0).astype(int)
    assert np.array_equal((a, b), np.triu_indices(120))
    assert_allclose(covariances, np.cov(counts.T)[a, b], atol=1e-9)
    assert_allclose(n_both, (expressed.T @ expressed)[a, b])
    assert [value is None for value in correlations] == [
        not expressed[:, pair].any(axis=0).all() for pair in zip(a, b)
    ]


@pytest.mark.parametrize("dense_genes", [4096, 10], ids=["side by side", "one by one"])
def test_skewed_group_is_aggregated_in_slices(spark, counts, monkeypatch, dense_genes):
    monkeypatch.setattr(pca, "MAX_DENSE_GENES", dense_genes)
    monkeypatch.setattr(covariance, "SLICE_CELLS", 10)
    matrix = make_cell_matrix(spark, counts)
    grouped = matrix.rows.withColumn(
        "lot", when(col("cell_pos") == 0, 1).when(col("cell_pos") < 3, 2)
    )
    actual = collect_sorted_tuples(
        covariance.spectrum_by_group(matrix.with_rows(grouped), "lot", 2)
    )
    assert [row[:3] for row in actual] == [(None, 1, 87), (None, 2, 87), (2, 1, 2)]
    expected = [
        *principal_components(counts[3:], 2)[0],
        *principal_components(counts[1:3], 1)[0],
    ]
    assert_allclose([row[3] for row in actual], expected)


def test_large_constant_genes_have_no_dispersion_and_no_correlation(spark):
    varying = np.random.default_rng(0).gamma(2, 1, (7000, 3))
    matrix = make_cell_matrix(
        spark,
        np.column_stack([np.full((7000, 3), [9.21034, 9.1, 8.7654321]), varying]),
        partitions=7,
    )
    batch_sums = [
        expm1_gene_sums(matrix.where(expr(predicate)))
        for predicate in ("cell_pos < 1234", "cell_pos >= 1234")
    ]
    for ranked in (
        rank_log_values(matrix),
        rank_sums(merge_gene_sums(batch_sums[0].union(batch_sums[1])), matrix.genes),
    ):
        assert [
            score is None
            for _, score in collect_sorted_tuples(ranked, "gene_no", "score")
        ] == [True] * 3 + [False] * 3
        assert_allclose(
            [row[1] for row in collect_sorted_tuples(ranked, "gene_no", "variance")][
                3:
            ],
            np.expm1(varying).var(0, ddof=1),
        )
    pairs = collect_sorted_tuples(covariance.pairwise_covariance(matrix))
    assert {row[2:4] for row in pairs if row[0] < 3} == {(0.0, None)}
    assert_allclose(
        [row[3] for row in pairs if row[0] >= 3],
        np.corrcoef(varying.T)[np.triu_indices(3)],
    )
    assert pca.fit_pca(matrix, 2, unit_variance=True).scales[:3].tolist() == [0, 0, 0]


def test_exact_pca_on_wide_sparse_matrix_avoids_densifying_and_ignores_seed(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse, "to_dense", None)
    rng = np.random.default_rng(0)
    dense = rng.gamma(2, 1, (30, 5000)) * (rng.random((30, 5000)) < 0.02)
    matrix = make_cell_matrix(spark, dense)
    first, second = (pca.fit_pca(matrix, 3, seed=seed) for seed in (0, 1))
    _, loadings, scores = principal_components(dense, 3)
    assert_allclose(first.loadings, loadings, atol=1e-8)
    assert_allclose(first.loadings, second.loadings, atol=1e-12)
    assert_allclose(
        [vec for *_, vec in collect_sorted_tuples(pca.project(matrix, first))],
        scores,
        atol=1e-7,
    )
