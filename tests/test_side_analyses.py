"""Tests for the jobs outside the five main stages, comparing full-table results with brute-force references."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cytoweave.operators.batch_correction import correct_batches
from cytoweave.operators.layout import with_layout_coordinates
from cytoweave.queries import monitoring
from tests.support import make_points_frame, collect_sorted_tuples


@pytest.fixture(scope="module")
def kept(tables):
    """Return the kept cells in list order, their dense counts, and a mask of the genes selected by residual rank."""
    cells_pdf = pd.DataFrame(
        zip(
            *tables.columns(
                "SELECT barcode, cell_idx, sample_id FROM kept ORDER BY cell_pos"
            )
        )
    )
    counts = tables.matrix(
        "dense JOIN kept USING (cell_idx)", "cnt", "cell_pos", "gene_idx"
    )[1]
    (is_selected,) = tables.columns(
        "SELECT rank <= 500 FROM residual_ranks ORDER BY gene_idx"
    )
    return (
        cells_pdf.set_axis(["cell_id", "cell_idx", "sample_id"], axis=1),
        counts,
        np.array(is_selected),
    )


def log_normalize_counts(counts):
    return np.log1p(
        1e4 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-300)
    )


def test_validation_accepts_own_results_and_rejects_unlisted_tools(spark, tables):
    verdicts = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            monitoring.validate_own_results(spark, tables.folder)
        )
    }
    (n_cells,), (n_genes,) = tables.columns(
        "SELECT count(*), (SELECT count(*) FROM matrix_genes) FROM sound"
    )
    assert (
        verdicts.pop("exact")
        == verdicts.pop("randomized")
        == ("OK", 0, 0, n_cells, n_genes, 20)
    )
    assert verdicts.pop("damaged") == ("INVALID", 1, 1, None, None, None)
    tool_by_run_id = dict(
        zip(*tables.columns("SELECT run_id::VARCHAR, attrs.tool FROM pca_outputs"))
    )
    assert verdicts.keys() == tool_by_run_id.keys()
    assert {
        tool_by_run_id[run_id]
        for run_id, verdict in verdicts.items()
        if verdict[0] == "OK"
    } - {"tool_c"} == {"tool_a"}


def test_batch_correction_removes_only_batch_effect_when_populations_differ(spark):
    rng = np.random.default_rng(0)
    in_second_batch = np.arange(2000) % 2 == 1
    in_distant_population = rng.random(2000) < np.where(in_second_batch, 0.9, 0.1)
    vectors = (
        rng.normal(size=(2000, 10))
        + np.outer(in_distant_population, np.eye(10)[0]) * 50
        + np.outer(in_second_batch, np.eye(10)[1])
    )
    points_df = make_points_frame(spark, vectors).selectExpr(
        "*", "string(cell_pos % 2) AS batch"
    )
    corrected_df = correct_batches(points_df, seed=0, n_states=8)
    corrections = (
        np.array(
            [vec for _, vec in collect_sorted_tuples(corrected_df, "cell_pos", "vec")]
        )
        - vectors
    )
    assert_allclose(corrections[0] - corrections[1], np.eye(10)[1], atol=0.35)


@pytest.mark.parametrize(
    "vectors",
    [[[1.0]], [[1.0, 2.0]] * 9, [[0.0], [0.0], [5.0]]],
    ids=["one", "copies", "two"],
)
def test_layout_coordinates_are_finite_for_degenerate_points(spark, vectors):
    coordinates = [
        vec
        for *_, vec in collect_sorted_tuples(
            with_layout_coordinates(make_points_frame(spark, vectors), seed=0)
        )
    ]
    assert np.shape(coordinates) == (len(vectors), 2) and np.isfinite(coordinates).all()
