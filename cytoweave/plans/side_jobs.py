"""Auxiliary jobs that run before, between or after the five pipeline stages."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from cytoweave.arguments import require_integer, require_number
from cytoweave.functions.scalars import strip_white_space
from cytoweave.matrix import CellMatrix
from cytoweave.operators.batch_correction import correct_batches
from cytoweave.operators.cell_filter import with_qc_status
from cytoweave.operators.doublets import compute_doublet_scores, simulate_doublets
from cytoweave.operators.joins import look_up
from cytoweave.operators.layout import with_layout_coordinates
from cytoweave.operators.normalize import log_normalize, compute_depth_metrics
from cytoweave.operators.pca import project
from cytoweave.operators.profiles import find_markers
from cytoweave.operators.reshape import subset_genes
from cytoweave.plans.parameters import Normalize, Parameters, Pca, Select
from cytoweave.plans.run import Run
from cytoweave.plans.stages import stage
from cytoweave.plans.workflow import run_from_counts
from cytoweave.sources.count_input import open_counts
from cytoweave.sources.embedding import EmbeddingText, default_labels, write_vectors
from cytoweave.sources.exports import export_lines
from cytoweave.sources.matrix_output import read_matrix
from cytoweave.sources.outputs import Draft, Output
from cytoweave.sources.pca_output import COMPONENT_PREFIX, read_model
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.scratch import materialize

DOUBLET_NEIGHBORS, DOUBLET_RECALL = 30, 0.95


@stage
def filter_job(run: Run, raw: RawCounts, n_mads: float) -> Output:
    """Export the ids of cells that pass QC to `<name>_kept.txt.gz`, and publish all `cells` in `<name>_filter`.

    Ids that would not round-trip through a file of whitespace-stripped lines are quarantined instead of exported.
    """
    require_number("n_mads", n_mads, 0)
    raw.require_counts_layer()
    depths = compute_depth_metrics(
        raw.matrix(
            _get_cells_with_samples(raw).select(
                "cell_idx", "cell_pos", "cell_id", "sample_id"
            )
        )
    )
    draft = run.draft("filter")
    draft.write("cells", with_qc_status(materialize(depths), n_mads))
    passing_cells = draft.read("cells").where("status = 'pass'")
    cell_id = col("cell_id")
    is_exportable = (cell_id == strip_white_space(cell_id)) & cell_id.rlike(
        r"\A(?!\x{FEFF})[^\n]+\z"
    )
    draft.set_aside(
        passing_cells.where(~is_exportable).select(
            "cell_id", lit("unlistable_id").alias("reason")
        )
    )
    export_lines(
        passing_cells.where(is_exportable), run.path("kept.txt.gz"), "cell_pos", cell_id
    )
    return draft.publish(n_mads=n_mads)


@stage
def correction_job(
    run: Run, text: EmbeddingText, batches: DataFrame, seed: int
) -> Output:
    """Batch-correct the embedding using `batches` (cell_id, batch) and publish it as `<name>_corrected`.

    Like the PCA stage's output, it contains typed `scores` and TSV `text` for the neighbour stage.
    """
    require_integer("seed", seed, 0)
    draft = run.draft("corrected")
    points = _extract_valid_points(draft, text).join(
        batches.select("cell_id", "batch"), "cell_id", "left"
    )
    draft.write("scores", correct_batches(materialize(points), seed))
    labels = default_labels(text.dimensions, COMPONENT_PREFIX)
    write_vectors(draft, "text", draft.read("scores"), text.dimensions, labels=labels)
    return draft.publish(seed=seed)


@stage
def layout_job(run: Run, text: EmbeddingText, seed: int) -> Output:
    """Publish `<name>_map` with each cell's x and y layout coordinates as TSV `text`, in input order."""
    require_integer("seed", seed, 0)
    draft = run.draft("map")
    write_vectors(
        draft,
        "text",
        with_layout_coordinates(_extract_valid_points(draft, text), seed),
        2,
        labels=["x", "y"],
    )
    return draft.publish(seed=seed)


@stage
def doublet_job(
    run: Run,
    counts_dir: str,
    steps: tuple[Normalize, Select, Pca],
    kept_file: str | None = None,
) -> Output:
    """Run the first three stages, then publish doublet `scores` for the non-empty cells in `<name>_doublets`.

    Scores are in kept-list order. Simulated doublets are projected with the PCA model fitted on the
    real cells and do not affect the fit.
    """
    pca_scores = run_from_counts(run, counts_dir, steps, kept_file).read("scores")
    model = read_model(run.open("loadings"))
    cells = _get_cells_with_samples(open_counts(run.spark, counts_dir))
    counts = _read_kept_counts(
        run, cells.select("cell_id", "cell_idx", "sample_id")
    ).where(size("data") > 0)
    doublets = log_normalize(simulate_doublets(counts, "sample_id", "cell_idx"))
    simulated_points = project(
        subset_genes(doublets, np.searchsorted(counts.genes.keys, model.genes.keys)),
        model,
    )
    real_points = pca_scores.join(
        counts.rows.select("cell_pos"), "cell_pos", "left_semi"
    )
    doublet_scores = compute_doublet_scores(
        real_points, simulated_points, DOUBLET_NEIGHBORS, DOUBLET_RECALL, steps[-1].seed
    )
    draft = run.draft("doublets")
    draft.write("scores", doublet_scores.orderBy("cell_pos"))
    return draft.publish()


@stage
def marker_job(
    run: Run,
    counts_dir: str,
    steps: Sequence[Parameters],
    number: int,
    kept_file: str | None = None,
) -> Output:
    """Run all five stages, then publish the top `number` marker genes per cluster as `markers` in `<name>_markers`."""
    require_integer("number", number, 1)
    labels = run_from_counts(run, counts_dir, steps, kept_file).read("text")
    draft = run.draft("markers")
    draft.write(
        "markers", find_markers(_read_kept_counts(run, labels), "cluster", number)
    )
    return draft.publish()


def _get_cells_with_samples(raw: RawCounts) -> DataFrame:
    """Return the cells, treating input without `sample_id` (e.g. Matrix Market) as one sample with a null id."""
    if "sample_id" in raw.cells.columns:
        return raw.cells
    return raw.cells.withColumn("sample_id", lit(None).cast("bigint"))


def _read_kept_counts(run: Run, annotations: DataFrame) -> CellMatrix:
    """Read the raw counts from the normalise stage's output and join `annotations` on cell_id."""
    normalized = read_matrix(run.open("normalized"))
    rows = normalized.rows.selectExpr(
        "cell_pos", "cell_id", "indices", "counts AS data"
    )
    return CellMatrix(
        look_up(rows, annotations, "cell_id", "cell_pos"), normalized.genes
    )


def _extract_valid_points(draft: Draft, text: EmbeddingText) -> DataFrame:
    points = materialize(text.points())
    draft.set_aside(text.set_aside(points).where("reason != 'header'"))
    return points
