"""The five pipeline stages. Each can run independently on the previous stage's output or on external tables.

A stage publishes its output only after all writes complete. Rejected input rows are quarantined in the
`set_aside` table of the same output, each with its rejection reason.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cytoweave import __version__
from cytoweave.matrix import CellMatrix
from cytoweave.operators import dispersion, validation
from cytoweave.operators.alignment import rank_on_raw_counts, unmatched
from cytoweave.operators.clusters import cluster_cells
from cytoweave.operators.edges import to_bidirectional_edges
from cytoweave.operators.gene_stats import top_genes
from cytoweave.operators.neighbors import search_neighbors
from cytoweave.operators.normalize import log_normalize
from cytoweave.operators.pca import SOLVERS, PcaModel, fit_pca, project
from cytoweave.operators.reshape import subset_genes
from cytoweave.operators.residuals import rank_by_residuals
from cytoweave.operators.weights import WEIGHT_FUNCTIONS
from cytoweave.plans.parameters import Cluster, Neighbors, Normalize, Pca, Select
from cytoweave.plans.run import PhaseLog, Run
from cytoweave.session import run_concurrently
from cytoweave.sources.embedding import EmbeddingText, default_labels, write_vectors
from cytoweave.sources.kept_cells import (
    reindex_in_list_order,
    select_kept_cells,
    classify_lines,
)
from cytoweave.sources.matrix_output import write_matrix
from cytoweave.sources.outputs import Draft, Output
from cytoweave.sources.pca_output import (
    COMPONENT_PREFIX,
    describe_result,
    build_descriptions_df,
    write_model,
)
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.scratch import materialize, scratch_scope
from cytoweave.sources.stored_matrix import StoredMatrix

TOOL = "cytoweave"
OWN_TOOL_SOLVERS = {TOOL: SOLVERS}


def stage(job: Callable[..., Output]) -> Callable[..., Output]:
    """Decorate a job so that its intermediate tables are cleaned up when it exits."""

    @wraps(job)
    def wrapper(run: Run, *args, **kwargs) -> Output:
        with scratch_scope(run.spark):
            return job(run, *args, **kwargs)

    return wrapper


@stage
def normalize_stage(
    run: Run, raw: RawCounts, kept_lines: DataFrame, parameters: Normalize
) -> Output:
    """Log-normalise the cells on the kept list and publish them, in list order, as `<name>_normalized`.

    Unknown and duplicate ids on the list are quarantined.
    """
    raw.require_counts_layer()
    kept_cells = materialize(
        select_kept_cells(kept_lines, raw.cells.select("cell_idx", "cell_id"))
    )
    draft = run.draft("normalized")

    def write_normalized_matrix() -> None:
        counts = raw.matrix(
            reindex_in_list_order(kept_cells).select("cell_idx", "cell_pos", "cell_id")
        )
        write_matrix(
            draft, log_normalize(counts.with_rows(counts.rows.drop("cell_idx")))
        )

    def quarantine_rejected_lines() -> None:
        rejected_lines = classify_lines(kept_lines, kept_cells).where(
            "status != 'kept'"
        )
        draft.set_aside(
            rejected_lines.selectExpr("line_no", "cell_id", "status AS reason")
        )

    run_concurrently(run.spark, write_normalized_matrix, quarantine_rejected_lines)
    return draft.publish(**run.recipe(parameters))


@stage
def select_stage(
    run: Run,
    source: CellMatrix | StoredMatrix,
    parameters: Select,
    raw: RawCounts | None = None,
) -> Output:
    """Publish `<name>_normalized_selected` with all cells, the most variable genes and the full gene `ranking`.

    Pearson residuals require raw counts. These are matched by id from `raw`, and ids missing from `raw` are
    reported in the `unmatched` table. A matrix from the normalise stage includes counts and does not need `raw`.
    """
    parameters.require_genes(len(source.genes))
    matrix = get_valid_matrix(source)
    needs_counts = parameters.flavor == "pearson_residuals"
    if needs_counts and raw is not None:
        raw.require_counts_layer()
    elif needs_counts and "counts" not in matrix.rows.columns:
        raise ValueError("selection by residuals needs the raw counts")
    draft = run.draft("normalized_selected")

    def rank_genes() -> DataFrame:
        if not needs_counts:
            return dispersion.rank_log_values(matrix)
        return (
            rank_by_residuals(matrix.with_data(col("counts")))
            if raw is None
            else rank_on_raw_counts(matrix, raw)
        )

    def write_selection() -> None:
        draft.write(
            "ranking",
            rank_genes().select("gene_no", "gene_key", "gene_id", "score", "rank"),
        )
        write_matrix(
            draft,
            subset_genes(
                matrix, top_genes(draft.read("ranking"), parameters.number_selected)
            ),
        )

    def write_reports() -> None:
        _quarantine_invalid_rows(draft, source)
        if needs_counts and raw is not None:
            draft.set_aside(unmatched(matrix, raw), table="unmatched")

    run_concurrently(run.spark, write_selection, write_reports)
    return draft.publish(**run.recipe(parameters))


@stage
def pca_stage(run: Run, source: CellMatrix | StoredMatrix, parameters: Pca) -> Output:
    """Run PCA, publish `<name>_loadings` and `<name>_pcas`, and log phase events to `<name>_phases`.

    Both outputs contain their matrix as TSV `text`. `<name>_loadings` also stores the model and its
    variances; `<name>_pcas` stores the typed `scores` and the run attributes. Neither is published
    unless the written data passes validation.
    """
    phase_log = PhaseLog(run)
    with phase_log.phase("load") as metrics:
        matrix = (
            source.sound().materialized()
            if isinstance(source, StoredMatrix)
            else source
        )
        metrics.update(n_cells=matrix.count_cells(), n_genes=len(matrix.genes))

    with phase_log.phase("pca") as metrics:
        model = fit_pca(
            matrix,
            parameters.n_components,
            solver=parameters.solver,
            seed=parameters.seed,
            unit_variance=parameters.unit_variance,
        )
        metrics.update(solver=parameters.solver, n_components=parameters.n_components)

    with phase_log.phase("write"):
        scores_draft = run.draft("pcas")
        _quarantine_invalid_rows(scores_draft, source)
        return _publish_pca(
            run, scores_draft, project(matrix, model), model, parameters
        )


def _publish_pca(
    run: Run, scores_draft: Draft, points: DataFrame, model: PcaModel, parameters: Pca
) -> Output:
    loadings_draft = run.draft("loadings")
    labels = default_labels(model.n_components, COMPONENT_PREFIX)

    def write_scores() -> None:
        scores_draft.write("scores", points)
        write_vectors(
            scores_draft,
            "text",
            scores_draft.read("scores"),
            model.n_components,
            labels=labels,
        )

    run_concurrently(
        run.spark, write_scores, lambda: write_model(loadings_draft, model)
    )
    scores_draft.facts["attrs"] = {
        "format_version": validation.FORMAT_VERSION,
        "tool": TOOL,
        "tool_version": __version__,
        "solver": parameters.solver,
        "n_components": parameters.n_components,
        "random_state": parameters.seed,
    }
    if errors := check_pca_result(scores_draft, loadings_draft):
        raise ValueError(
            "invalid PCA result: " + "; ".join(error["message"] for error in errors)
        )
    loadings_draft.publish(**run.recipe(parameters))
    return scores_draft.publish(**run.recipe(parameters))


def check_pca_result(scores: Output, loadings: Output) -> list[Row]:
    """Validate the PCA stage's two outputs and return the errors as (rule, subject, message) rows."""
    descriptions = build_descriptions_df(
        scores.spark, [describe_result(scores, loadings)]
    )
    return validation.with_errors(descriptions, OWN_TOOL_SOLVERS).first()["errors"]


def validation_stage(
    run: Run,
    results: DataFrame,
    solvers_by_tool: validation.SolversByTool = validation.KNOWN_TOOLS,
) -> Output:
    """Validate PCA result descriptions and publish the `errors` and `verdicts` tables in `<name>_validation`.

    The `status_code` metadata field is the maximum over all results: 0 valid, 1 invalid, 2 unreadable.
    """
    validated_results = validation.with_errors(results, solvers_by_tool)
    draft = run.draft("validation")
    _, metrics = run_concurrently(
        run.spark,
        lambda: draft.write("errors", validation.explode_errors(validated_results)),
        lambda: draft.write(
            "verdicts",
            validation.summarize_validation(validated_results),
            status_code=F.max("status_code"),
        ),
    )
    return draft.publish(status_code=metrics["status_code"] or validation.VALID)


@stage
def neighbors_stage(
    run: Run, source: DataFrame | EmbeddingText, parameters: Neighbors
) -> Output:
    """Publish the kNN graph `<name>_neighbors` from embedding text or stored points (cell_pos, cell_id, vec).

    The output contains `cells` ordered by cell_pos, directed `distances` and symmetric `weights`.
    The `recall` metadata field is the fraction of true neighbours found, measured on a sample of cells.
    """
    draft = run.draft("neighbors")
    points = (
        materialize(source.points()) if isinstance(source, EmbeddingText) else source
    )

    def write_graphs() -> None:
        k = parameters.n_neighbors - 1
        search_result = search_neighbors(
            points, points, k, recall=parameters.recall, seed=parameters.seed
        )
        draft.write("distances", search_result.lists)
        draft.facts["recall"] = search_result.recall
        _write_weights(draft, parameters)

    def write_cells() -> None:
        draft.write("cells", points.select("cell_pos", "cell_id").orderBy("cell_pos"))
        if isinstance(source, EmbeddingText):
            draft.set_aside(source.set_aside(points).where("reason != 'header'"))

    run_concurrently(run.spark, write_graphs, write_cells)
    return draft.publish(**run.recipe(parameters))


@stage
def reweight_stage(run: Run, graph: Output, parameters: Neighbors) -> Output:
    """Publish `<name>_neighbors` with a different weight flavor, reusing the distances in `graph`."""
    draft = run.draft("neighbors")
    draft.write_all(cells=graph.read("cells"), distances=graph.read("distances"))
    _write_weights(draft, parameters)
    return draft.publish(recall=graph.facts.get("recall"), **run.recipe(parameters))


def read_graph(graph: Output) -> tuple[DataFrame, DataFrame]:
    """Read the cells and undirected weighted edges from the neighbour stage's output."""
    return graph.read("cells"), graph.read("weights").where("src < dst")


@stage
def cluster_stage(
    run: Run, cells: DataFrame, edges: DataFrame, parameters: Cluster
) -> Output:
    """Cluster the cells and publish `<name>_clusters` with a `labels` table and TSV `text` ordered by cell_pos."""
    assignments = cluster_cells(
        cells.select("cell_pos", "cell_id"),
        edges,
        objective=parameters.effective_objective,
        resolution=float(parameters.resolution),
        seed=parameters.seed,
        passes=parameters.passes,
    )
    return publish_clusters(run, assignments, parameters)


def publish_clusters(run: Run, assignments: DataFrame, parameters: Cluster) -> Output:
    draft = run.draft("clusters")
    draft.write("labels", assignments.select("cell_pos", "cell_id", "cluster"))
    draft.write_tsv(
        "text", draft.read("labels").orderBy("cell_pos").select("cell_id", "cluster")
    )
    return draft.publish(**run.recipe(parameters))


def get_valid_matrix(source: CellMatrix | StoredMatrix) -> CellMatrix:
    return source.sound() if isinstance(source, StoredMatrix) else source


def _quarantine_invalid_rows(draft: Draft, source: CellMatrix | StoredMatrix) -> None:
    if isinstance(source, StoredMatrix):
        draft.set_aside(source.unsound())


def _write_weights(draft: Draft, parameters: Neighbors) -> None:
    edges = WEIGHT_FUNCTIONS[parameters.flavor](
        draft.read("distances"), longest=parameters.n_neighbors - 1
    )
    draft.write("weights", to_bidirectional_edges(edges))
