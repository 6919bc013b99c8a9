"""Monitoring for PCA runs: result validation and phase logs."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, from_json, lit, when

from cytoweave.operators.pca import TooManyComponents
from cytoweave.operators.phase_times import summarize_solver_timings
from cytoweave.operators.validation import summarize_validation, with_errors
from cytoweave.plans.run import read_phase_log
from cytoweave.plans.stages import TOOL, pca_stage, validation_stage
from cytoweave.queries.inputs import EXACT_PCA, N_COMPONENTS, RANDOMIZED_PCA, create_run
from cytoweave.session import run_concurrently
from cytoweave.sources.pca_output import describe_result, build_descriptions_df
from cytoweave.sources.stored_matrix import StoredMatrix
from cytoweave.sources.tables import read_table

log = logging.getLogger(__name__)

# Allowlist of tools and their solvers for result validation, including this library's own.
ACCEPTED_TOOLS = {
    "tool_a": ("arpack", "randomized"),
    "tool_c": ("irlba",),
    TOOL: ("exact", "randomized"),
}


def validate_pca_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rule violations per PCA result. The published report adds a readable message to each."""
    report = validation_stage(
        create_run(spark), read_table(spark, folder, "pca_outputs")
    )
    return report.read("errors").select("run_id", "rule", "subject")


def pca_output_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and summary of every PCA result, used to gate the next stage."""
    return summarize_validation(with_errors(read_table(spark, folder, "pca_outputs")))


def validate_own_results(spark: SparkSession, folder: str) -> DataFrame:
    """Validate both solvers' published results and external tools' results against the same allowlist.

    As a negative control, also validate 'damaged': a copy of the exact result with its last variance set to null.
    """
    run = create_run(spark)
    stored = StoredMatrix.read(spark, folder)
    exact, randomized, damaged = runs = [
        replace(run, name=name) for name in ("exact", "randomized", "damaged")
    ]
    run_concurrently(
        spark,
        partial(pca_stage, exact, stored, EXACT_PCA),
        partial(pca_stage, randomized, stored, RANDOMIZED_PCA),
    )
    model = exact.open("loadings")
    damaged_draft = damaged.draft("loadings")
    truncated = model.read("variance").withColumn(
        "variance", when(col("pc") < N_COMPONENTS, col("variance"))
    )
    damaged_draft.write_all(genes=model.read("genes"), variance=truncated)
    published = [(r.open("pcas"), r.open("loadings")) for r in runs[:2]] + [
        (exact.open("pcas"), damaged_draft.publish())
    ]

    def validate_results(
        name: str, results: DataFrame, result_label: Column
    ) -> DataFrame:
        report = validation_stage(
            replace(run, name=name), results, ACCEPTED_TOOLS
        ).read("verdicts")
        return report.select(result_label.alias("result"), "*").drop(
            "run_id", "tool", "tool_version", "solver"
        )

    descriptions = build_descriptions_df(
        spark, [describe_result(*outputs) for outputs in published]
    )
    own_report = validate_results(
        "own",
        descriptions,
        element_at(lit([r.name for r in runs]), col("run_id").cast("int")),
    )
    return own_report.union(
        validate_results(
            "others",
            read_table(spark, folder, "pca_outputs"),
            col("run_id").cast("string"),
        )
    )


def pca_phase_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the phase events of a successful PCA stage and of one that requests too many components."""
    stored = StoredMatrix.read(spark, folder)
    good_run = create_run(spark, "good")
    bad_run = replace(good_run, name="bad")
    pca_stage(good_run, stored, RANDOMIZED_PCA)
    try:
        pca_stage(
            bad_run, stored, replace(RANDOMIZED_PCA, n_components=len(stored.genes) + 1)
        )
    except TooManyComponents as exc:
        log.info("attempt %r failed: %s", bad_run.name, exc)
    good_events, bad_events = (
        read_phase_log(run).withColumn("attempt", lit(run.name))
        for run in (good_run, bad_run)
    )
    parsed_attrs = from_json(
        "attrs", "n_cells bigint, n_genes bigint, solver string, n_components int"
    )
    events = good_events.union(bad_events).withColumn("attrs", parsed_attrs)
    return events.select("attempt", "seq", "phase", "mark", "attrs.*")


def solver_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PCA solver runtimes by data size across all logged runs."""
    return summarize_solver_timings(read_table(spark, folder, "phase_events"))
