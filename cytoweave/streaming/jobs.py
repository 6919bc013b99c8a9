"""Streaming job definitions. Each returns a writer; the caller sets a trigger and starts it.

No job drops late-arriving rows, and results do not depend on micro-batch boundaries.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, size, when
from pyspark.sql.streaming import DataStreamWriter

from cytoweave.operators.block_sums import merge_partial_sums
from cytoweave.operators.centres import with_nearest_centre
from cytoweave.operators.count_audit import daily_totals
from cytoweave.operators.dispersion import rank_sums, expm1_gene_sums
from cytoweave.operators.gene_stats import merge_gene_sums
from cytoweave.operators.moments import compute_partial_moments
from cytoweave.operators.phase_times import PHASE_KEY, pair_phase_events
from cytoweave.operators.validation import KNOWN_TOOLS, SolversByTool, with_errors
from cytoweave.plans.incremental import add_counts
from cytoweave.session import run_concurrently
from cytoweave.sources.embedding import EmbeddingText
from cytoweave.sources.outputs import Draft
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.scratch import materialize
from cytoweave.sources.stored_matrix import StoredMatrix
from cytoweave.streaming.sink import build_versioned_writer


def normalize_stream(
    arriving: RawCounts, kept_cells_df: DataFrame, path: str
) -> DataStreamWriter:
    """Incrementally update the normalised matrix for `kept_cells_df` as count entries arrive."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        add_counts(draft, replace(arriving, entries=batch_df), kept_cells_df)

    return build_versioned_writer(arriving.entries, path, process_batch)


def track_daily_totals(arriving: RawCounts, path: str) -> DataStreamWriter:
    """Maintain `totals` of rows, invalid rows and molecules in the counts layer per day and input sample_id.

    No watermark is used, because a row counts towards its event date however late it arrives.
    """
    agg_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_unusable", "molecules")
    ]

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        totals_df = _union_with_stored(
            daily_totals(replace(arriving, entries=batch_df)), draft, "totals"
        )
        draft.write("totals", totals_df.groupBy("day", "sample_id").agg(*agg_exprs))

    return build_versioned_writer(arriving.entries, path, process_batch)


def track_gene_selection(
    arriving: StoredMatrix, number_selected: int, path: str
) -> DataStreamWriter:
    """Maintain running per-gene `sums` over all valid cells and the dispersion `ranking` derived from them."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        matrix = replace(arriving, cells=batch_df)

        def update_ranking() -> None:
            draft.write(
                "sums",
                merge_gene_sums(
                    _union_with_stored(expm1_gene_sums(matrix.sound()), draft, "sums")
                ),
            )
            ranking_df = rank_sums(draft.read("sums"), matrix.genes)
            draft.write(
                "ranking",
                ranking_df.withColumn("selected", col("rank") <= number_selected),
            )

        run_concurrently(
            draft.spark,
            update_ranking,
            lambda: draft.append("set_aside", matrix.unsound()),
        )

    return build_versioned_writer(arriving.cells, path, process_batch)


def track_pca_moments(arriving: StoredMatrix, path: str) -> DataStreamWriter:
    """Maintain running sums of gene cross products in `moments`, whose size depends only on the gene count.

    `fit_from_moments` can use them at any time to fit the exact PCA of all valid cells processed so far.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        matrix = replace(arriving, cells=batch_df)
        moments_df = merge_partial_sums(
            _union_with_stored(
                compute_partial_moments(matrix.sound().materialized()), draft, "moments"
            )
        )
        run_concurrently(
            draft.spark,
            lambda: draft.write("moments", moments_df),
            lambda: draft.append("set_aside", matrix.unsound()),
        )

    return build_versioned_writer(arriving.cells, path, process_batch)


def assign_stream_to_centres(
    arriving: EmbeddingText, centres: DataFrame, path: str
) -> DataStreamWriter:
    """Upsert each embedded cell's nearest centre into `assignments`.

    Duplicate ids resolve to the lowest line number, even if that line arrives late.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        embedding = replace(arriving, lines=batch_df)
        points = materialize(embedding.points())
        if "assignments" in draft.tables:
            existing = draft.read("assignments", points.select("cell_id")).selectExpr(
                "cell_id", "cell_pos AS standing"
            )
            points = points.join(existing, "cell_id", "left").where(
                "standing IS NULL OR cell_pos < standing"
            )
        assignments_df = with_nearest_centre(
            points.drop("standing"), centres, embedding.dimensions
        ).drop("vec")
        run_concurrently(
            draft.spark,
            lambda: draft.upsert("assignments", assignments_df, key=["cell_id"]),
            lambda: draft.append("set_aside", embedding.malformed()),
        )

    return build_versioned_writer(arriving.lines, path, process_batch)


def route_pca_results(
    arriving: DataFrame, path: str, tools: SolversByTool = KNOWN_TOOLS
) -> DataStreamWriter:
    """Route PCA results to `accepted` or `rejected`, and maintain counts per tool and violated rule in `tally`."""

    def process_batch(validated_df: DataFrame, draft: Draft) -> None:
        is_valid = size("errors") == 0
        violated_rules = col("errors.rule")
        rules = when(is_valid, array(lit("valid"))).otherwise(
            array_distinct(violated_rules)
        )
        per_file_df = validated_df.withColumn("rule", explode(rules)).select(
            "attrs.tool",
            "rule",
            lit(1).alias("n_files"),
            size(F.filter(violated_rules, lambda rule: rule == col("rule"))).alias(
                "n_errors"
            ),
            col("run_id").alias("first_run_id"),
        )
        rule_counts_df = (
            _union_with_stored(per_file_df, draft, "tally")
            .groupBy("tool", "rule")
            .agg(
                F.sum("n_files").alias("n_files"),
                F.sum("n_errors").alias("n_errors"),
                F.min("first_run_id").alias("first_run_id"),
            )
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                "accepted", validated_df.where(is_valid).drop("errors")
            ),
            lambda: draft.append("rejected", validated_df.where(~is_valid)),
            lambda: draft.write("tally", rule_counts_df),
        )

    return build_versioned_writer(with_errors(arriving, tools), path, process_batch)


def track_phases(arriving: DataFrame, path: str) -> DataStreamWriter:
    """Pair each run's start and end events into `phases`, handling late, duplicate and out-of-order events.

    A late start event can reopen a phase or change which end event closes it, so each batch's distinct
    events are stored in `events`, and the phases affected by the batch are recomputed.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        events_df = (
            batch_df.where(col("mark").isin("start", "end"))
            .select(*PHASE_KEY, "mark", "ts")
            .distinct()
        )
        history_df = _union_with_stored(
            events_df, draft, "events", keys=events_df.select(*PHASE_KEY).distinct()
        )
        phases_df = pair_phase_events(
            history_df.withColumn("attrs", lit(None).cast("string"))
        ).drop("attrs")
        run_concurrently(
            draft.spark,
            lambda: draft.append("events", events_df, order=PHASE_KEY),
            lambda: draft.upsert("phases", phases_df, key=PHASE_KEY),
        )

    return build_versioned_writer(arriving, path, process_batch)


def _union_with_stored(
    df: DataFrame, draft: Draft, table: str, keys: DataFrame | None = None
) -> DataFrame:
    return df.unionByName(draft.read(table, keys)) if table in draft.tables else df
