"""Compute phase durations from log events (run_id, phase, mark, ts, attrs) that may be duplicated, late or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    get_json_object,
    length,
    lit,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from cytoweave.operators.joins import look_up
from cytoweave.operators.ordering import compute_order_statistics
from cytoweave.sources.scratch import materialize

PHASE_KEY = ["run_id", "phase"]


def pair_phase_events(events: DataFrame) -> DataFrame:
    """For each run and phase, pair the latest start event with the earliest end event at or after it.

    Returns `n_starts`, a `status` of 'done', 'open' or 'no_start', the duration `micros` when done,
    and the end event's `attrs`. Both steps are aggregations, so they scale to runs with very many events.
    """
    epoch_micros = expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', ts)")
    boundary_events = events.where(col("mark").isin("start", "end")).withColumn(
        "time", epoch_micros
    )
    start_times = boundary_events.select(
        *PHASE_KEY, when(col("mark") == "start", col("time")).alias("start")
    ).distinct()
    latest_starts = materialize(
        start_times.groupBy(*PHASE_KEY).agg(
            count("start").alias("n_starts"), F.max("start").alias("start")
        )
    )
    candidate_ends = look_up(
        boundary_events.where("mark = 'end'"), latest_starts, PHASE_KEY, "time"
    ).where("time >= start")
    earliest_end = F.min(struct("time", col("attrs").isNull().alias("bare"), "attrs"))
    paired = latest_starts.join(
        candidate_ends.groupBy(*PHASE_KEY).agg(earliest_end.alias("end")),
        PHASE_KEY,
        "left",
    )
    status = (
        when(col("n_starts") == 0, "no_start")
        .when(col("end").isNull(), "open")
        .otherwise("done")
    )
    duration_micros = col("end.time") - col("start")
    return paired.select(
        *PHASE_KEY,
        "n_starts",
        status.alias("status"),
        duration_micros.alias("micros"),
        "end.attrs",
    )


def summarize_solver_timings(events: DataFrame) -> DataFrame:
    """Return the run count and the median and maximum 'pca' phase duration per solver and size class.

    The size class is the number of digits in the cell count.
    """
    is_pca = col("phase") == "pca"
    n_cells = _extract_json_field("n_cells", is_text=False)
    size_class = when(n_cells.rlike(r"\A[1-9][0-9]*\z"), length(n_cells))
    runs = (
        pair_phase_events(events.where(col("phase").isin("load", "pca")))
        .groupBy("run_id")
        .agg(
            F.max(when(is_pca, col("micros") / 1e6)).alias("seconds"),
            F.max(when(is_pca, _extract_json_field("solver", is_text=True))).alias(
                "solver"
            ),
            F.max(when(~is_pca, size_class)).alias("size_class"),
        )
        .where("seconds IS NOT NULL")
    )
    summary = compute_order_statistics(
        runs, ["solver", "size_class"], "seconds", "run_id"
    )
    return summary.withColumnsRenamed(
        {"n": "n_runs", "median": "median_seconds", "largest": "max_seconds"}
    )


def _extract_json_field(name: str, is_text: bool) -> Column:
    """Extract a top-level field of `attrs` as a string.

    Returns null if the JSON is invalid or the field's type (string or non-string) does not match `is_text`.
    The JSON is wrapped in a single-element array before parsing, so trailing content is also rejected.
    """
    parsed_array = try_parse_json(concat(lit("["), "attrs", lit("]")))
    is_single_value = try_variant_get(parsed_array, "$[1]", "variant").isNull()
    field_type = schema_of_variant(
        try_variant_get(parsed_array, f"$[0].{name}", "variant")
    )
    return when(
        is_single_value & ((field_type == "STRING") == is_text),
        get_json_object("attrs", f"$.{name}"),
    )
