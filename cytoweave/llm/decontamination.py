"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed and broadcast. Document windows are matched against them
in a map-side join, and the words are compared to rule out hash collisions. Only the matches and one small
row per document are shuffled. A benchmark that exceeds the broadcast limit is processed in multiple passes.

Texts are tokenized into runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased.
An item shorter than the window size forms a single window. Items with null text or no words match nothing,
and such documents count as clean. An item with a null id still matches but is omitted from `item_ids`;
duplicate ids are listed once.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cytoweave.arguments import require_integer
from cytoweave.functions.arrays import let
from cytoweave.functions.scalars import hash_bucket
from cytoweave.llm.documents import (
    ascii_lower,
    document_key,
    unique_column_name,
    join_document_results,
    extract_words,
)
from cytoweave.operators.joins import materialize_with_size
from cytoweave.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark windows per broadcast (about two million windows).
PASS_BYTES = 256 * 2**20

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return each document's overlap with the (item_id, text) rows of `benchmark`.

    Columns: key, doc_id, n_words, n_hit (words covered by a matching window), `spans` of those words as
    (start, end) with an exclusive end, and the sorted `item_ids`.
    """
    require_integer("window_words", window_words, 1)
    require_integer("pass_bytes", pass_bytes, 1)
    windows, n_bytes = materialize_with_size(
        _build_benchmark_windows(benchmark, window_words)
    )
    widths = [
        width for (width,) in windows.select(size("window")).distinct().collect()
    ] or [window_words]
    n_passes = max(1, math.ceil(n_bytes / pass_bytes))
    passes = [
        _find_window_matches(
            docs, windows.where(hash_bucket(n_passes, "hash") == bucket), widths
        )
        for bucket in range(n_passes)
    ]
    # Materialize the passes sequentially so that their broadcasts are never in memory at the same time.
    matches = (
        passes[0]
        if n_passes == 1
        else reduce(DataFrame.union, map(materialize, passes))
    )

    contamination = matches.groupBy("key", "n_words").agg(
        collect_set("hit").alias("hits"), collect_set("item_ids").alias("item_ids")
    )
    positions = flatten(
        transform("hits", lambda hit: sequence(hit.start, hit.start + hit.width - 1))
    )
    contamination = contamination.withColumn(
        "spans", let(sort_array(array_distinct(positions)), _positions_to_spans)
    )
    return contamination.select(
        "key",
        "key.doc_id",
        col("n_words").cast("bigint"),
        aggregate(
            "spans",
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_hit"),
        "spans",
        sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` reported no matches."""
    key_col = unique_column_name(docs, "hit")
    contaminated_keys = materialize(
        contamination.where("n_hit > 0").select(col("key").alias(key_col))
    )
    return docs.join(contaminated_keys, document_key() == col(key_col), "left_anti")


def redact_contaminated_spans(
    docs: DataFrame, contamination: DataFrame, gap: str = "\n"
) -> DataFrame:
    """Replace each contaminated span in `text`, and its trailing separators, with `gap`. All rows are kept."""

    def redact_spans(spans: Column, tokens: Column) -> Column:
        starts = concat(array(lit(0)), spans.end)
        ends = concat(spans.start, array(size(tokens)))
        clean_segments = zip_with(
            starts,
            ends,
            lambda start, end: concat_ws("", F.slice(tokens, start + 1, end - start)),
        )
        return concat(
            regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
            concat_ws(gap, clean_segments),
        )

    def build_redacted_columns(result: Column) -> dict[str, Column]:
        redacted = let(
            extract_words("text", f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"),
            lambda tokens: redact_spans(result.spans, tokens),
        )
        return {"text": when(result.isNull(), col("text")).otherwise(redacted)}

    return join_document_results(
        docs,
        materialize(contamination.where("n_hit > 0").select("key", "spans")),
        build_redacted_columns,
    )


def _extract_normalized_words() -> Column:
    return extract_words(ascii_lower("text"), f"[^{_SEPARATORS}]+").alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one (window, item_ids, hash) row per distinct benchmark window."""
    items = benchmark.select("item_id", _extract_normalized_words()).where(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    item_windows = items.select("item_id", explode(windows).alias("window"))
    return item_windows.groupBy("window").agg(
        collect_set("item_id").alias("item_ids"), xxhash64("window").alias("hash")
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return (key, n_words, hit, item_ids) for every verified match, with at least one row per document.

    Whole-stage codegen fuses these steps into one loop, so `words` is passed by reference and never copied.
    """
    tokenized = docs.select(document_key().alias("key"), _extract_normalized_words())
    last_start = greatest(size("words") - min(widths), lit(0))
    probes = tokenized.withColumn("start", explode(sequence(lit(0), last_start)))
    probes = probes.withColumn("width", explode(lit(widths)))
    doc_window = F.slice("words", col("start") + 1, col("width"))
    # Use `between` instead of equality so the words stay out of the join key and are only compared on a hash match.
    words_match = doc_window.between(col("window"), col("window")) & (
        size("window") >= col("width")
    )
    joined = probes.join(
        broadcast(windows), (xxhash64(doc_window) == col("hash")) & words_match, "left"
    )
    is_match = col("hash").isNotNull()
    return joined.where(is_match | (col("start") == 0)).select(
        "key",
        size("words").alias("n_words"),
        when(is_match, struct("start", "width")).alias("hit"),
        "item_ids",
    )


def _positions_to_spans(places: Column) -> Column:
    """Merge sorted, distinct positions into contiguous (start, end) spans with an exclusive end."""
    starts = F.filter(
        places, lambda position, index: ~get(places, index - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        places, lambda position, index: ~get(places, index + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
