"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Only line hashes and positions are shuffled for counting. Each hash is salted by document key to avoid skew,
so the aggregation and join for a line found in every document use as many buckets as there are partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    btrim,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from cytoweave.arguments import require_integer
from cytoweave.functions.arrays import let, or_empty
from cytoweave.functions.scalars import hash_bucket
from cytoweave.llm.documents import (
    SPACES,
    ascii_lower,
    content_hash,
    document_key,
    or_blank,
    join_document_results,
)
from cytoweave.sources.scratch import materialize

MIN_DOCUMENTS = 10


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1
) -> DataFrame:
    """Remove common lines from `text` and add `n_lines` (the original count) and `n_dropped`. All rows are kept.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line with at least
    `min_chars` code points that occurs in at least `min_documents` documents is dropped from all of them.
    A null or empty text counts as one empty line and is returned empty. Duplicate rows count as one document.
    """
    require_integer("min_documents", min_documents, 1)
    require_integer("min_chars", min_chars, 0)
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = materialize(_hash_lines(docs, min_chars)).withColumn(
        "salt", hash_bucket(n_salts, "key")
    )
    partial_counts = lines.groupBy("hash", "salt").agg(
        count_distinct("key").alias("n_docs")
    )
    total_counts = partial_counts.withColumn(
        "n_docs", F.sum("n_docs").over(Window.partitionBy("hash"))
    )
    common_lines = lines.join(
        total_counts.where(col("n_docs") >= min_documents),
        ["hash", "salt"],
        "left_semi",
    )
    dropped_positions = common_lines.groupBy("key").agg(
        collect_set("position").alias("positions")
    )
    return join_document_results(
        docs,
        dropped_positions,
        lambda result: _rebuild_text_columns(or_empty(result.positions)),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed = docs.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", posexplode(split(or_blank("text"), "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(SPACES))
    eligible_lines = lines.where(length(stripped) >= min_chars)
    return eligible_lines.select(
        "key", "position", content_hash(ascii_lower(stripped)).alias("hash")
    )


def _rebuild_text_columns(dropped_positions: Column) -> dict[str, Column]:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return concat_ws(
            "\n",
            transform(
                sort_array(remaining_positions), lambda position: lines[position]
            ),
        )

    all_lines = split(or_blank("text"), "\n")
    return {
        "text": let(all_lines, concat_remaining_lines),
        "n_lines": size(all_lines).cast("bigint"),
        "n_dropped": size(dropped_positions).cast("bigint"),
    }
