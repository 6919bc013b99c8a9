"""Incrementally maintained token totals for a changing corpus.

Each change is a signed delta: positive for an insert, negative for a delete, and one of each for an
update, which may also change the document's source, language or tokenizer. A commit pre-aggregates its
batch within tasks and merges it into the stored totals, so its cost scales with the batch size and number
of groups, not the corpus size. The totals and the batch id are published atomically. Commits are
idempotent: a redelivered batch is a no-op, and a partially failed batch can safely be retried.

A null source or language forms its own group. A null or empty text counts as a document with no tokens,
and duplicate rows are each counted. Batches may arrive out of order, so a total can be negative if a delete
arrives before its insert. Groups whose totals are all zero are omitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from cytoweave.functions.scalars import or_zero
from cytoweave.llm.tokenizer import Tokenizer
from cytoweave.sources.outputs import Draft, find_output

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
METRIC_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [f"{name} string" for name in GROUP_COLUMNS]
    + [f"{name} bigint" for name in METRIC_COLUMNS]
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return token and byte counts per row, with doc_id and the group columns. Store them to apply deletes without the texts."""
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer_version"),
        tokenizer.count(docs.sparkSession, "text").alias("n_tokens"),
        or_zero(octet_length("text")).cast("bigint").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    return build_delete_deltas(before).union(build_insert_deltas(after))


class TokenRollup:
    """Token totals stored at `path`. If two writers commit concurrently, one fails and can retry."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a union of insert, delete and update deltas. Return False if the batch was already committed.

        The signature matches a Structured Streaming `foreachBatch` callback.
        """
        draft = Draft(self._spark, self._path, extend=True)
        batches = self._spark.range(1, numPartitions=1).select(
            lit(str(batch_id)).alias("batch_id")
        )
        deltas = deltas.select(*GROUP_COLUMNS, *METRIC_COLUMNS)
        if draft.tables:
            if (
                not draft.read("batches")
                .where(col("batch_id") == str(batch_id))
                .isEmpty()
            ):
                return False
            batches = batches.union(draft.read("batches"))
            deltas = deltas.union(draft.read("totals"))
        totals = deltas.groupBy(*GROUP_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
        )
        has_nonzero_total = " OR ".join(f"{name} != 0" for name in METRIC_COLUMNS)
        draft.write_all(
            totals=totals.where(has_nonzero_total), batches=batches.coalesce(1)
        )
        draft.publish(last_batch=str(batch_id))
        return True

    def totals(self) -> DataFrame:
        """Return document, token and byte totals by source, language and tokenizer version; empty before the first commit."""
        output = find_output(self._spark, self._path)
        return (
            output.read("totals")
            if output
            else self._spark.createDataFrame([], _TOTALS_SCHEMA)
        )

    def subtotals(self, *group_cols: str) -> DataFrame:
        """Aggregate the totals by tokenizer version and `group_cols`."""
        return (
            self.totals()
            .groupBy("tokenizer_version", *group_cols)
            .agg(*[F.sum(name).alias(name) for name in METRIC_COLUMNS])
        )


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = {
        "n_docs": lit(1),
        "n_tokens": or_zero("n_tokens"),
        "n_bytes": or_zero("n_bytes"),
    }
    return counts.select(
        *[col(name).cast("string") for name in GROUP_COLUMNS],
        *[
            (sign * metric.cast("bigint")).alias(name)
            for name, metric in metrics.items()
        ],
    )
