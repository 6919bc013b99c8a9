"""Versioned job outputs with atomic commits.

A job writes its tables to a new subfolder and then publishes a small numbered manifest that lists
them. Readers use the manifest with the highest version number:

    run_normalized/_versions/00000001.json
    run_normalized/<token>/cells/part-*.parquet
    run_normalized/<token>/genes/part-*.parquet

A rerun therefore replaces the output without modifying existing files, and a job that fails
midway leaves the previous version readable and exposes no partial results.

Appends and upserts add one part per version. Small parts are compacted once they outgrow an earlier
one, so both the number of parts and the number of rewrites per row grow logarithmically.
Parts are sorted by key, which lets lookups skip row groups that contain none of the requested keys.
"""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.types import StructType

from cytoweave.session import run_concurrently
from cytoweave.sources import files, text
from cytoweave.sources.scratch import write_with_metrics

log = logging.getLogger(__name__)

# Lookups push down an IN filter for up to this many keys, and a min/max range filter otherwise.
MAX_LISTED_KEYS = 200

_MANIFEST_DIR = "_versions"
_WRITTEN_IN = "_written_in"


class Output:
    """One version of an output: named tables and a metadata dictionary, `facts`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        number: int,
        token: str,
        tables: dict,
        facts: dict,
    ):
        self.spark = spark
        self.path = path
        self.number = number
        self.token = token
        self.tables = tables
        self.facts = facts

    @property
    def folder(self) -> str:
        """The folder containing the tables written by this version."""
        return files.join(self.path, self.token)

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, for tools that read the files directly."""
        return [files.join(self.path, part) for part in self.tables[table]["parts"]]

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally restricted to rows that match `keys`.

        Upserted tables return the latest record per key. The first part holds most of the data, so it is
        only filtered with an anti join, and deduplication runs on the later parts alone.
        """
        return self._read_parts(table, *self.folders(table), keys=keys)

    def superseded_folders(self) -> list[str]:
        """List this output's table folders that this version does not reference, including unpublished drafts."""
        versions = [
            files.join(self.path, token)
            for token in files.list_names(self.spark, self.path)
        ]
        found = {
            files.join(folder, table)
            for folder in versions
            for table in files.list_names(self.spark, folder)
        }
        return sorted(found.difference(*map(self.folders, self.tables)))

    def _read_parts(
        self, table: str, first: str, *deltas: str, keys: DataFrame | None = None
    ) -> DataFrame:
        table_meta = self.tables[table]
        key_filter = None if keys is None else _build_key_pushdown_filter(keys)
        schema = StructType.fromJson(table_meta["schema"])
        key = table_meta["key"]

        def scan(*folders: str) -> DataFrame:
            if table_meta["format"] == "tsv":
                df = text.read_tsv(self.spark, list(folders), schema)
            else:
                df = self.spark.read.load(list(folders), table_meta["format"], schema)
            if keys is None:
                return df
            return (
                df.where(key_filter)
                .join(keys, keys.columns, "left_semi")
                .select(*schema.names)
            )

        if not key or not deltas:
            return scan(first, *deltas).drop(_WRITTEN_IN)
        updates_df = scan(*deltas)
        unchanged_df = _anti_join_on_key(scan(first), updates_df, key)
        if len(deltas) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*key).orderBy(desc(_WRITTEN_IN))
            )
            updates_df = (
                updates_df.withColumn("_age", recency_rank)
                .where("_age = 1")
                .drop("_age")
            )
        return unchanged_df.union(updates_df).drop(_WRITTEN_IN)


class Draft(Output):
    """The next version of an output, invisible to readers until `publish` is called.

    With `extend`, it inherits the tables and metadata of the current version instead of starting empty.
    `on_write` is called with the output path and the table name after each table is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        extend: bool = False,
        on_write: Callable[[str, str], None] | None = None,
    ):
        current = find_output(spark, path)
        tables, facts = (
            (current.tables, current.facts) if current and extend else ({}, {})
        )
        super().__init__(
            spark,
            path,
            current.number + 1 if current else 1,
            files.generate_token(),
            tables,
            facts,
        )
        self._on_write = on_write

    def write(self, table: str, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Replace the table's contents and return the aggregate `metrics` computed over the written rows."""
        metric_values = write_with_metrics(df, self._target(table), metrics)
        self._record(table, df)
        return metric_values

    def write_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark,
            *[partial(self.write, table, df) for table, df in tables.items()],
        )

    def write_tsv(self, table: str, df: DataFrame) -> None:
        text.write_tsv(df, self._target(table))
        self._record(table, df, file_format="tsv")

    def write_lines(self, table: str, lines_df: DataFrame) -> None:
        """Write a single text column as gzipped part files that can be concatenated directly."""
        lines_df.write.text(self._target(table), compression="gzip")
        self._record(table, lines_df.toDF("value"), file_format="text")

    def set_aside(self, rejected_df: DataFrame, table: str = "set_aside") -> None:
        """Quarantine rejected rows in `table`, store their count in `facts` as n_<table>, and warn if nonzero."""
        n_rows = self.facts[f"n_{table}"] = self.write(
            table, rejected_df, n_rows=count("*")
        )["n_rows"]
        if n_rows:
            log.warning(
                "%s: %d input rows are listed in the table %s", self.path, n_rows, table
            )

    def append(self, table: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Append rows to a table, sorted by the lookup columns in `order`."""
        retained_parts, folders_to_compact = self._split_for_merge(table)
        if folders_to_compact:
            df = df.unionByName(self._read_parts(table, *folders_to_compact))
        _apply_write_layout(df, order, is_merge=bool(folders_to_compact)).write.parquet(
            self._target(table)
        )
        self._record(table, df, earlier=retained_parts)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by `key`."""
        retained_parts, folders_to_compact = self._split_for_merge(table)
        if folders_to_compact:
            df = df.unionByName(
                _anti_join_on_key(self._read_parts(table, *folders_to_compact), df, key)
            )
        df = df.withColumn(_WRITTEN_IN, lit(self.number))
        _apply_write_layout(df, key, is_merge=bool(folders_to_compact)).write.parquet(
            self._target(table)
        )
        self._record(table, df, earlier=retained_parts, key=key)

    def publish(self, **facts: Any) -> Output:
        """Commit this draft as the current version. Fails if another writer has published since it was created."""
        manifest = {
            "token": self.token,
            "tables": self.tables,
            "facts": self.facts | facts,
        }
        content = json.dumps(manifest, indent=1)
        files.create_text(
            self.spark,
            files.join(self.path, _MANIFEST_DIR),
            _manifest_name(self.number),
            content,
        )
        log.info("published version %d of %s", self.number, self.path)
        return Output(self.spark, self.path, self.number, **json.loads(content))

    def _target(self, table: str) -> str:
        return files.join(self.folder, table)

    def _split_for_merge(self, table: str) -> tuple[list[str], list[str]]:
        """Return the parts to retain and the folders of the parts to compact.

        Compaction starts at the first part that is at most half the combined size of all later parts.
        """
        if table not in self.tables:
            return [], []
        sizes = [
            files.get_total_size(self.spark, folder) for folder in self.folders(table)
        ]
        split_idx = next(
            (i for i, size in enumerate(sizes) if 2 * size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        return self.tables[table]["parts"][:split_idx], self.folders(table)[split_idx:]

    def _record(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        earlier: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        self.tables[table] = {
            "format": file_format,
            "parts": [*earlier, files.join(self.token, table)],
            "key": list(key),
            "schema": df.schema.jsonValue(),
        }
        if self._on_write:
            self._on_write(self.path, table)


def find_output(spark: SparkSession, path: str) -> Output | None:
    """Return the latest published version of the output at `path`, or None if there is none."""
    version = _find_latest_version(spark, path)
    if not version:
        return None
    manifest = files.read_text(
        spark, files.join(path, _MANIFEST_DIR, _manifest_name(version))
    )
    return Output(spark, path, version, **json.loads(manifest))


def open_output(spark: SparkSession, path: str) -> Output:
    output = find_output(spark, path)
    if output is None:
        raise FileNotFoundError(f"no finished output at {path}")
    return output


def _apply_write_layout(
    df: DataFrame, order: Sequence[str], is_merge: bool
) -> DataFrame:
    """Sort within partitions by `order`. Compaction also range-partitions or rebalances for even file sizes."""
    if is_merge:
        return df.orderBy(*order) if order else df.hint("rebalance")
    return df.sortWithinPartitions(*order) if order else df


def _build_key_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate on the first key column that matches all `keys` and can be pushed down to Parquet."""
    key_column = keys.columns[0]
    key_values = [
        value
        for (value,) in keys.select(key_column).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    if len(key_values) <= MAX_LISTED_KEYS:
        return col(key_column).isin(key_values)
    return col(key_column).between(
        *keys.agg(F.min(key_column), F.max(key_column)).first()
    )


def _anti_join_on_key(
    df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `updates_df`, using null-safe equality."""
    updated_keys_df = updates_df.select(
        *[col(name).alias(f"_replaced_{name}") for name in key]
    )
    return df.join(
        updated_keys_df,
        [col(name).eqNullSafe(col(f"_replaced_{name}")) for name in key],
        "left_anti",
    )


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _find_latest_version(spark: SparkSession, path: str) -> int:
    """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
    version, step = 0, 1
    while step:
        if files.exists(
            spark, files.join(path, _MANIFEST_DIR, _manifest_name(version + step))
        ):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
