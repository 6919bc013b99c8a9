"""Tests for published outputs, scratch tables, text files and row indexing."""

import csv
import gzip
import io
import statistics
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from cytoweave.operators.ordering import add_row_index, compute_order_statistics
from cytoweave.session import run_concurrently
from cytoweave.sources import files
from cytoweave.sources.exports import export_table, read_exported
from cytoweave.sources.outputs import Draft, find_output, open_output
from cytoweave.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
    get_shared_folder,
)
from cytoweave.sources.tables import read_table
from cytoweave.sources.text import read_lines
from cytoweave.streaming.sink import Pruner
from tests.support import override_spark_conf, collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_output_changes_only_when_draft_is_published(spark, tmp_path):
    path = str(tmp_path)
    first_draft = Draft(spark, path)
    first_draft.write("numbers", spark.range(2))
    assert find_output(spark, path) is None
    first_draft.publish(note="first")

    stale_draft = Draft(spark, path)
    stale_draft.write("numbers", spark.range(9))
    assert collect_sorted_tuples(open_output(spark, path).read("numbers")) == [
        (0,),
        (1,),
    ]

    second_draft = Draft(spark, path)
    second_draft.write("others", spark.range(1))
    second_draft.publish()
    current = open_output(spark, path)
    assert (current.number, list(current.tables), current.facts) == (2, ["others"], {})
    with pytest.raises(FileExistsError):
        stale_draft.publish()


def test_open_output_returns_latest_version(spark, tmp_path):
    for version in range(1, 20):
        Draft(spark, str(tmp_path)).publish(written=version)
        assert open_output(spark, str(tmp_path)).facts == {"written": version}


def test_compaction_preserves_upserts_including_null_keys(spark, tmp_path):
    expected = {}
    for updates in (
        {None: 1, "a": 1, "b": 1},
        {"a": 2},
        {None: 3, "c": 3},
        {"b": 4},
        {None: 5},
        {"a": 6},
    ):
        draft = Draft(spark, str(tmp_path), extend=True)
        draft.upsert(
            "table",
            spark.createDataFrame(list(updates.items()), "key string, value int"),
            key=["key"],
        )
        published = draft.publish()
        expected = expected | updates
        assert set(collect_sorted_tuples(published.read("table"))) == set(
            expected.items()
        )
    assert len(published.folders("table")) <= 3


def test_small_appends_are_compacted_without_rewriting_large_part(
    spark, tmp_path, capsys
):
    first_draft = Draft(spark, str(tmp_path))
    pruner = Pruner(kept_versions=2)
    first_draft.append("log", spark.range(100, 100_000, numPartitions=1), order=["id"])
    first_draft.publish()
    for batch_id in range(40):
        draft = Draft(spark, str(tmp_path), extend=True)
        draft.append(
            "log", spark.range(batch_id, batch_id + 1, numPartitions=1), order=["id"]
        )
        output = draft.publish()
        pruner.after_publishing(draft)
        assert (
            output.folders("log")[0] == first_draft.folders("log")[0]
            and len(output.read("log").inputFiles()) <= 6
        )
        assert (
            len(output.superseded_folders()) <= 5 and len(list(tmp_path.iterdir())) <= 9
        )
    matched_df = output.read("log", keys=spark.range(38, 42))
    assert (
        collect_sorted_tuples(matched_df) == [(38,), (39,)]
        and output.read("log").count() == 99_940
    )
    matched_df.explain("formatted")
    assert "In(id, " in capsys.readouterr().out


def test_tsv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    ids = [
        "",
        " pad ",
        'in"side',
        '"lead',
        "tab\there",
        "line\nfeed",
        "back\\slash",
        "#hash",
        "cell_id",
        "Süd",
        "NA",
    ]
    rows = [(cell_id, 0.1**i / 3) for i, cell_id in enumerate(ids)]
    draft = Draft(spark, str(tmp_path))
    draft.write_tsv("text", spark.createDataFrame(rows, "cell_id string, value double"))
    assert collect_sorted_tuples(draft.publish().read("text")) == sorted(rows)


def test_exported_parts_concatenate_and_reexport_overwrites(spark, tmp_path):
    def concatenate_parts():
        return b"".join(
            part.read_bytes() for part in sorted(path.glob("part-*"))
        ).decode()

    path = tmp_path / "table.tsv"
    ids = [
        "",
        " pad ",
        'in"side',
        '"lead',
        "tab\there",
        "line\nfeed",
        "cr\r",
        "#",
        "Süd",
    ]
    rows = [(cell_id, 0.1**i / 3, i) for i, cell_id in enumerate(ids)]
    df = spark.createDataFrame(rows, "cell_id string, value double, place int")
    with override_spark_conf(spark, NO_COALESCE_CONF):
        export_table(df, str(path), "place", ["cell_id", "value"])
    header, *records = csv.reader(
        io.StringIO(concatenate_parts(), newline=""), delimiter="\t"
    )
    assert header == ["cell_id", "value"]
    assert [(cell_id, float(value)) for cell_id, value in records] == [
        row[:2] for row in rows
    ]
    assert collect_sorted_tuples(
        read_exported(spark, str(path), "cell_id string, value double", numbered=True)
    ) == sorted(rows)

    export_table(df.where("place = 8"), str(path), "place", ["cell_id", "place"])
    assert concatenate_parts() == "cell_id\tplace\nSüd\t8\n" and list(
        tmp_path.iterdir()
    ) == [path]
    assert collect_sorted_tuples(
        read_exported(spark, str(path), "cell_id string, place int")
    ) == [("Süd", 8)]
    with pytest.raises(FileExistsError):
        export_table(df, str(tmp_path), "place", ["place"])


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    plain_lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(plain_lines) + "\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("x\r\n\nSüd".encode()))
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert collect_sorted_tuples(read_lines(spark, str(tmp_path))) == list(
            enumerate([*plain_lines, "x\r", "", "Süd"], 1)
        )


def test_read_table_enforces_declared_schema(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123457)
    columns = {
        "cell_idx": pa.array([7], pa.int32()),
        "barcode": ["b"],
        "captured_at": [timestamp.replace(tzinfo=UTC)],
    }
    pq.write_table(pa.table(columns), tmp_path / "cells.parquet")
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_sorted_tuples(read_table(spark, str(tmp_path), "cells")) == [
            (7, "b", None, None, None, None, timestamp)
        ]

    pq.write_table(pa.table({"gene_idx": [1]}), tmp_path / "genes.parquet")
    with pytest.raises(ValueError, match="genes lacks the required columns: gene_id"):
        read_table(spark, str(tmp_path), "genes")


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df, n_rows = materialize_with_count(spark.range(5))
    assert n_rows == 5
    assert all(
        str(Path(get_shared_folder(spark))) in file_path
        for file_path in materialized_df.inputFiles()
    )
    assert materialize_with_count(spark.range(5).where("false"))[1] == 0


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_files,) = run_concurrently(
            spark, lambda: materialize(outer_df).inputFiles()
        )
        assert files.exists(spark, inner_files[0])
    assert not files.exists(spark, inner_files[0])
    assert outer_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_row_index_and_running_total_span_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "(id * 37) % 500 * 10000000000 AS key", "id % 4 AS amount"
    )
    with override_spark_conf(spark, NO_COALESCE_CONF):
        rows = collect_sorted_tuples(
            add_row_index(df, [desc("key")], "place", before=col("amount"))
        )[::-1]
    assert [row[2:] for row in rows] == [
        (i, sum(row[1] for row in rows[:i])) for i in range(500)
    ]
    assert add_row_index(df.limit(0), ["key"], "place").count() == 0


def test_medians_are_exact_for_skewed_and_null_groups(spark):
    values_by_group = {
        "big": [(i * 7919) % 1009 / 3 for i in range(900)],
        None: [5.0, 5.0, 1.0],
        "one": [2.0],
    }
    rows = [
        (group, value, key)
        for group, values in values_by_group.items()
        for key, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name string, value double, key int")
    with override_spark_conf(spark, NO_COALESCE_CONF):
        actual = {
            row[0]: row[1:]
            for row in collect_sorted_tuples(
                compute_order_statistics(df, ["name"], "value", "key")
            )
        }
    assert actual == {
        group: (len(values), statistics.median(values), max(values))
        for group, values in values_by_group.items()
    }
