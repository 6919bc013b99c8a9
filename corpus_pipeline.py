"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is written to Parquet and read back, so executor loss recomputes at most part of one stage.

The quality stage drops null, empty and very short texts, and the next stage drops duplicate rows. Other
columns pass through regardless of name or nulls; the last stage sets `shard` and `slot`. Empty input
produces empty output. Each stage also handles these cases when run alone, as documented by its operator.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cytoweave.llm import decontamination, quality, sharding, simhash
from cytoweave.llm.queries import N_SHARDS, read_input, training_mixture
from cytoweave.session import build_session
from cytoweave.sources import files
from cytoweave.sources.outputs import Draft, Output, find_output
from cytoweave.sources.scratch import scratch_scope, new_transient_path
from cytoweave.sources.tables import table_path

TABLES = ("documents", "benchmark", "labels")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy."""
    return quality.filter_documents(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark."""
    contamination = decontamination.find_contamination(
        docs, read_input(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of clean, low-quality and toxic text."""
    return training_mixture(docs, read_input(spark, sf_dir, "labels")).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating documents that still share paragraphs."""
    return sharding.shard_documents(
        docs, N_SHARDS, sharding.build_paragraph_links(docs)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the remaining rows with their shard and slot."""
    docs = read_input(spark, sf_dir)
    for _, stage in STAGES:
        path = new_transient_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, Output]:
    """Like `run`, but save each stage's `documents` to `output_dir/<stage>` and record its row count as `n_docs`.

    A rerun reuses stages that completed on the same input files, so an interrupted application
    loses at most one stage. Recomputing a stage invalidates all downstream stages.
    """
    fingerprint = files.fingerprint(
        spark, [table_path(sf_dir, table) for table in TABLES]
    )
    docs, outputs = read_input(spark, sf_dir), {}
    for name, stage in STAGES:
        path = files.join(output_dir, name)
        output = find_output(spark, path)
        if output is None or output.facts.get("inputs") != fingerprint:
            draft = Draft(spark, path)
            with scratch_scope(spark):
                metrics = draft.write(
                    "documents", stage(spark, docs, sf_dir), n_docs=count("*")
                )
            output = draft.publish(inputs=fingerprint, **metrics)
        outputs[name] = output
        docs = output.read("documents")
        fingerprint = {"version": output.token}
    return outputs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards, reusing finished stages."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help=f"the folder of the Parquet tables {', '.join(TABLES)}",
    )
    parser.add_argument(
        "--output-dir", required=True, help="the folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    for name, output in publish(build_session(), args.tables, args.output_dir).items():
        print(name, output.facts["n_docs"], *output.folders("documents"), sep="\t")


if __name__ == "__main__":
    main()
