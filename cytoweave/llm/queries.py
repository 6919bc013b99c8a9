"""Predefined corpus jobs, each taking a SparkSession and a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id, text) and `labels`
(doc_id, quality, toxic), which holds 0/1 labels for a subset of the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from cytoweave.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
)
from cytoweave.sources.scratch import materialize
from cytoweave.sources.tables import table_path

N_SHARDS = 40

# Target fractions of training tokens: mostly clean text, some low-quality text for robustness, and no toxic text.
DOMAIN_WEIGHTS = {"clean": 0.97, "low_quality": 0.03, "toxic": 0.0}

# One fold is held out when training the language ID model, to measure its accuracy.
N_FOLDS = 5


def read_input(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def training_mixture(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit sampling rates for `docs` that target DOMAIN_WEIGHTS without upsampling, using quality and toxicity labels."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "clean")
    )
    return mixing.plan_mixture(
        docs,
        labels.select("doc_id", domain.alias("domain")),
        DOMAIN_WEIGHTS,
        max_rate=1.0,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_input(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by row count, co-locating identical texts.

    `law` names the balancing criterion. `grown_shard` is null because changing the shard count requires a new plan.
    """
    return sharding.plan_shards(read_input(spark, data_dir), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its component (edges at Hamming distance <= 4)."""
    groups = simhash.group_near_duplicates(read_input(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the results of all quality rules, then apply the base and standard policies to each document."""
    rule_results = materialize(
        quality.evaluate_quality_rules(read_input(spark, data_dir))
    )
    return quality.apply_policy(rule_results, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, fitted sampling rate and number of sampled copies."""
    mixture = training_mixture(
        read_input(spark, data_dir), read_input(spark, data_dir, "labels")
    )
    posteriors = [
        col("posterior")[index].alias(f"p_{domain}")
        for index, domain in enumerate(mixture.domains)
    ]
    return mixture.draw().select("doc_id", "n_tokens", *posteriors, "rate", "n_copies")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on the rows not marked `held_out`."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    docs = read_input(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(0).alias("held_out")
    )
    model = language_id.train_language_model(docs.where(~col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(read_input(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
