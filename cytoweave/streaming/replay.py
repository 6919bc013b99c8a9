"""Backfill by replaying an archived table through a streaming job as newly arriving files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cytoweave.functions.scalars import hash_bucket
from cytoweave.sources import files
from cytoweave.sources.scratch import new_transient_path
from cytoweave.sources.tables import read_table, stream_table


def replay(
    spark: SparkSession,
    folder: str,
    table: str,
    job: Callable[[DataFrame], DataStreamWriter],
    *,
    n_batches: int = 3,
    restart_after: int = 1,
) -> None:
    """Hash-partition a table into `n_batches` partitions and run each through `job` as one micro-batch.

    The job is stopped after `restart_after` batches and restarted from its checkpoint to
    simulate a redeployment.
    """
    df = read_table(spark, folder, table)
    staging_dir = new_transient_path(spark)
    landing_dir = new_transient_path(spark)
    df.withColumn("delivery", hash_bucket(n_batches, *df.columns)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    files.make_folder(spark, landing_dir)

    def move_to_landing(batch_no: int) -> None:
        source = files.join(staging_dir, f"delivery={batch_no}")
        target = files.join(landing_dir, str(batch_no))
        if not files.exists(spark, source):
            df.limit(0).write.parquet(source)
        files.move(spark, source, target)

    for batch_range in (range(restart_after), range(restart_after, n_batches)):
        query = job(stream_table(spark, landing_dir, table)).start()
        try:
            for batch_no in batch_range:
                move_to_landing(batch_no)
                # The first call may return early based on a file listing taken just before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
