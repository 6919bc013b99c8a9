"""Cell quality control: flag empty cells and per-sample outliers in depth or detected gene count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cytoweave.functions.scalars import NOISE_THRESHOLD
from cytoweave.operators.joins import look_up
from cytoweave.operators.ordering import compute_order_statistics
from cytoweave.sources.scratch import materialize

_GROUP_COLUMNS = ["sample", "measure"]


def with_qc_status(cell_metrics: DataFrame, n_mads: float) -> DataFrame:
    """Add a `status` of 'empty', 'low', 'high' or 'pass' to stored rows (cell_pos, sample_id, depth, n_genes).

    A cell is an outlier if its log depth or log gene count lies more than `n_mads` median absolute
    deviations (MADs) from the median of its sample's non-empty cells. Null sample IDs form their own
    sample, and a metric with zero MAD flags no cells. Both medians are exact regardless of sample size.
    """
    log_metrics = cell_metrics.where("depth > 0").selectExpr(
        "cell_pos",
        "struct(sample_id) AS sample",
        "posexplode(array(log1p(depth), log1p(n_genes))) AS (measure, value)",
    )
    offsets = _with_median(log_metrics, "value").selectExpr(
        "cell_pos", *_GROUP_COLUMNS, "value - median AS offset"
    )
    deviations = _with_median(
        materialize(offsets.withColumn("deviation", F.abs("offset"))), "deviation"
    )
    outliers = deviations.where(
        (col("median") >= NOISE_THRESHOLD)
        & (col("deviation") > n_mads * col("median") + NOISE_THRESHOLD)
    )
    joined = cell_metrics.join(
        outliers.groupBy("cell_pos").agg(F.min("offset").alias("offset")),
        "cell_pos",
        "left",
    )
    status = (
        when(col("depth") == 0, "empty")
        .when(col("offset") < 0, "low")
        .when(col("offset") > 0, "high")
    )
    return joined.withColumn("status", status.otherwise("pass")).drop("offset")


def _with_median(df: DataFrame, value_col: str) -> DataFrame:
    medians = compute_order_statistics(
        df, _GROUP_COLUMNS, value_col, "cell_pos"
    ).select(*_GROUP_COLUMNS, "median")
    return look_up(df, medians, _GROUP_COLUMNS, "cell_pos")
