"""Customer segmentation with k-means on channel usage and transaction amounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, expr, least, lit, stddev_pop

from tallyhouse.jobs import job
from tallyhouse.operators.sampling import SEED
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize_measured
from tallyhouse.sources.outputs import Outputs

_FEATURES = {
    "mobile_share": "int(channel = 'MOBILE')",
    "web_share": "int(channel = 'WEB')",
    "ussd_share": "int(channel = 'USSD')",
    "pos_share": "int(channel = 'POS')",
    "credit_share": "int(transaction_type = 'CREDIT')",
    "mean_log_amount": "log1p(amount_ngn)",
}
# A standard deviation below this is floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def segment_customers(
    clean_df: DataFrame, outputs: Outputs, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each customer's features and segment. Also save scaling factors and segment means."""
    customers_df, num_customers = materialize_measured(
        clean_df.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*(expr(f"avg({sql}) AS {name}") for name, sql in _FEATURES.items()))
        # Seeded initialisation samples rows by position, so row order must be deterministic.
        .sortWithinPartitions("customer_id")
    )
    stddev_df = customers_df.select(
        *(stddev_pop(_clip_feature(name)).alias(name) for name in _FEATURES)
    )
    stddevs = outputs.table("segment_scaling").replace(stddev_df).first()
    scaled_cols = [
        _clip_feature(name) / stddevs[name]
        for name in _FEATURES
        if num_customers and stddevs[name] > _ZERO_VARIANCE_TOLERANCE
    ]
    if scaled_cols:
        features_df = customers_df.withColumn(
            "features", array_to_vector(array(*scaled_cols))
        )
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
        )
        segmented_df = kmeans.fit(features_df).transform(features_df).drop("features")
    else:
        segmented_df = customers_df.withColumn("segment", lit(0))
    means = (avg(_clip_feature(name)).alias(name) for name in _FEATURES)
    sizes = count("*").alias("customers")
    outputs.table("segment_means").replace(
        segmented_df.groupBy("segment").agg(sizes, *means)
    )
    return segmented_df


def _clip_feature(feature: str) -> Column:
    """Cap a feature at roughly the logarithm of the largest finite amount."""
    return least(feature, lit(710.0))


@job
def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by channel usage and transaction amounts."""
    return segment_customers(
        read_clean_rows(spark, data_dir), Outputs(spark, output_dir)
    )
