"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, lit, stddev_pop, struct

from tillstar.functions.numbers import log_size
from tillstar.registry import job
from tillstar.reports.customers import customer_habits
from tillstar.sources.inputs import read_input


def segment_customers(
    facts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from 0 by ascending spend.

    Order count and revenue are log-transformed and all three features are standardised, so that
    a few very large customers do not get segments of their own.
    """
    rfm = customer_habits(facts).withColumn("revenue", F.col("revenue.value"))
    features = [
        F.col("recency_days"),
        log_size(F.col("orders_count")),
        log_size(F.col("revenue")),
    ]
    stats = rfm.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("segment", lit(0))

    scaled = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(features, stats)
    ]
    training = rfm.withColumn("features", array_to_vector(array(*scaled)))
    # The block solver fails if there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        training
    )
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(training).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )


@job
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segment_customers(read_input(spark, data_dir, "stored_orders"))
