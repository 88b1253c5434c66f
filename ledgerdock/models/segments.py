"""Cluster checking accounts into segments by activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, when

from ledgerdock.operators.postings import aggregate_activity
from ledgerdock.runtime.workspace import materialize

_FEATURE_COLUMNS = ["posting_count", "credits", "debits"]


def segment_accounts(
    checking_df: DataFrame,
    transactions_df: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign a k-means ``segment`` to each checking account that has postings.

    The features are posting count, credits and debits. Each is log-transformed and standardized
    so that no single feature or outlier account dominates the clustering.
    """
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    stddev_exprs = [
        when(F.min(col) < F.max(col), stddev_pop(col)) for col in log_features
    ]
    accounts_df = materialize(
        aggregate_activity(transactions_df)
        .join(checking_df.select("account_guid").distinct(), "account_guid")
        .select("account_guid", *_FEATURE_COLUMNS),
        "account-activity",
    )
    stats = accounts_df.agg(*map(array, map(avg, log_features), stddev_exprs)).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return accounts_df.withColumn("segment", lit(0))
    features_df = accounts_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
