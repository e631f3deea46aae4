"""Sender segmentation by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import deduplicate_with_counts
from tallyhouse.plans.payments import SENDER, completed_payments
from tallyhouse.sources.scratch import materialize_and_aggregate

_SHARE_FEATURES = {
    "card_share": "card_payment",
    "transfer_share": "transfer",
    "cash_share": "cash_withdrawal",
}
_FEATURES = ["log_rows", *_SHARE_FEATURES]


def segment_accounts(
    transactions: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster senders with k-means on payment count and transaction type shares.

    Each feature is scaled by its standard deviation. Segments are numbered in ascending order of
    payment frequency.
    """
    is_of_type = F.col("transaction_type").eqNullSafe
    senders, stddevs = materialize_and_aggregate(
        completed_payments(transactions)
        .groupBy(SENDER)
        .agg(
            F.log(F.count("*")).alias("log_rows"),
            *(
                F.avg(is_of_type(txn_type).cast("int")).alias(name)
                for name, txn_type in _SHARE_FEATURES.items()
            ),
        ),
        F.array(*map(F.stddev_pop, _FEATURES)),
    )
    # Many senders have identical features, so deduplicate the points and weight them by count.
    points = deduplicate_with_counts(senders.select(_FEATURES))
    points, n_points = materialize_and_aggregate(points, F.count("*"))
    if n_points < 2:
        return senders.withColumn("segment", F.lit(0))
    scaled = (
        F.col(name) / stddev for name, stddev in zip(_FEATURES, stddevs) if stddev
    )
    feature_vector = array_to_vector(F.array(*scaled))
    k_means = KMeans(k=min(n_segments, n_points), seed=seed, weightCol="n_copies")
    # Each iteration lowers the cost, so k-means converges without an iteration limit.
    model = (
        k_means.setTol(1e-3)
        .setMaxIter(2**31 - 1)
        .fit(points.withColumn("features", feature_vector))
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(senders.withColumn("features", feature_vector)).select(
        SENDER, *_FEATURES, F.get(segment_ids, "prediction").alias("segment")
    )
