"""User segmentation by activity volume and action type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.plans.events import ACTIONS, action_counts, filter_actions
from clickweir.session import materialize


def user_segments(
    behavior: DataFrame, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on their log-scaled action counts. Segment 0 is the least active.

    Most users have the same counts as many others, so the model is fit on distinct points weighted by frequency.
    """
    user_counts = materialize(
        filter_actions(behavior, "user_id").groupBy("user_id").agg(*action_counts())
    )
    if user_counts.isEmpty():
        return user_counts.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*(F.log1p(action) for action in ACTIONS)))
    weighted_points = materialize(user_counts.groupBy(*ACTIONS).count()).withColumn(
        "features", features
    )
    model = KMeans(k=segments, weightCol="count", seed=seed, maxIter=50, tol=0.005).fit(
        weighted_points
    )

    cluster_activity = [
        (center.sum(), cluster) for cluster, center in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = F.lit(
        [sorted(cluster_activity).index(entry) for entry in cluster_activity]
    )
    predictions = model.transform(user_counts.withColumn("features", features))
    return predictions.select(
        *user_counts.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )
