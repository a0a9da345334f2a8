"""Segment providers by billing behaviour, using k-means on four standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    lit,
    log,
    stddev_pop,
)

from claimloom.codes import ClaimStatus, Network
from claimloom.functions.money import safe_ratio
from claimloom.models.store import ModelFolder
from claimloom.sources.scratch import checkpoint

FEATURES = ("log_claims", "log_mean_charge", "zero_paid_share", "out_of_network_share")

_SEED = 7
# K-means samples its initial centroids per partition, so the partition count is fixed for reproducibility.
_TASKS = 8
# Round fitted parameters, because their last digits depend on task completion order.
_DECIMALS = 8


def build_billing_profiles(claims: DataFrame) -> DataFrame:
    """Compute each provider's ``FEATURES`` from its settled claims."""
    status = col("clcl_cur_sts")
    count = F.count("*")
    settled = claims.filter(
        status.isin(*ClaimStatus.SETTLED) & (col("clcl_tot_chg") > 0)
    ).dropna(subset="prpr_id")
    return settled.groupBy("prpr_id").agg(
        log(count).alias("log_claims"),
        log(safe_ratio(F.sum("clcl_tot_chg"), count)).alias("log_mean_charge"),
        safe_ratio(count_if(status == ClaimStatus.ZERO_PAID), count).alias(
            "zero_paid_share"
        ),
        safe_ratio(count_if(col("clcl_ntwk_ind") == Network.OUT), count).alias(
            "out_of_network_share"
        ),
    )


def train_segments(profiles: DataFrame, num_segments: int, folder: ModelFolder) -> None:
    """Fit k-means and save the feature scaling parameters and cluster centroids."""
    stat_exprs = (array(avg(name), stddev_pop(name)) for name in FEATURES)
    count, *stats = profiles.agg(F.count("*"), *stat_exprs).first()
    scaling = {
        name: [round(value or 0.0, _DECIMALS) for value in pair]
        for name, pair in zip(FEATURES, stats)
    }
    centroids = [[0.0] * len(FEATURES)]
    if count:
        partitioned = profiles.repartition(_TASKS, "prpr_id")
        vectors = partitioned.sortWithinPartitions("prpr_id").select(
            array_to_vector(_scaled_features(scaling)).alias("features")
        )
        model = KMeans(k=num_segments, seed=_SEED, maxIter=50, tol=0.01).fit(vectors)
        centroids = sorted(
            centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()
        )
    folder.save("segments", {"scaling": scaling, "centres": centroids})


def assign_segments(profiles: DataFrame, folder: ModelFolder) -> DataFrame:
    """Add ``segment``, the index of the nearest saved centroid."""
    model = folder.load("segments")
    point = col("point")
    distances = array(
        *(
            sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
            for centroid in model["centres"]
        )
    )
    distances_df = profiles.withColumn(
        "point", _scaled_features(model["scaling"])
    ).withColumn("distances", distances)
    nearest_index = array_position("distances", array_min("distances")) - 1
    return distances_df.select(
        *profiles.columns, nearest_index.cast("int").alias("segment")
    )


def billing_segments(
    claims: DataFrame, folder: ModelFolder, num_segments: int = 5
) -> DataFrame:
    """Return each provider's billing features and segment, training the model if needed."""
    profiles = checkpoint(build_billing_profiles(claims))
    folder.train_once(
        lambda: train_segments(profiles, num_segments, folder), segments=num_segments
    )
    return assign_segments(profiles, folder)


def _scaled_features(scaling: dict[str, list[float]]) -> Column:
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling.items()
    )
    return array(*z_scores)
