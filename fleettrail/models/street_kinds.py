"""Cluster map cells into street types by their speed distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import speeds
from fleettrail.functions.geo import CELL_KEYS
from fleettrail.operators.cells import assign_cells
from fleettrail.session import checkpoint

# The map's colour bands. The sparse top band is merged into the one below it.
_BANDS = tuple(speeds.COLOUR_RAMP)[:-1]


def cluster_cells(
    breadcrumbs: DataFrame, num_clusters: int = 5, min_points: int = 20, seed: int = 7
) -> DataFrame:
    """Cluster cells with at least ``min_points`` points by k-means on their ``shares`` of points per speed band."""
    shares = F.array(
        *(F.count_if(F.col("band") == band) / F.count("*") for band in _BANDS)
    )
    cells = checkpoint(
        assign_cells(breadcrumbs)
        .withColumn("band", speeds.band(F.col("speed"), _BANDS))
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("points"), shares.alias("shares"))
        .filter(F.col("points") >= min_points)
        .sortWithinPartitions(*CELL_KEYS)
    )
    if len(cells.select("shares").distinct().take(2)) < 2:
        return cells.withColumn("cluster_id", F.lit(0))
    vectors = cells.withColumn("features", array_to_vector(F.col("shares")))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
