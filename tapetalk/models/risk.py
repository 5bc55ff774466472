"""Cluster tickers into risk segments by the magnitude of their daily returns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_samp,
)

from tapetalk.operators.sizes import repartition_and_sort
from tapetalk.stores.scratch import checkpointed, checkpoint_with_metrics


def cluster_by_risk(
    returns: DataFrame, num_segments: int = 3, min_days: int = 20, num_runs: int = 3
) -> DataFrame:
    """Run k-means on each ticker's ``volatility`` and ``mean_move``, both unscaled.

    ``segment`` is numbered from 0 by increasing volatility. Tickers with fewer than ``min_days`` returns are dropped.
    A single run may converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is kept.
    """
    ticker_stats = (
        returns.groupBy("ticker")
        .agg(
            stddev_samp("daily_return").alias("volatility"),
            avg(F.abs("daily_return")).alias("mean_move"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )
    ticker_stats, metrics = checkpoint_with_metrics(ticker_stats, tickers=count("*"))
    if not metrics["tickers"]:
        return ticker_stats.withColumn("segment", lit(0))

    # Round so that floating-point error from summation order cannot separate identical tickers.
    features = array_to_vector(
        array(F.round("volatility", 12), F.round("mean_move", 12))
    )
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    points = repartition_and_sort(
        ticker_stats, metrics["tickers"], "ticker"
    ).withColumn("features", features)
    points = checkpointed(points)
    candidates = (
        KMeans(k=num_segments, seed=seed, maxIter=200, tol=1e-10).fit(points)
        for seed in range(num_runs)
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    clusters_by_volatility = sorted(range(len(centroids)), key=centroids.__getitem__)
    segment = array_position(lit(clusters_by_volatility), col("prediction")) - 1
    return model.transform(points).select(
        *ticker_stats.columns, segment.cast("int").alias("segment")
    )
