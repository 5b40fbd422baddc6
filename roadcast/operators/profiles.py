"""Monitor similarity and lagged correlation analysis, used to choose relations and identify models to share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from roadcast.functions import clock, speeds
from roadcast.operators import buckets as minute_buckets
from roadcast.operators import features, similarity
from roadcast.operators import relations as lists
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed, repartition_for_parallelism, staged

PAIR_KEYS = ["target_id", "monitor_id"]
QUARTERS_PER_DAY = clock.DAY // clock.QUARTER_HOUR
KMEANS_MAX_ITERATIONS = 1000


def compute_lag_correlations(
    pairs: DataFrame, buckets: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair's target speed with its monitor's speed ``lag_minutes`` earlier.

    ``n_pairs`` counts the minutes with both speeds; pairs with no such minutes are omitted. The correlation is null if
    either series is constant. The join uses hourly arrays, which are exploded only in the task that aggregates them.
    """
    max_lag = max(lags)
    series = checkpointed(features.build_hourly_series(buckets, max_lag))
    target_series = series.select(
        col("monitor_id").alias("target_id"),
        "hour_start",
        F.slice("speeds", max_lag + 1, clock.MINUTES_PER_HOUR).alias("now"),
    )
    paired_speeds = (
        repartition_for_parallelism(pairs, *pairs.columns)
        .join(target_series, "target_id")
        .join(series, ["monitor_id", "hour_start"])
        .withColumn("lag_minutes", explode(lit(list(lags))))
        .withColumn(
            "then",
            F.slice("speeds", max_lag + 1 - col("lag_minutes"), clock.MINUTES_PER_HOUR),
        )
        .select(*pairs.columns, "lag_minutes", inline(arrays_zip("now", "then")))
        .filter(col("now").isNotNull() & col("then").isNotNull())
    )
    # Merging partial variances introduces floating-point error, so detect constant series with min and max instead.
    both_vary = (F.min("now") < F.max("now")) & (F.min("then") < F.max("then"))
    stddev_product = sqrt(var_pop("now") * var_pop("then"))
    correlation = when(both_vary, try_divide(covar_pop("now", "then"), stddev_product))
    return paired_speeds.groupBy(*pairs.columns, "lag_minutes").agg(
        count("*").alias("n_pairs"), correlation.alias("correlation")
    )


def compute_feature_correlations(
    buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Compute correlations for every target, listed monitor and feature lag, including combinations with no data."""
    lags = list(range(1, recipe.lags + 1))
    pairs = lists.get_target_monitor_pairs(relations)
    pair_lags = pairs.withColumn("lag_minutes", explode(lit(lags)))
    correlations = pair_lags.join(
        compute_lag_correlations(pairs, buckets, lags),
        [*PAIR_KEYS, "lag_minutes"],
        "left",
    )
    return correlations.fillna(0, ["n_pairs"])


def find_candidate_monitors(relations: DataFrame) -> DataFrame:
    """For each target, find the other monitors in all neighbor lists that overlap its own, flagging ``already_listed``.

    To avoid pairing targets with each other, lists that share a monitor are merged first and then joined back to their
    targets. The cost therefore scales with the number of candidates, even if many lists are identical.
    """
    pairs = lists.get_target_monitor_pairs(relations)
    # Spark splits a skewed key only when the join itself shuffles both sides; staging forces those shuffles.
    shared_monitors = staged(
        pairs.groupBy("monitor_id").count().filter(col("count") > 1)
    )
    overlaps = staged(
        pairs.join(shared_monitors, "monitor_id", "left_semi").withColumnRenamed(
            "monitor_id", "meets_at"
        )
    )
    merged = (
        overlaps.join(pairs, "target_id").select("meets_at", "monitor_id").distinct()
    )
    expanded_pairs = overlaps.join(merged, "meets_at").select(
        *PAIR_KEYS, lit(False).alias("already_listed")
    )
    candidates = expanded_pairs.union(pairs.select(*PAIR_KEYS, lit(True))).filter(
        col("monitor_id") != col("target_id")
    )
    return candidates.groupBy(*PAIR_KEYS).agg(
        bool_or("already_listed").alias("already_listed")
    )


def select_top_predictors(
    buckets: DataFrame, relations: DataFrame, top_k: int = 4, min_pairs: int = 30
) -> DataFrame:
    """Select the ``top_k`` candidate monitors whose speed correlates best with each target's speed one minute later."""
    correlations = compute_lag_correlations(
        find_candidate_monitors(relations), buckets, [1]
    )
    eligible = correlations.filter(
        (col("n_pairs") >= min_pairs) & col("correlation").isNotNull()
    )
    rank_window = Window.partitionBy("target_id").orderBy(
        F.round("correlation", 9).desc(), "monitor_id"
    )
    top_predictors = eligible.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_k)
    return top_predictors.select(
        "target_id", "place", "monitor_id", "n_pairs", "correlation", "already_listed"
    )


def build_daily_profiles(
    buckets: DataFrame, min_buckets: int = 60, recipe: Recipe = STANDARD
) -> DataFrame:
    """Build each monitor's ``profile``: its mean speed in every quarter hour of the day, across all dates.

    Monitors with fewer than ``min_buckets`` buckets are excluded.
    """
    quarter = pmod(
        clock.period_number("minute_ts", clock.QUARTER_HOUR), lit(QUARTERS_PER_DAY)
    ).cast("int")
    quarter_speeds = buckets.groupBy("monitor_id", quarter.alias("quarter")).agg(
        speeds.mean_speed(F.sum("speed_sum"), F.sum("vehicle_count")).alias("speed"),
        count("*").alias("n_buckets"),
    )
    monitors = quarter_speeds.groupBy("monitor_id").agg(
        map_from_entries(collect_list(struct("quarter", "speed"))).alias("speed_in"),
        F.sum("n_buckets").alias("n_buckets"),
    )
    all_quarters = sequence(lit(0), lit(QUARTERS_PER_DAY - 1))
    profile = transform(
        all_quarters, lambda q: coalesce(col("speed_in")[q], lit(recipe.serve_fill))
    )
    return monitors.filter(col("n_buckets") >= min_buckets).select(
        "monitor_id", profile.alias("profile")
    )


def find_similar_monitors(buckets: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each monitor's ``top_k`` approximate nearest neighbors by daily speed profile."""
    pairs = similarity.find_nearest_neighbors(
        build_daily_profiles(buckets).toDF("id", "vector"), top_k
    )
    return pairs.select(
        col("id").alias("monitor_id"),
        "place",
        col("other_id").alias("similar_id"),
        "distance",
    )


def class_shares(buckets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Compute the fraction of each monitor's minutes in each speed class."""
    shares = [
        count_if(col("speed_class") == k) / count("*") for k in range(recipe.n_classes)
    ]
    return (
        minute_buckets.classify(buckets, recipe)
        .groupBy("monitor_id")
        .agg(array(*shares).alias("class_shares"))
    )


def cluster_by_class_shares(
    buckets: DataFrame, n_clusters: int = 5, recipe: Recipe = STANDARD
) -> DataFrame:
    """Run k-means on ``class_shares`` and return each monitor's ``cluster`` and ``distance`` to its centroid."""
    # K-means initialization depends on partitioning and row order, so pin both for reproducible results.
    shares = repartition_for_parallelism(
        class_shares(buckets, recipe), "monitor_id", "class_shares"
    )
    shares = checkpointed(shares.sortWithinPartitions("monitor_id"))
    points = shares.withColumn("point", array_to_vector("class_shares"))
    if points.isEmpty():
        assignments = points.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=n_clusters,
            initSteps=4,
            tol=1e-3,
        )
        model = (
            kmeans.setSeed(recipe.seed).setMaxIter(KMEANS_MAX_ITERATIONS).fit(points)
        )
        if model.summary.numIter >= KMEANS_MAX_ITERATIONS:
            raise RuntimeError(
                f"the clustering did not converge in {KMEANS_MAX_ITERATIONS} steps"
            )
        assignments = model.transform(points)

    mean_shares = array(*(avg(col("class_shares")[k]) for k in range(recipe.n_classes)))
    centroids = dict(assignments.groupBy("cluster").agg(mean_shares).collect())
    centroid = lit(
        [centroids.get(cluster_id, [0.0]) for cluster_id in range(n_clusters)]
    )[col("cluster")]
    squared_diffs = zip_with(
        "class_shares", centroid, lambda share, center: (share - center) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.select(
        "monitor_id", "class_shares", "cluster", distance.alias("distance")
    )
