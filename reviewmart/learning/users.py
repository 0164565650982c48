"""User profile models: elite status prediction and engagement segmentation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.profiles import sum_counters, is_filled, list_length
from reviewmart.layers import bronze, gold, silver
from reviewmart.layers.mart import Mart
from reviewmart.learning import MAX_ITERATIONS, SEED, require_converged
from reviewmart.settings import Settings
from reviewmart.sources.scratch import ScratchSpace, materialize

# K-means stops when no centroid moves further than this in log space, about 1% of its raw counts.
CONVERGENCE_TOLERANCE = 0.01

_ENGAGEMENT_COLUMNS = {
    "review_count": ("review_count",),
    "votes": ("useful", "funny", "cool"),
    "fans": ("fans",),
    "compliment_total": schemas.COMPLIMENTS,
}


def _engagement_aggregates() -> list[Column]:
    """Build a max aggregate per engagement total, treating null or negative counters as 0."""
    return [
        F.max(
            sum_counters(F.greatest(counter, F.lit(0)) for counter in counters)
        ).alias(name)
        for name, counters in _ENGAGEMENT_COLUMNS.items()
    ]


def _with_features(users: DataFrame, *feature_cols: str) -> DataFrame:
    """Add a ``features`` vector of counts, log-transformed because they are heavy-tailed."""
    return users.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, feature_cols)))
    )


def elite_user_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score recent users for elite status with a logistic regression trained on earlier users."""
    mart = Mart.open(spark, data_dir, settings)
    source = schemas.USER
    is_valid = (
        gold.has_join_keys(source)
        & silver.is_usable(source)
        & F.isnotnull("member_since")
    )
    profiles = mart.raw(source).filter(is_valid).groupBy("user_id")
    is_recent = F.col("is_recent")
    label = F.col("is_elite").cast("double")
    saved = ScratchSpace(spark, "elite").save(
        profiles.agg(
            F.max(bronze.in_scope(source, mart.cutoff(source))).alias("is_recent"),
            F.max(is_filled("elite")).alias("is_elite"),
            F.coalesce(F.max(list_length("friends")), F.lit(0)).alias("friends"),
            *_engagement_aggregates(),
        ),
        elite_share=F.avg(F.when(~is_recent, label)),
    )
    users = saved.rows
    elite_share = saved.metrics["elite_share"]

    if elite_share in (None, 0.0, 1.0):
        # Training needs examples of both classes, so fall back to a constant score.
        score = F.lit(0.5 if elite_share is None else elite_share)
    else:
        feature_cols = ["friends", *_ENGAGEMENT_COLUMNS]
        train_df = _with_features(users.filter(~is_recent), *feature_cols).withColumn(
            "label", label
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=MAX_ITERATIONS).fit(
            train_df
        )
        require_converged("the elite model", model.summary.totalIterations)
        weights = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
        log_odds = sum(
            (weight * F.log1p(name) for weight, name in weights), model.intercept
        )
        score = 1 / (1 + F.exp(-log_odds))
    return users.filter(is_recent).select(
        "user_id", "is_elite", score.alias("elite_score")
    )


def user_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster users by reviews, votes, fans and compliments. Segment 1 is the least engaged."""
    profiles = Mart.open(spark, data_dir)[schemas.SILVER_USER].filter(
        gold.has_join_keys(schemas.USER)
    )
    users = materialize(
        profiles.groupBy("user_id").agg(*_engagement_aggregates()), "segments"
    )

    # Most users share the same small counts, so deduplicate points and weight them by frequency.
    with ScratchSpace(spark, "points") as scratch:
        points = scratch.save(
            users.groupBy(*_ENGAGEMENT_COLUMNS).count(), size=F.count("*")
        )
        if points.metrics["size"] < 2:
            return users.withColumn("segment", F.lit(1).cast("bigint"))
        model = KMeans(
            k=segments,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            seed=SEED,
        ).fit(_with_features(points.rows, *_ENGAGEMENT_COLUMNS))
        require_converged("the segments", model.summary.numIter)

    centroids = model.clusterCenters()
    sorted_cluster_ids = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction"))
    clustered = model.transform(_with_features(users, *_ENGAGEMENT_COLUMNS))
    return clustered.select(*users.columns, segment.alias("segment"))
