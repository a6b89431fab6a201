"""K-means customer segmentation by age, travel frequency and ticket price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    lit,
)

from starmart.functions.numbers import safe_divide
from starmart.models.store import MODEL_FILE, latest_model_folder, new_model_folder
from starmart.operators.frames import alias_columns
from starmart.sources.tables import read_sources
from starmart.storage import files
from starmart.storage.scratch import materialize, resolve_output_folder

_MODEL_NAME = "passenger_segments"
_FEATURE_EXPRESSIONS = ("age", "ln(tickets)", "ln(mean_paid)")


def build_travel_profiles(transactions: DataFrame, passengers: DataFrame) -> DataFrame:
    """Return age, paid ticket count and mean payment for each paying passenger with a valid age."""
    spending = (
        transactions.filter(col("totalpaid") > 0)
        .groupBy("passid")
        .agg(
            *alias_columns(
                tickets=count("*"),
                mean_paid=safe_divide(F.sum("totalpaid"), count("*")),
            )
        )
    )
    return (
        passengers.filter(col("age") >= 0)
        .select("passid", "age")
        .join(spending, "passid")
    )


def fit_segments(
    profiles: DataFrame, target_dir: str, segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means and save the feature scaling parameters and cluster centroids."""
    feature_stats = profiles.agg(
        *(expr(f"array(avg({x}), stddev_pop({x}))") for x in _FEATURE_EXPRESSIONS)
    )
    scaling = dict(zip(_FEATURE_EXPRESSIONS, feature_stats.first()))
    if scaling["age"][0] is None:
        centroids = [[0.0] * len(_FEATURE_EXPRESSIONS)]
    else:
        vectors = profiles.select(
            array_to_vector(array(*_standardise_features(scaling))).alias("features")
        )
        fitted = KMeans(k=segments, seed=seed, tol=5e-3, maxIter=200).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in fitted.clusterCenters())
    spark = profiles.sparkSession
    path = f"{new_model_folder(spark, target_dir, _MODEL_NAME)}/{MODEL_FILE}"
    files.publish_json(
        spark, path, {"mean_and_deviation": scaling, "centres": centroids}
    )


def assign_segments(profiles: DataFrame, target_dir: str) -> DataFrame:
    """Add the `segment` of the nearest saved centroid. Segments are numbered by ascending age."""
    spark = profiles.sparkSession
    model = files.read_json(
        spark, f"{latest_model_folder(spark, target_dir, _MODEL_NAME)}/{MODEL_FILE}"
    )
    features = _standardise_features(model["mean_and_deviation"])
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in model["centres"]
        )
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest.cast("int"))


def _standardise_features(scaling: dict[str, list]) -> list[Column]:
    return [
        (expr(expression) - mean) / stddev if stddev else lit(0.0)
        for expression, (mean, stddev) in scaling.items()
    ]


def segment_passengers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster paying passengers into segments, as an alternative to fixed age bands."""
    output_dir = resolve_output_folder(spark, target_dir)
    sources = read_sources(spark, source_dir, "ticket_transactions", "passengers")
    profiles = materialize(build_travel_profiles(*sources), "travel-profiles")
    fit_segments(profiles, output_dir, segments)
    return assign_segments(profiles, output_dir)
