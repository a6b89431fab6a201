"""Impute missing or invalid fares from distance, date, airline and route.

Log fare is modelled as a piecewise linear function of log distance plus trend and seasonality.
Airline effects are estimated from the residuals, then route effects from the remaining residuals.
"""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
    when,
    year,
)

from starmart.models.linear import (
    Features,
    LinearModel,
    piecewise_linear_basis,
    fit_least_squares,
)
from starmart.models.store import MODEL_FILE, latest_model_folder, new_model_folder
from starmart.quality.distances import with_great_circle_distance
from starmart.sources.tables import read_sources
from starmart.storage import files
from starmart.storage.scratch import materialize, resolve_output_folder
from starmart.storage.tables import write_table

_MODEL_NAME = "fare"
_KNOTS_KM = [20, 100, 300, 1_000, 3_000, 8_000, 20_100]
# For each grouping key, the number of flights at which its effect is shrunk by half.
_EFFECT_SHRINKAGE = {"airlineid": 1, "routeid": 40}
# Predictions are clipped to the range that the fare column can represent.
_LOG_FARE_RANGE = (log(0.01), log(1e16))


def build_fare_features(
    flights: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add `airlineid` and `km` to flights, preferring great-circle distance to the stated distance."""
    km = coalesce("great_circle_km", F.abs("distance")).alias("km")
    route_features = with_great_circle_distance(routes, airports).select(
        "routeid", "airlineid", km
    )
    return flights.join(route_features, "routeid", "left")


def _features() -> Features:
    knots = [log(1 + km) for km in _KNOTS_KM]
    month = F.month("flightdate")
    return {
        **piecewise_linear_basis("distance", log1p("km"), knots),
        **{
            f"month_{number}": (month == number).cast("int") - 1 / 12
            for number in range(2, 13)
        },
        "years": (unix_date("flightdate") - col("mean_day")) / 365.25,
    }


def fit_fare_model(training: DataFrame, target_dir: str) -> None:
    """Fit and save the model on `build_fare_features` rows that have a date and a positive fare."""
    spark = training.sparkSession
    model_dir = new_model_folder(spark, target_dir, _MODEL_NAME)
    mean_day = training.agg(avg(unix_date("flightdate"))).first()[0] or 0.0
    files.publish_json(spark, f"{model_dir}/mean_day.json", mean_day)
    training = training.withColumn("mean_day", lit(mean_day))
    model = fit_least_squares(training, _features(), F.log("fare"))
    residuals = training.withColumn("rest", F.log("fare") - model.predict(_features()))
    for key, shrinkage in _EFFECT_SHRINKAGE.items():
        effect = (F.sum("rest") / (count("*") + shrinkage)).alias("effect")
        effects = write_table(residuals.groupBy(key).agg(effect), f"{model_dir}/{key}")
        residuals = _add_effect(residuals, effects, key, "rest", sign=-1)
    model.save(spark, f"{model_dir}/{MODEL_FILE}")


def score_fares(features_df: DataFrame, target_dir: str) -> DataFrame:
    """Add `predicted_fare` using the saved model. Undated flights get no trend or seasonal effect."""
    spark = features_df.sparkSession
    model_dir = latest_model_folder(spark, target_dir, _MODEL_NAME)
    model = LinearModel.load(spark, f"{model_dir}/{MODEL_FILE}")
    mean_day = files.read_json(spark, f"{model_dir}/mean_day.json")
    scored = features_df.withColumn("mean_day", lit(mean_day))
    scored = scored.withColumn("log_fare", model.predict(_features()))
    for key in _EFFECT_SHRINKAGE:
        effects = spark.read.schema(f"{key} bigint, effect double").parquet(
            f"{model_dir}/{key}"
        )
        scored = _add_effect(scored, effects, key, "log_fare", sign=1)
    lower_bound, upper_bound = map(lit, _LOG_FARE_RANGE)
    predicted = exp(least(greatest("log_fare", lower_bound), upper_bound))
    return scored.select(*features_df.columns, predicted.alias("predicted_fare"))


def _add_effect(
    df: DataFrame, effects: DataFrame, join_key: str, column: str, sign: int
) -> DataFrame:
    adjusted = col(column) + sign * coalesce("effect", lit(0.0))
    return (
        df.join(effects, join_key, "left").withColumn(column, adjusted).drop("effect")
    )


def estimate_missing_fares(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    test_year: int = 2014,
) -> DataFrame:
    """Train on valid fares before `test_year` and predict fares for all other flights.

    `role` is 'test' for later flights with a valid fare to evaluate against, otherwise 'repair'.
    """
    output_dir = resolve_output_folder(spark, target_dir)
    sources = read_sources(spark, source_dir, "flights", "routes", "airports")
    features_df = materialize(build_fare_features(*sources), "fare-evidence")
    valid_fare_year = when(col("fare") > 0, year("flightdate"))
    role = when(valid_fare_year.isNull(), "repair").when(
        valid_fare_year >= test_year, "test"
    )
    fit_fare_model(features_df.filter(role.isNull()), output_dir)
    return score_fares(features_df.filter(role.isNotNull()), output_dir).select(
        "flightid", role.alias("role"), "fare", "predicted_fare"
    )
