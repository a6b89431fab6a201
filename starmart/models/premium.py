"""Predict whether a booking is premium (business or first class)."""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when, year, zeroifnull

from starmart.models.linear import (
    Features,
    LinearModel,
    piecewise_linear_basis,
    fit_logistic,
)
from starmart.models.store import MODEL_FILE, latest_model_folder, new_model_folder
from starmart.operators.frames import alias_columns
from starmart.sources.tables import read_sources
from starmart.storage.scratch import materialize, resolve_output_folder
from starmart.storage.tables import write_table
from starmart.warehouse.rules import ECONOMY, fare_class

_MODEL_NAME = "premium_class"
_HISTORY_SCHEMA = "passid bigint, premium_before bigint, economy_before bigint"
# Pseudo-counts that smooth the premium odds for passengers with few bookings.
_PRIOR_PREMIUM, _PRIOR_ECONOMY = 2, 6


def build_booking_features(
    transactions: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Return one row per flight and paying passenger, with features and the `is_premium` label."""
    valid_flights = flights.filter((col("fare") > 0) & col("flightdate").isNotNull())
    return (
        transactions.groupBy("flightid", "passid")
        .agg(
            *alias_columns(
                highest=F.max("totalpaid"), booked=F.max("bookedat"), seats=count("*")
            )
        )
        .dropna(subset="highest")
        .join(passengers.select("passid", "age"), "passid")
        .join(valid_flights.join(routes, "routeid", "left"), "flightid")
        .select(
            "flightid",
            "passid",
            "flightdate",
            "age",
            "distance",
            "seats",
            datediff("flightdate", col("booked").cast("date")).alias("days_ahead"),
            (fare_class(col("highest"), col("fare")) != ECONOMY).alias("is_premium"),
        )
    )


def _features() -> Features:
    odds = (zeroifnull("premium_before") + _PRIOR_PREMIUM) / (
        zeroifnull("economy_before") + _PRIOR_ECONOMY
    )
    return {
        **piecewise_linear_basis("age", when(col("age") >= 0, col("age")), [0, 25, 95]),
        **piecewise_linear_basis("days_ahead", col("days_ahead"), [0, 7, 30, 180]),
        **piecewise_linear_basis(
            "distance", F.abs("distance").cast("double"), [0, 2_000, 4_000, 20_000]
        ),
        **piecewise_linear_basis("seats", F.log("seats"), [0, log(3), log(50)]),
        "own_odds": F.log(odds),
    }


def fit_premium_model(training: DataFrame, target_dir: str) -> None:
    """Fit the model on `build_booking_features` rows and save it with each passenger's history."""
    model_dir = new_model_folder(training.sparkSession, target_dir, _MODEL_NAME)
    is_premium = col("is_premium")
    history = training.groupBy("passid").agg(
        *alias_columns(
            premium_before=count_if(is_premium), economy_before=count_if(~is_premium)
        )
    )
    # Exclude each booking from its own passenger's history to avoid target leakage.
    leave_one_out = training.join(
        write_table(history, f"{model_dir}/history"), "passid"
    ).withColumns(
        {
            "premium_before": col("premium_before") - is_premium.cast("int"),
            "economy_before": col("economy_before") - (~is_premium).cast("int"),
        }
    )
    fit_logistic(leave_one_out, _features(), is_premium).save(
        training.sparkSession, f"{model_dir}/{MODEL_FILE}"
    )


def score_bookings(features_df: DataFrame, target_dir: str) -> DataFrame:
    """Add `premium_probability` using the saved model."""
    spark = features_df.sparkSession
    model_dir = latest_model_folder(spark, target_dir, _MODEL_NAME)
    probability = LinearModel.load(spark, f"{model_dir}/{MODEL_FILE}").probability(
        _features()
    )
    history = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{model_dir}/history")
    return features_df.join(history, "passid", "left").select(
        *features_df.columns, probability.alias("premium_probability")
    )


def predict_premium_class(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    scored_from: int = 2014,
) -> DataFrame:
    """Train on bookings flown before the year `scored_from` and score the rest."""
    output_dir = resolve_output_folder(spark, target_dir)
    tables = ("ticket_transactions", "flights", "passengers", "routes")
    bookings = materialize(
        build_booking_features(*read_sources(spark, source_dir, *tables)), "bookings"
    )
    in_scoring_period = year("flightdate") >= scored_from
    fit_premium_model(bookings.filter(~in_scoring_period), output_dir)
    return score_bookings(bookings.filter(in_scoring_period), output_dir).select(
        "flightid", "passid", "is_premium", "premium_probability"
    )
