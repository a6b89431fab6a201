"""Predict membership renewals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lead,
    log,
    log1p,
    row_number,
    when,
)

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

GRACE_DAYS = 30

_MODEL_NAME = "membership_renewal"
_TERM_KEYS = ["passid", "membershiptypeid", "joindate", "enddate"]
_TYPE_ODDS_SCHEMA = "membershiptypeid string, type_odds double"
# Pseudo-count added to both renewals and lapses to smooth the odds for rare membership types.
_PRIOR_TERMS = 10


def build_term_features(memberships: DataFrame, passengers: DataFrame) -> DataFrame:
    """Return one row per valid term, with the `renewed` label and features known at its start.

    A term is renewed if the passenger rejoins after its start date and by the end of its grace
    period. Join dates are deduplicated first, so the window sorts distinct dates, not all records.
    """
    passenger_window = Window.partitionBy("passid").orderBy("joindate")
    join_dates = (
        memberships.select("passid", "joindate")
        .dropna()
        .distinct()
        .withColumn("earlier_joins", row_number().over(passenger_window) - 1)
        .withColumn("next_join", lead("joindate").over(passenger_window))
    )
    renewed = (datediff("next_join", "enddate") <= GRACE_DAYS).eqNullSafe(True)
    return (
        memberships.dropna(subset=_TERM_KEYS)
        .filter("enddate >= joindate")
        .groupBy(*_TERM_KEYS)
        .agg((count("promotion") > 0).alias("promoted"))
        .join(join_dates, ["passid", "joindate"])
        .join(passengers.select("passid", "age"), "passid", "left")
        .select(
            *_TERM_KEYS, "promoted", "earlier_joins", "age", renewed.alias("renewed")
        )
    )


def _features() -> Features:
    return {
        **piecewise_linear_basis("age", when(col("age") >= 0, col("age")), [0, 45, 95]),
        "earlier_joins": log1p("earlier_joins"),
        "promoted": col("promoted"),
        "type_odds": col("type_odds"),
    }


def fit_renewal_model(training: DataFrame, target_dir: str) -> None:
    """Fit and save the model on `build_term_features` rows whose grace period has ended."""
    model_dir = new_model_folder(training.sparkSession, target_dir, _MODEL_NAME)
    renewed = col("renewed")
    odds = (count_if(renewed) + _PRIOR_TERMS) / (count_if(~renewed) + _PRIOR_TERMS)
    type_odds = training.groupBy("membershiptypeid").agg(
        *alias_columns(type_odds=log(odds))
    )
    features_df = training.join(
        write_table(type_odds, f"{model_dir}/types"), "membershiptypeid"
    )
    fit_logistic(features_df, _features(), renewed).save(
        training.sparkSession, f"{model_dir}/{MODEL_FILE}"
    )


def score_terms(features_df: DataFrame, target_dir: str) -> DataFrame:
    """Add `renewal_probability` using the saved model."""
    spark = features_df.sparkSession
    model_dir = latest_model_folder(spark, target_dir, _MODEL_NAME)
    probability = LinearModel.load(spark, f"{model_dir}/{MODEL_FILE}").probability(
        _features()
    )
    type_odds = spark.read.schema(_TYPE_ODDS_SCHEMA).parquet(f"{model_dir}/types")
    return features_df.join(type_odds, "membershiptypeid", "left").select(
        *features_df.columns, probability.alias("renewal_probability")
    )


def predict_membership_renewal(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = 2013,
) -> DataFrame:
    """Score terms ending in `year`, training on those whose outcome was known before that year."""
    output_dir = resolve_output_folder(spark, target_dir)
    sources = read_sources(spark, source_dir, "membershipjoinrecords", "passengers")
    terms = materialize(build_term_features(*sources), "terms")
    fit_renewal_model(terms.filter(col("enddate") < date(year - 1, 12, 1)), output_dir)
    return score_terms(terms.filter(F.year("enddate") == year), output_dir).select(
        *_TERM_KEYS, "renewed", "renewal_probability"
    )
