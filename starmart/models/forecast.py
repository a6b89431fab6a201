"""Forecast next year's monthly ticket counts per airline.

Each airline's model is a linear trend with multiplicative monthly seasonality, fitted to its full
history. Counts for small airlines are too noisy to estimate either reliably, so both are shrunk
towards the market-wide estimates to the extent that sampling noise could explain the difference.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.functions.dates import to_month_index, month_index_to_date
from starmart.functions.numbers import coalesce_zero
from starmart.operators.frames import alias_columns
from starmart.session import register_pickle_by_value
from starmart.sources.tables import read_source
from starmart.sources.views import read_routed_flights
from starmart.storage.scratch import materialize

# A month's weight in the fit decays by this factor per year of age.
_YEARLY_DECAY = 0.8
_TOLERANCE = 1e-6

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class _SeasonalTrend:
    """Seasonal linear trend with `level` tickets at month `centre` and monthly slope `level * growth`."""

    level: float
    centre: float
    growth: float
    season: np.ndarray

    def trend(self, months: np.ndarray | float) -> np.ndarray:
        return np.maximum(self.level * (1 + self.growth * (months - self.centre)), 0)

    def at(self, months: np.ndarray) -> np.ndarray:
        return self.trend(months) * self.season[months % 12]


def monthly_tickets(transactions: DataFrame, flights: DataFrame) -> DataFrame:
    """Count tickets per airline and flight `month` index. `flights` must include `airlineid`."""
    return (
        transactions.groupBy("flightid")
        .count()
        .join(flights.dropna(subset=["airlineid", "flightdate"]), "flightid")
        .groupBy("airlineid", to_month_index("flightdate").alias("month"))
        .agg(F.sum("count").alias("tickets"))
    )


def forecast_year(monthly_counts: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast and actual tickets in `year` for each airline with earlier history.

    Each fit receives one row per month, so its input size is bounded by the date range.
    """
    forecast_months = np.arange(year * 12, year * 12 + 12)
    history = monthly_counts.filter(col("month") < year * 12)
    totals = history.groupBy("month").agg(F.sum("tickets").alias("tickets")).toArrow()
    baseline = _SeasonalTrend(level=1, centre=0, growth=0, season=np.ones(12))
    market_model = (
        _fit_seasonal_trend(totals, year * 12, baseline) if len(totals) else baseline
    )

    def forecast_airline(airline_history: pa.Table) -> pa.Table:
        airline_ids = pa.repeat(airline_history["airlineid"][0], len(forecast_months))
        forecast = _fit_seasonal_trend(airline_history, year * 12, market_model).at(
            forecast_months
        )
        return pa.table(
            {"airlineid": airline_ids, "month": forecast_months, "forecast": forecast}
        )

    return (
        history.groupBy("airlineid")
        .applyInArrow(forecast_airline, "airlineid long, month long, forecast double")
        .join(monthly_counts, ["airlineid", "month"], "left")
        .select(
            "airlineid",
            *alias_columns(
                month_start=month_index_to_date(col("month").cast("int")),
                actual_tickets=coalesce_zero("tickets", "long"),
                forecast_tickets=col("forecast"),
            ),
        )
    )


def _fit_seasonal_trend(
    counts: pa.Table, end_month: int, prior: _SeasonalTrend
) -> _SeasonalTrend:
    """Fit from the first observed month to `end_month` (exclusive), shrinking towards `prior`."""
    observed_months = counts["month"].to_numpy()
    months = np.arange(observed_months.min(), end_month)
    tickets = np.bincount(
        observed_months - months[0], counts["tickets"].to_numpy(), len(months)
    )
    weights = _YEARLY_DECAY ** ((end_month - months) / 12)

    def fit_trend(season: np.ndarray, growth: float | None = None) -> _SeasonalTrend:
        """Fit the trend for fixed seasonal factors, or only its level if `growth` is given."""
        factors = np.maximum(season[months % 12], _TOLERANCE)
        exposure = weights * factors
        deseasonalised = tickets / factors
        level, centre = (
            np.average(values, weights=exposure) for values in (deseasonalised, months)
        )
        if growth is None:
            slope_weights = exposure * (months - centre)
            growth = _divide_or_zero(
                slope_weights @ deseasonalised,
                level * slope_weights @ (months - centre),
            )
        return _SeasonalTrend(level, centre, growth, season)

    # Compare the same calendar month across years to estimate growth independently of seasonality.
    month_offsets = months - _monthly_means(months, months, weights)[months % 12]
    mean_tickets = _monthly_means(months, tickets, weights)[months % 12]
    slope_weights, information = (
        weights * month_offsets,
        weights * mean_tickets @ month_offsets**2,
    )
    initial_fit = fit_trend(
        np.ones(12), _divide_or_zero(slope_weights @ tickets, information)
    )
    expected = np.bincount(months % 12, weights * initial_fit.trend(months), 12)
    season = (np.bincount(months % 12, weights * tickets, 12) + prior.season) / (
        expected + 1
    )
    fitted = fit_trend(season)

    # Ticket counts are overdispersed, so estimate variance from the residuals with a Poisson prior.
    residual_dof = max(len(months) - 13, 0)
    sum_squared_errors = len(months) * np.average(
        (tickets - fitted.at(months)) ** 2, weights=weights
    )
    variance = (sum_squared_errors + fitted.level) / (residual_dof + 1)
    season_var = (
        variance * np.bincount(months % 12, weights**2, 12) / (expected + 1) ** 2
    )
    slope_weights = weights * (months - fitted.centre)
    growth_var = variance * _divide_or_zero(
        slope_weights @ slope_weights, (fitted.level * slope_weights @ months) ** 2
    )
    prior_growth = _divide_or_zero(
        prior.level * prior.growth, prior.trend(fitted.centre)
    )
    season = _shrink_to_prior(season, prior.season, 1.5 * season_var.sum())
    return fit_trend(
        season, _shrink_to_prior(fit_trend(season).growth, prior_growth, 4 * growth_var)
    )


def _monthly_means(
    months: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    totals, weight_sums = (
        np.bincount(months % 12, x, 12) for x in (weights * values, weights)
    )
    return np.divide(totals, weight_sums, out=np.zeros(12), where=weight_sums > 0)


def _shrink_to_prior(
    estimate: np.ndarray | float, prior: np.ndarray | float, noise: float
) -> np.ndarray | float:
    """Shrink `estimate` towards `prior` by the ratio of `noise` to their squared distance, capped at 1."""
    squared_distance = np.sum((estimate - prior) ** 2)
    return prior + (estimate - prior) * _divide_or_zero(
        max(squared_distance - noise, 0), squared_distance
    )


def _divide_or_zero(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator > _TOLERANCE**2 else 0.0


def forecast_airline_tickets(
    spark: SparkSession, source_dir: str, year: int = 2014
) -> DataFrame:
    """Forecast each airline's monthly tickets for `year`, using only earlier flights."""
    transactions = read_source(spark, source_dir, "ticket_transactions")
    monthly_counts = monthly_tickets(
        transactions, read_routed_flights(spark, source_dir)
    )
    return forecast_year(materialize(monthly_counts, "monthly-tickets"), year)
