"""Per-route payment outlier detection based on the interquartile range (IQR)."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.quantiles import with_quantiles
from starmart.operators.skew import find_hot_keys
from starmart.sources.tables import read_sources

_QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}


def find_payment_outliers(
    transactions: DataFrame,
    flights: DataFrame,
    iqr_multiplier: int = 3,
    min_payments: int = 20,
) -> DataFrame:
    """Return payments more than `iqr_multiplier` IQRs outside their route's exact quartiles.

    Routes with fewer than `min_payments` payments have no reliable range and are skipped.
    """
    flight_routes = flights.select("flightid", "routeid").dropna()
    payments = transactions.select("transactionid", "flightid", "totalpaid").dropna(
        subset="totalpaid"
    )
    ticket_counts = (
        transactions.groupBy("flightid").count().join(flight_routes, "flightid")
    )
    payments_with_quartiles = with_quantiles(
        payments.join(flight_routes, "flightid").drop("flightid"),
        "routeid",
        "totalpaid",
        _QUARTILES,
        hot=find_hot_keys(ticket_counts, "routeid", copies="count"),
    )
    q1, q3 = map(col, _QUARTILES)
    margin = (q3 - q1) * iqr_multiplier
    return (
        payments_with_quartiles.filter(col("group_size") >= min_payments)
        .filter(~col("totalpaid").between(q1 - margin, q3 + margin))
        .select("transactionid", "routeid", "totalpaid", q1, q3)
    )


def payment_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payment outliers, which the audit's sign checks do not detect."""
    return find_payment_outliers(
        *read_sources(spark, source_dir, "ticket_transactions", "flights")
    )
