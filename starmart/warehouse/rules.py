"""Codes and business rules shared by dimensions, facts and reports."""

from decimal import Decimal
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when


class Level(IntEnum):
    """The two grains at which every star schema is built."""

    AGGREGATED = 2
    DETAILED = 0


# Default country for reports.
HOME_COUNTRY = "Australia"

CHILD, TEENAGER, ADULT, ELDER = 1, 2, 3, 4
DOMESTIC, INTERNATIONAL = 1, 2
FIRST, BUSINESS, ECONOMY = 1, 2, 3

# Labels for the codes, as stored in the lookup dimensions.
AGE_CATEGORIES = {CHILD: "Child", TEENAGER: "Teenager", ADULT: "Adult", ELDER: "Elder"}
FLIGHT_TYPES = {DOMESTIC: "Domestic", INTERNATIONAL: "International"}
FLIGHT_CLASSES = {
    FIRST: "First Class",
    BUSINESS: "Business Class",
    ECONOMY: "Economy Class",
}

# Payment thresholds for business and first class, as multiples of the fare.
BUSINESS_MARKUP = Decimal("1.5")
FIRST_MARKUP = Decimal("2")


def age_band(age: Column) -> Column:
    """Return the age category code, or null if the age is null."""
    return (
        when(age < 11, CHILD)
        .when(age.between(11, 17), TEENAGER)
        .when(age.between(18, 60), ADULT)
        .when(age > 60, ELDER)
    )


def flight_type(source_country: Column, dest_country: Column) -> Column:
    """Return the flight type code, or null if either country is null."""
    same_country = source_country == dest_country
    return when(same_country, DOMESTIC).when(~same_country, INTERNATIONAL)


def fare_class(
    amount_paid: Column, fare: Column, level: Level = Level.DETAILED
) -> Column:
    """Return the fare class code for a payment, or null if the payment or fare is null.

    Exactly twice the fare is first class, except in the aggregated fact, where it is business.
    """
    first_threshold = fare * lit(FIRST_MARKUP)
    is_first = (
        amount_paid > first_threshold
        if level == Level.AGGREGATED
        else amount_paid >= first_threshold
    )
    is_economy = amount_paid < fare * lit(BUSINESS_MARKUP)
    return when(is_economy, ECONOMY).when(is_first, FIRST).when(~is_first, BUSINESS)


def net_fee(fee: Column, discount: Column) -> Column:
    """Return the discounted membership fee, without rounding."""
    return fee * (1 - discount)


def current_flag(end_date: Column, year: int) -> Column:
    """Return 'Y' if the membership ends in `year`, otherwise 'N' (including for a null end date)."""
    return when(F.year(end_date) == year, "Y").otherwise("N")
