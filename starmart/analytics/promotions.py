"""Promotion cost analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, count, count_if

from starmart.functions.numbers import UNROUNDED_MONEY_TYPE, sum_or_zero
from starmart.operators.olap import SUBTOTAL_MASK, rollup
from starmart.plans.warehouse import Warehouse


def promotion_costs(sales: DataFrame) -> DataFrame:
    """Roll up discounts by promotion, type and year; `rolled_up` counts subtotalled columns."""
    hierarchy = ["promotionid", "membershiptypeid", "join_year"]
    in_promotion_period = col("joindate").between(
        col("offered_from"), col("offered_until")
    )
    discount_amount = col("membershipfee") * col("discount")
    measures = {
        "members": count("*"),
        "list_fees": sum_or_zero("membershipfee"),
        "discount_given": sum_or_zero(discount_amount, UNROUNDED_MONEY_TYPE),
        "outside_dates": count_if(~in_promotion_period),
    }
    cells = rollup(
        sales.withColumnRenamed("promotion", "promotionid"), hierarchy, measures
    )
    return cells.select(
        *hierarchy, bit_count(SUBTOTAL_MASK).alias("rolled_up"), *measures
    )


def promotion_cost_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each promotion's discount cost and its redemptions outside the promotion period."""
    return promotion_costs(Warehouse.over(spark, source_dir).membership_sales())
