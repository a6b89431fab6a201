"""Stratified sampling of ticket sales for manual audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from starmart.operators.windows import top_k_with_ties
from starmart.sources.views import read_routed_tickets
from starmart.storage.sizing import materialize_if_large


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` distinct integer IDs per stratum, adding `population` and `weight`.

    The IDs with the highest hashes are selected, so the sample depends on the seed and the set of
    IDs, but not on row order or partitioning.
    """
    distinct_ids = df.select(stratum_col, id_col).dropna().distinct()
    # Distinct 64-bit IDs have distinct hashes, so there are no ties.
    sample_hash = xxhash64(lit(seed), stratum_col, id_col)
    sampled_ids = top_k_with_ties(
        distinct_ids, sample_hash, size, "_draw", within=[stratum_col]
    )
    populations = distinct_ids.groupBy(stratum_col).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(size))
    sample = sampled_ids.join(populations, stratum_col).select(
        stratum_col, id_col, "population", weight.alias("weight")
    )
    return materialize_if_large(sample, "sample")


def sample_tickets_by_airline(
    spark: SparkSession, source_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of each airline's sales, with weights for estimating totals."""
    tickets = read_routed_tickets(spark, source_dir)
    return stratified_sample(tickets, "airlineid", "transactionid", size, seed)
