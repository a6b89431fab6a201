"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    md5,
    regexp_replace,
    split,
    transform,
    unhex,
)

from starmart.llm.arrays import chunk_slices
from starmart.operators.frames import unique_column_name

T = TypeVar("T")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit digest of the text for use as a join key."""
    return unhex(md5(text_or_empty()))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to bounded-size chunks of UTF-8 texts. Nulls are passed as empty bytes."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch).to_pylist()):
                yield func(batch[chunk].to_pylist())

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its result.
    text_udf = arrow_udf(process_chunks, return_type).asNondeterministic()
    return text_udf(coalesce(text.cast("string"), lit("")).cast("binary"))


def broadcast_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size with its class, and return a getter for use in tasks.

    Each worker deserialises the object once and caches it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> T:
        if "unpacked" not in broadcast.value:
            broadcast.value["unpacked"] = cloudpickle.loads(broadcast.value["packed"])
        return broadcast.value["unpacked"]

    return get_value


def enrich_from_lookup(
    docs: DataFrame,
    lookup: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `docs` to `lookup` and add or replace the columns returned by `build_columns`.

    `join_keys` maps each key column of `lookup` to an expression on `docs`; the join is null-safe.
    To avoid name collisions, `build_columns` receives the matched row as a struct, which is null if
    there is no match.
    """
    match_col = unique_column_name(docs, "found")
    conditions = [
        key.eqNullSafe(col(match_col)[name]) for name, key in join_keys.items()
    ]
    joined = docs.join(
        lookup.select(F.struct("*").alias(match_col)), conditions, "left"
    )
    return joined.withColumns(build_columns(col(match_col))).drop(match_col)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add or replace a column for each of its fields."""
    struct_col = unique_column_name(docs, "fields")
    with_struct = docs.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def stash_columns(
    docs: DataFrame, but: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Nest all columns except those in `but` in a struct, so an operator cannot overwrite them.

    Also returns a function that restores the columns of `docs` from the operator's output.
    """
    stash_col = unique_column_name(docs, "aside")
    aliases = [f"column_{idx}" for idx in range(len(docs.columns))]
    exposed_cols = {
        alias: name for alias, name in zip(aliases, docs.columns) if name in but
    }
    # Parquet cannot store a struct without fields.
    stashed_cols = [alias for alias in aliases if alias not in exposed_cols] or [lit(0)]
    projected = docs.toDF(*aliases).select(
        *exposed_cols, F.struct(*stashed_cols).alias(stash_col)
    )

    def restore_columns(df: DataFrame) -> DataFrame:
        columns = [exposed_cols.get(alias, f"{stash_col}.{alias}") for alias in aliases]
        return df.select(columns).toDF(*docs.columns)

    return projected.withColumnsRenamed(exposed_cols), restore_columns
