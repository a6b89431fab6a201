"""Label decoding and text normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)


def decode_labels(
    code: Column, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map a code to its label, using `default` for null and unmapped codes."""
    cases = (when(code == value, label) for value, label in labels.items())
    return coalesce(*cases, lit(default).cast("string"))


def match_form(text: Column | str) -> Column:
    """Normalise text for duplicate matching, returning null if it is blank.

    Lowercases, trims and collapses repeated spaces. Accents and other characters are preserved.
    """
    return nullif(lower(trim(regexp_replace(text, "  +", " "))), lit(""))
