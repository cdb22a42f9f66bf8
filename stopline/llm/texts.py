"""Column expressions for text, and the input projection shared by all document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    split,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` cast to long, `text` cast to string, and any `extra_columns`."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def assign_fold(doc_id: Column, num_folds: int = 5) -> Column:
    """Hash `doc_id` to a deterministic fold in [0, `num_folds`), for holdout splits."""
    return crc32(doc_id.cast("string")) % num_folds
