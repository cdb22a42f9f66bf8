"""Synthetic test documents and helpers for reading the sample tables without Spark."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

VOCABULARY = [
    prefix + suffix
    for prefix in "bdfglmnprstv"
    for suffix in ("a", "é", "ino", "orne", "u")
]
# Column names that the operators use internally, plus one name containing a dot.
CONFLICTING_COLUMN_NAMES = (
    "row key node root group shard lot score kept label digest n_words document verdict host a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "one  two\n",
    "É é\u00a0no\u2003break \U0001f600 \0 \x1c\x85",
    "x" * 70_000,
    "x" * 69_999 + "y",
    " ".join(["again"] * 3_000),
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words. Different seeds produce no long sequences in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(VOCABULARY, k=rng.randint(1, 2))) for _ in range(length)
    ]


def text(seed: int, length: int) -> str:
    """Return the output of `generate_words` joined with spaces."""
    return " ".join(generate_words(seed, length))


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    """Join `words` into a text, replacing `num_edits` of them at random."""
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_docs_df(
    spark: SparkSession, docs: list[Doc], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from `docs` with at most three partitions."""
    ids = pa.array([doc_id for doc_id, _ in docs], "int64")
    texts = pa.array([doc_text for _, doc_text in docs], "string")
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, ordered by `sort_rows`."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
