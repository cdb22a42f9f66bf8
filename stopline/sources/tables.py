"""Storage layouts for tables shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from stopline.functions.numbers import floor_div
from stopline.schemas import FINDING, LONG, RECORD, build_schema
from stopline.sources.parquet import read_parquet
from stopline.sources.versioned import VersionedTable

# Image IDs are assigned in arrival order, so a batch touches few blocks. Block numbers wrap around,
# which bounds the partition count regardless of the ID distribution.
IMAGES_PER_BLOCK = 1 << 16
NUM_BLOCKS = 1 << 12


def read_cleaned(
    spark: SparkSession, path: str, schema: StructType | None = RECORD
) -> DataFrame:
    """Read the cleaned records at `path`, whether written in full or incrementally by date.

    With `schema=None`, return all stored columns, which may include coordinates.
    """
    return read_parquet(spark, path, schema)


def open_findings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the rule findings table, partitioned by image_block."""
    return VersionedTable(
        spark, path, build_schema(FINDING, image_block=LONG), "image_block"
    )


def with_image_block(df: DataFrame) -> DataFrame:
    """Add the image_block partition column, derived from image_id."""
    image_block = pmod(floor_div(col("image_id"), IMAGES_PER_BLOCK), lit(NUM_BLOCKS))
    return df.withColumn("image_block", image_block)
