"""CSV and JSON report exports for users and downstream systems."""

from pyspark.sql import DataFrame

# Use standard quoting and no trimming so that free text and microseconds survive a round trip.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at `path` and read it back. Empty strings are read back as null."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return df.sparkSession.read.options(**CSV_OPTIONS).csv(
        path, df.schema, multiLine=True
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines export at `path`, including null fields, and read it back."""
    df.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema)
