"""CSV line parsing: comma-delimited, optionally quoted fields, with quotes escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from stopline.schemas import TEXT_RECORD

# A CSV field and its trailing comma. Possessive quantifiers avoid stack overflows on long fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of all its fields, preserving quotes."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def extract_record_fields(fields: Column) -> dict[str, Column]:
    """Map fields to record columns by position and unquote them. Empty or missing ones are null."""
    return {
        name: _unquote(get(fields, index))
        for index, name in enumerate(TEXT_RECORD.names)
    }


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unescaped)
        .otherwise(field)
    )
