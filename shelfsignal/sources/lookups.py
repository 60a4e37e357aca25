"""Read and write manually maintained lookup tables as CSV files with a header.

An unquoted empty field is null and a quoted one is an empty string. Fields may contain line breaks,
so files are not splittable; store a very large lookup as a folder of several files.
"""

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {"header": True, "escape": '"'}

# Spark reads a quoted empty field as null unless nullValue is set to a non-empty string.
_NULL_SENTINEL = "\x00null\x00"


def read_lookup_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup CSV, applying the schema by position and failing on malformed values."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Export a lookup to a new folder for editing, in a format that round-trips unchanged."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
