"""Read and write CSV files with a header row and RFC 4180 quoting: quotes are doubled and backslashes are literal."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Sentinel nullValue that matches no field, so only unquoted empty fields are null and "" stays an empty string.
_NO_NULL_MARKER = "\0null\0"


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline quoted values by scanning in parallel for lines with an odd number of quotes."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    aliases: Mapping[str, str] | None = None,
    padded: bool = False,
    line_breaks: bool | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. Types are inferred only if no schema is given.

    Columns may appear in any order and keep their header names; ``aliases`` maps nonstandard headers to schema
    columns. A value that does not match its type fails the read. ``padded`` ignores leading whitespace in fields.

    Spark can split a file across tasks only if it has no multiline values. If ``line_breaks`` is not specified,
    :func:`has_line_breaks` scans for them first.
    """
    reader = spark.read.options(
        header=True,
        sep=separator,
        escape='"',
        multiLine=has_line_breaks(spark, path) if line_breaks is None else line_breaks,
        ignoreLeadingWhiteSpace=padded,
        nullValue=_NO_NULL_MARKER if keep_empty_text else "",
        enforceSchema=False,
        mode="FAILFAST",
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    header_map = {
        header: (aliases or {}).get(header, header)
        for header in reader.csv(path).columns
    }
    if sorted(header_map.values()) != sorted(schema.names):
        raise ValueError(
            f"{path} has the columns {list(header_map.values())}, but {schema.names} were declared."
        )
    fields = [
        StructField(header, schema[name].dataType)
        for header, name in header_map.items()
    ]
    return reader.schema(StructType(fields)).csv(path)


def write_csv(df: DataFrame, path: str, separator: str = ",", **options: str) -> None:
    """Write CSV files to a new directory. Whitespace and microseconds round-trip through :func:`read_csv`."""
    df.write.options(
        header=True,
        sep=separator,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **options,
    ).csv(path)
