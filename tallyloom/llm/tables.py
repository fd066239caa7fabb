"""Access to the corpus tables in a data directory, plus document helpers shared by the operators.

Table schemas: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id and a 0/1 quality, for a subset of the
documents), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import columns, alias_columns
from tallyloom.sources.tables import raw_path

RECORD_COL = "record"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(raw_path(data_dir, table_name))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select only the id and :func:`sanitized_text` to avoid name collisions with an operator's columns."""
    return df.select(
        F.col(id_col).cast("long").alias(id_col), sanitized_text().alias("text")
    )


def count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of the ``text`` column in UTF-8 bytes."""
    num_rows, num_bytes = df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return num_rows, num_bytes or 0


def pack_record(df: DataFrame) -> Column:
    """Pack all columns into a single struct to avoid name collisions with an operator's columns."""
    return F.struct(*columns(df.columns)).alias(RECORD_COL)


def tie_break_key(df: DataFrame) -> Column:
    """Return a deterministic sort key for records of ``df`` that have the same id and text."""
    return F.xxhash64(
        *[
            F.col(RECORD_COL)[name]
            for name, dtype in df.dtypes
            if name != "text" and "map<" not in dtype
        ]
    )


def unpack_record(df: DataFrame, extra_cols: Mapping[str, Column | str]) -> DataFrame:
    """Unpack the :func:`pack_record` struct and append ``extra_cols``, replacing any columns with the same name."""
    retained_cols = [
        name
        for name in df.schema[RECORD_COL].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col(RECORD_COL)[name].alias(name) for name in retained_cols],
        *alias_columns(extra_cols)
    )
