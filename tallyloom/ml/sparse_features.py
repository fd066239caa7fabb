"""Sparse feature vectors for high-cardinality categorical columns. Levels are stored in a DataFrame and joined."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyloom.functions.columns import to_column, is_finite, alias_columns
from tallyloom.ml.features import FEATURES_COL
from tallyloom.operators.joins import SkewedKeys, skew_join
from tallyloom.operators.ranking import with_row_number
from tallyloom.runtime import materialize
from tallyloom.sources.literals import literal_table


def _ranges(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    finite_values = [
        F.when(is_finite(name), to_column(name).cast("double")) for name in numeric_cols
    ]
    _, *ranges = df.agg(
        F.count("*"), *[F.array(F.min(value), F.max(value)) for value in finite_values]
    ).first()
    rows = [
        (position, name, name, *ranges[position])
        for position, name in enumerate(numeric_cols)
    ]
    schema = "position int, feature string, column_name string, low double, high double"
    return literal_table(df.sparkSession, rows, schema)


def _levels(df: DataFrame, categorical_cols: Sequence[str], offset: int) -> DataFrame:
    string_values = F.array(
        *[to_column(name).cast("string") for name in categorical_cols]
    ).cast("array<string>")
    levels_df = materialize(
        df.select(F.posexplode(string_values).alias("order", "level"))
        .dropna()
        .distinct()
    )
    # Small enough to broadcast: one reference level per column.
    reference_df = F.broadcast(
        levels_df.groupBy("order").agg(F.min("level").alias("level"))
    )
    indexed_df = with_row_number(
        levels_df.join(reference_df, levels_df.columns, "left_anti"),
        levels_df.columns,
        "place",
    )
    name = F.get(F.lit(list(categorical_cols)).cast("array<string>"), F.col("order"))
    position = (F.col("place") - 1 + offset).cast("int")
    feature = F.concat_ws("_", name, "level")
    return indexed_df.select(
        *alias_columns({"position": position, "feature": feature, "column_name": name}),
        "level",
    )


@dataclass(frozen=True)
class SparseEncoder:
    """Min-max scales numeric columns and one-hot encodes categorical columns into sparse vectors.

    ``table`` has one row per vector ``position``, with its ``feature`` name, source column, and range or ``level``.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "SparseEncoder":
        """Index the numeric columns, then each categorical column's levels in string order, dropping the first."""
        levels_df = _levels(df, categorical_cols, len(numeric_cols))
        return cls(
            _ranges(df, numeric_cols).unionByName(levels_df, allowMissingColumns=True)
        )

    def transform(self, df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
        """Add ``features`` in MLlib's vector struct layout, and a ``NAME_position`` index per categorical column.

        Numeric values are scaled by their fitted range without clipping, and are 0 if the value or range is missing.
        Null, reference (lowest) and unseen levels get a null position.
        """
        entries = []
        for stats in sorted(
            self.table.filter("level IS NULL").collect(), key=lambda row: row.position
        ):
            if stats.low is not None:
                scaled = (to_column(stats.column_name) - stats.low) / (
                    stats.high - stats.low or 1.0
                )
                entries.append(
                    (
                        F.lit(stats.position),
                        F.when(is_finite(stats.column_name), scaled),
                    )
                )
        encoded_df = df
        for name in categorical_cols:
            levels_df = self.table.filter(F.col("column_name") == name).select(
                "level", "position"
            )
            lookup_df = levels_df.toDF("_level", f"{name}_position")
            join_key = to_column(name).cast("string").alias("_level")
            keyed_df = encoded_df.select("*", join_key)
            skewed_keys = SkewedKeys(df.select(join_key))
            encoded_df = skew_join(
                keyed_df, lookup_df, ["_level"], "left", skewed_keys
            ).drop("_level")
            entries.append((to_column(f"{name}_position"), F.lit(1.0)))
        pairs = F.array(
            *[
                F.struct(index.alias("at"), value.alias("value"))
                for index, value in entries
            ]
        )
        nonzero_pairs = F.sort_array(
            F.filter(pairs, lambda pair: pair["at"].isNotNull() & (pair["value"] != 0))
        )
        vector_fields = {
            "type": F.lit(0).cast("byte"),
            "size": F.lit(self.table.count()),
        }
        vector_fields |= {
            "indices": nonzero_pairs["at"],
            "values": nonzero_pairs["value"],
        }
        return encoded_df.withColumn(
            FEATURES_COL, F.struct(*alias_columns(vector_fields))
        )


def read_sparse_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read encoded rows from Parquet, loading ``features`` as MLlib sparse vectors."""
    file_schema = spark.read.parquet(path).schema
    fields = [
        StructField(FEATURES_COL, VectorUDT()) if field.name == FEATURES_COL else field
        for field in file_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
