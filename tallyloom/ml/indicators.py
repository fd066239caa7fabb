"""Exclusive feature bundling for tree training: combine two mutually exclusive indicators into one feature.

The bundled feature is -1 for the first indicator, 1 for the second and 0 otherwise. It allows exactly the same two
splits as the original indicators, but MLlib has one fewer value to aggregate per row and tree level.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ml.features import FEATURES_COL
from tallyloom.runtime import new_scratch_path


@dataclass(frozen=True)
class IndicatorPairs:
    """Indicator pairs in vectors of ``width`` features. ``partners`` maps each pair's first index to its second."""

    partners: Mapping[int, int]
    width: int

    @property
    def kept(self) -> list[int]:
        """Original feature indices retained after bundling. Each pair uses the index of its first indicator."""
        return sorted(set(range(self.width)) - set(self.partners.values()))

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` vector with an array in which each indicator pair is bundled into one value."""
        features = F.col(FEATURES_COL)
        values = [
            (
                features[self.partners[i]] - features[i]
                if i in self.partners
                else features[i]
            )
            for i in self.kept
        ]
        return df.withColumn(FEATURES_COL, vector_to_array(FEATURES_COL)).withColumn(
            FEATURES_COL, F.array(*values)
        )

    def _wide_node(self, node: Column) -> Column:
        feature_idx = node["split"]["featureIndex"]
        threshold = F.get(node["split"]["leftCategoriesOrThreshold"], 0)
        first_idx = F.get(F.lit(self.kept), feature_idx)
        second_idx = F.get(
            F.lit([self.partners.get(i, -1) for i in self.kept]), feature_idx
        )
        indicator_node = node.withField("split.leftCategoriesOrThreshold", F.lit([0.5]))
        swapped_node = indicator_node.withField(
            "leftChild", node["rightChild"]
        ).withField("rightChild", node["leftChild"])
        return (
            F.when(feature_idx < 0, node)
            .when(second_idx < 0, node.withField("split.featureIndex", first_idx))
            .when(
                threshold < 0, swapped_node.withField("split.featureIndex", first_idx)
            )
            .otherwise(indicator_node.withField("split.featureIndex", second_idx))
        )

    def widened(self, model: Model, spark: SparkSession) -> Model:
        """Convert an ensemble trained on bundled features to use the originals by rewriting its saved node table."""
        source_path = new_scratch_path(spark, "model")
        target_path = new_scratch_path(spark, "model")
        model.save(source_path)
        metadata_df = spark.read.text(f"{source_path}/metadata")
        updated_metadata = json.loads(metadata_df.first().value) | {
            "numFeatures": self.width
        }
        metadata_df.select(F.lit(json.dumps(updated_metadata))).write.text(
            f"{target_path}/metadata"
        )
        spark.read.parquet(f"{source_path}/treesMetadata").write.parquet(
            f"{target_path}/treesMetadata"
        )
        nodes_df = spark.read.parquet(f"{source_path}/data")
        nodes_df.withColumn(
            "nodeData", self._wide_node(F.col("nodeData"))
        ).write.parquet(f"{target_path}/data")
        return type(model).load(target_path)
