"""Feature vectors and the train/test split for bank customers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ml.features import FEATURES_COL, FeatureEncoder
from tallyloom.ml.splits import SPLIT_COL, held_out_rows, random_split, training_rows
from tallyloom.operators.cleaning import drop_missing
from tallyloom.sources.store import TableStore, open_run_store
from tallyloom.sources.tables import read_raw

VECTORS_TABLE = "feature_vectors"
ENCODING_TABLE = "feature_encoding"
KEY = "customer_id"
LABEL = "exited"
TEST_SHARE = 0.3
# IDs and names are excluded because they do not predict churn, and ``complain`` because it leaks the label.
NUMERIC = (
    "credit_score",
    "age",
    "tenure",
    "balance",
    "num_products",
    "salary",
    "points",
)
CATEGORICAL = (
    "has_card",
    "is_active",
    "satisfaction",
    "card_type",
    "gender",
    "country",
)


def read_complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank customers, dropping rows with any missing value."""
    return drop_missing(read_raw(spark, data_dir, "bank_customers"))


@dataclass(frozen=True)
class ChurnData:
    """The split, label and features of each complete customer record, with the encoder fitted on the training set."""

    vectors: DataFrame
    encoder: FeatureEncoder

    @classmethod
    def prepare(cls, store: TableStore, data_dir: str) -> "ChurnData":
        """Hold out 30% of customers, fit the encoder on the rest and save it with all vectors. Reuses saved results."""
        if store.has(VECTORS_TABLE) and store.has(ENCODING_TABLE):
            return cls(
                store.read(VECTORS_TABLE),
                FeatureEncoder.from_table(store.read(ENCODING_TABLE)),
            )
        customers = random_split(
            read_complete_customers(store.spark, data_dir), [KEY], TEST_SHARE
        )
        encoder = FeatureEncoder.fit(training_rows(customers), NUMERIC, CATEGORICAL)
        vectors = encoder.transform(customers).select(
            KEY, SPLIT_COL, LABEL, FEATURES_COL
        )
        published = store.publish(
            {VECTORS_TABLE: vectors, ENCODING_TABLE: encoder.to_table(store.spark)}
        )
        return cls(published[VECTORS_TABLE], encoder)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.encoder.names)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return training_rows(self.vectors).drop(SPLIT_COL)

    @property
    def test(self) -> DataFrame:
        """The held-out test set used for evaluation. It is never resampled or filtered."""
        return held_out_rows(self.vectors).drop(SPLIT_COL)


def bank_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each customer's scaled and encoded features in long format. Also writes the vectors and fitted encoder."""
    data = ChurnData.prepare(open_run_store(spark, data_dir, output), data_dir)
    exploded = data.vectors.select(
        "*", F.posexplode(FEATURES_COL).alias("position", "feature_value")
    )
    feature_name = F.get(F.lit(data.encoder.names), F.col("position")).alias("feature")
    return exploded.select(KEY, feature_name, SPLIT_COL, LABEL, "feature_value")
