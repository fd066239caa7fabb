"""MLlib tree ensembles and logistic regression for DataFrames with a ``features`` array column."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column, columns, indicator
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.ml.features import FEATURES_COL
from tallyloom.ml.indicators import IndicatorPairs
from tallyloom.runtime import (
    MAX_CONCURRENT_JOBS,
    checkpoint,
    run_concurrently,
    releasing_shuffles,
    task_count,
)

# Training launches thousands of short jobs, so tasks must amortise their scheduling overhead but still fit in memory:
# a forest stores a weight and a node ID per row and tree, which is over a kilobyte per row.
FEWEST_ROWS_PER_TASK = 6_000
MOST_ROWS_PER_TASK = 250_000
# Boosting stores only four bytes per feature plus about 100 bytes for each row, so its tasks can hold more rows.
BOOSTED_BYTES_PER_TASK = 256 * 1024 * 1024
# Minimum row count at which boosting on paired indicators saves more time than converting the model back costs.
PAIRED_ROWS = 250_000
# Above this potential leaf count, serialising a boosted tree with later jobs costs more than checkpointing.
LARGE_TREE_LEAVES = 2_000
# Each fit caches its own copy of the data. Rows that spill to disk are re-read for every tree level.
CACHED_ROWS_PER_CORE = 1_000_000
# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
MAX_SUBFORESTS = 4
# At or above this row count and depth, a classification forest is fitted as small subforests ("groves").
GROVE_ROWS = 50_000
GROVE_DEPTH = 10
TREES_PER_GROVE = 10
# Each leaf holds at least 0.01% of the rows, which bounds the model size regardless of the input size.
# The minimum information gain prevents splits on floating-point error.
COMMON_TREE_PARAMS = {
    "minWeightFractionPerNode": 1e-4,
    "minInfoGain": 1e-12,
    "seed": DEFAULT_SEED,
}
# Cache each row's node IDs; otherwise MLlib re-serialises all the trees at every level.
COMMON_FOREST_PARAMS = COMMON_TREE_PARAMS | {"cacheNodeIds": True}

# Per-model overrides of a job's default MLlib parameters, such as {"forest": {"maxDepth": 12}}.
TreeSettings = Mapping[str, Mapping[str, object]]


def _label_metadata(classes: int | None) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}


def with_vectors(df: DataFrame, width: int) -> DataFrame:
    """Convert the ``features`` array to an MLlib vector."""
    return df.withColumn(FEATURES_COL, array_to_vector(FEATURES_COL)).withMetadata(
        FEATURES_COL, {"ml_attr": {"num_attrs": width}}
    )


def _build_forest(trees: Sequence[JavaObject]) -> RandomForestClassificationModel:
    """Build a standard MLlib forest from fitted trees without moving them out of the JVM."""
    package = SparkSession.active()._jvm.org.apache.spark.ml.classification
    model_cls = RandomForestClassificationModel
    java_trees = model_cls._new_java_array(
        trees, package.DecisionTreeClassificationModel
    )
    first_tree = trees[0]
    forest = package.RandomForestClassificationModel(
        first_tree.uid(), java_trees, first_tree.numFeatures(), first_tree.numClasses()
    )
    return model_cls(forest)


def truncate_forest(
    forest: RandomForestClassificationModel, trees: int
) -> RandomForestClassificationModel:
    """Return a forest containing only the first ``trees`` trees."""
    return forest._copyValues(
        _build_forest(list(forest._java_obj.trees())[:trees]), {forest.numTrees: trees}
    )


def max_concurrent_fits(spark: SparkSession, rows: int) -> int:
    """Return how many fits of this size can run concurrently without evicting each other's cached data."""
    cache_capacity = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(cache_capacity // max(rows, 1), MAX_CONCURRENT_JOBS))


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors and labels, checkpointed for iterative training.

    Rows are partitioned and sorted by key, so a seed produces the same model regardless of input partitioning.
    ``partners`` optionally pairs the indices of mutually exclusive binary features.
    """

    table: DataFrame
    rows: int
    width: int
    partners: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        label: ColumnLike,
        width: int,
        classes: int | None = None,
        concurrent_fits: int = 1,
        core_shares: int = 1,
    ) -> "TrainingSet":
        """Build a training set from ``df``, which should be cheap to scan twice.

        Class labels are zero-based; omit ``classes`` for regression. Concurrent fits keep the cores busy together,
        so the minimum rows per task scales with ``concurrent_fits``. Each task shuffles a histogram per tree node,
        so training sets that are always fitted together divide the cores into ``core_shares``.
        """
        rows = df.count()
        num_tasks = task_count(
            df.sparkSession,
            rows,
            FEWEST_ROWS_PER_TASK * concurrent_fits,
            MOST_ROWS_PER_TASK,
            core_shares,
        )
        num_cores = math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / core_shares
        )
        # Round up to a multiple of the core count so cores do not idle during the last task wave of each tree level.
        num_tasks += -num_tasks % num_cores if num_tasks > num_cores else 0
        sorted_df = df.repartition(num_tasks, *columns(keys)).sortWithinPartitions(
            *columns(keys)
        )
        labelled_df = sorted_df.select(
            FEATURES_COL,
            to_column(label)
            .cast("double")
            .alias("label", metadata=_label_metadata(classes)),
        )
        return cls(checkpoint(with_vectors(labelled_df, width)), rows, width)

    @property
    def room_for_fits(self) -> int:
        """The maximum number of concurrent fits on this training set."""
        return max_concurrent_fits(self.table.sparkSession, self.rows)

    def needs_groves(self, estimator: Estimator) -> bool:
        """Return whether the estimator is a classification forest that will grow thousands of nodes per tree here."""
        is_deep_forest = (
            isinstance(estimator, RandomForestClassifier)
            and estimator.getMaxDepth() >= GROVE_DEPTH
        )
        return is_deep_forest and self.rows >= GROVE_ROWS

    def _fit_groves(
        self, forest: RandomForestClassifier
    ) -> RandomForestClassificationModel:
        """Fit small subforests on the full training set and merge them into one forest.

        Each task shuffles a histogram per node, which for deep trees costs more than aggregating its rows. The data is
        therefore coalesced to as few partitions as memory allows, and concurrent subforest fits keep the cores busy.
        """
        spark = self.table.sparkSession
        num_trees = forest.getNumTrees()
        num_partitions = self.table.rdd.getNumPartitions()
        num_tasks = math.ceil(
            num_partitions / max(1, MOST_ROWS_PER_TASK * num_partitions // self.rows)
        )
        coalesced_df = self.table.coalesce(num_tasks)

        def fit_subforest(offset: int) -> list[JavaObject]:
            subforest = forest.copy().setNumTrees(
                min(TREES_PER_GROVE, num_trees - offset)
            )
            return list(
                subforest.setSeed(forest.getSeed() ^ (offset << 32))
                ._to_java()
                .fit(coalesced_df._jdf)
                .trees()
            )

        concurrency = max(1, 2 * spark.sparkContext.defaultParallelism // num_tasks)
        subforests = run_concurrently(
            spark, fit_subforest, range(0, num_trees, TREES_PER_GROVE), concurrency
        )
        return forest._copyValues(
            _build_forest([tree for subforest in subforests for tree in subforest])
        )

    def _fit_boosted(self, booster: GBTClassifier | GBTRegressor) -> Model:
        """Fit boosted trees with minimal overhead per tree level, since levels run as sequential Spark jobs.

        Each task receives the trees and shuffles a histogram per node, so one task per core is used if memory allows.
        Tasks receive every tree built since the last checkpoint, so large trees trigger a checkpoint every iteration.
        """
        spark = self.table.sparkSession
        num_partitions = self.table.rdd.getNumPartitions()
        tries_both_splits = (
            booster.getFeatureSubsetStrategy() == "all" and booster.getMaxBins() > 2
        )
        if self.partners and self.rows >= PAIRED_ROWS and tries_both_splits:
            pairs = IndicatorPairs(self.partners, self.width)
            reduced_set = TrainingSet(
                with_vectors(pairs.narrowed(self.table), len(pairs.kept)),
                self.rows,
                len(pairs.kept),
            )
            return pairs.widened(reduced_set._fit_boosted(booster), spark)
        min_leaf_size = max(
            booster.getMinInstancesPerNode(),
            booster.getMinWeightFractionPerNode() * self.rows,
        )
        max_leaves = min(2 ** booster.getMaxDepth(), self.rows / min_leaf_size)
        if max_leaves > LARGE_TREE_LEAVES and not booster.isSet(
            booster.checkpointInterval
        ):
            booster = booster.copy().setCheckpointInterval(1)
        tasks_per_core = math.ceil(
            num_partitions / spark.sparkContext.defaultParallelism
        )
        max_factor = max(
            1,
            BOOSTED_BYTES_PER_TASK
            * num_partitions
            // (self.rows * (4 * self.width + 100)),
        )
        coalesce_factor = max(
            n
            for n in range(1, min(max_factor, tasks_per_core) + 1)
            if tasks_per_core % n == 0
        )
        return booster.fit(
            self.table.coalesce(math.ceil(num_partitions / coalesce_factor))
            if coalesce_factor > 1
            else self.table
        )

    def _fit(self, estimator: Estimator) -> Model:
        if isinstance(estimator, Pipeline):
            *feature_stages, final_stage = estimator.getStages()
            preprocessor = Pipeline(stages=feature_stages).fit(self.table)
            preprocessed_set = replace(self, table=preprocessor.transform(self.table))
            return PipelineModel(
                [*preprocessor.stages, preprocessed_set._fit(final_stage)]
            )
        if isinstance(estimator, GBTClassifier | GBTRegressor):
            return self._fit_boosted(estimator)
        return (
            self._fit_groves(estimator)
            if self.needs_groves(estimator)
            else estimator.fit(self.table)
        )

    def fit(self, estimator: Estimator) -> "FittedModel":
        """Fit an MLlib estimator, releasing the histogram shuffles that would accumulate with each tree level."""
        with releasing_shuffles(self.table.sparkSession):
            return FittedModel(self._fit(estimator) if self.rows else None, self.width)


def _with_prediction(model: OneVsRestModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``, the class with the highest margin, breaking ties by lowest class index.

    Equivalent to the model's own ``transform``, but avoids running a Python UDF per class.
    """
    margin_cols = [f"_margin_{class_index}" for class_index in range(len(model.models))]
    for name, binary_model in zip(margin_cols, model.models):
        margin = vector_to_array(binary_model.getRawPredictionCol())[1]
        df = binary_model.transform(df).select(*columns(df.columns), margin.alias(name))
    margins = F.array(*margin_cols)
    return df.withColumn(
        "prediction",
        (F.array_position(margins, F.array_max(margins)) - 1).cast("double"),
    )


@dataclass(frozen=True)
class FittedModel:
    """An MLlib model wrapper that scores DataFrames with a ``features`` array. If the training set was empty,
    ``model`` is None and scoring returns an empty DataFrame."""

    model: Model | None
    width: int

    def _score(self, df: DataFrame, output: ColumnLike, name: str) -> DataFrame:
        if self.model is None:
            return df.limit(0).withColumn(name, F.lit(None).cast("double"))
        vectors_df = with_vectors(
            df.select(F.struct(*columns(df.columns)).alias("_row"), FEATURES_COL),
            self.width,
        )
        is_one_vs_rest = isinstance(self.model, OneVsRestModel)
        scored_df = (
            _with_prediction(self.model, vectors_df)
            if is_one_vs_rest
            else self.model.transform(vectors_df)
        )
        return scored_df.select("_row.*", to_column(output).alias(name))

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the predicted value or class."""
        return self._score(df, "prediction", name)

    def classify(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the ``probability`` of class 1 and a ``predicted`` label that is 1 when it exceeds the threshold."""
        scored_df = self._score(df, vector_to_array("probability")[1], "probability")
        return scored_df.withColumn(
            "predicted", indicator(F.col("probability") > threshold)
        )

    def importances(self, names: Sequence[str]) -> list[tuple[str, float]]:
        """Return a tree ensemble's impurity-based feature importances in descending order."""
        scores = (
            self.model.featureImportances.toArray().tolist()
            if self.model
            else [0.0] * len(names)
        )
        return sorted(zip(names, scores), key=lambda entry: (-entry[1], entry[0]))


def logistic_regression(rows: int, inverse_reg: float = 1.0) -> LogisticRegression:
    """Create an estimator that minimises log loss summed over ``rows`` rows plus ``||w||^2 / (2 * inverse_reg)``."""
    return LogisticRegression(
        regParam=1 / (inverse_reg * max(rows, 1)),
        standardization=False,
        tol=1e-9,
        maxIter=1000,
    )


def fit_logistic(df: DataFrame, is_positive: Column, width: int) -> FittedModel:
    """Fit :func:`logistic_regression`. The objective is convex, so the rows do not need to be sorted.

    Inputs too large for one task are repartitioned, because a small file can expand into many wide vectors.
    """
    rows = df.count()
    num_tasks = task_count(
        df.sparkSession, rows, FEWEST_ROWS_PER_TASK, MOST_ROWS_PER_TASK
    )
    partitioned_df = (
        df.repartition(num_tasks, *columns(df.columns))
        if rows > MOST_ROWS_PER_TASK
        else df.coalesce(num_tasks)
    )
    labelled_df = partitioned_df.select(
        FEATURES_COL,
        indicator(is_positive)
        .cast("double")
        .alias("label", metadata=_label_metadata(2)),
    )
    return TrainingSet(with_vectors(labelled_df, width), rows, width).fit(
        logistic_regression(rows)
    )


def forest_classifier(**settings) -> RandomForestClassifier:
    """Create a forest of 100 fully grown trees. Here and below, ``settings`` are MLlib params; unknown ones raise."""
    defaults = {"numTrees": 100, "maxDepth": MAX_DEPTH, "featureSubsetStrategy": "sqrt"}
    return RandomForestClassifier(**COMMON_FOREST_PARAMS | defaults | settings)


def bagging_classifier(**settings) -> RandomForestClassifier:
    """Create a bagging ensemble of ten trees, each using a bootstrap sample and all features."""
    return forest_classifier(
        **{"numTrees": 10, "featureSubsetStrategy": "all"} | settings
    )


def boosted_classifier(classes: int = 2, **settings) -> Estimator:
    """Create a classifier of 100 gradient-boosted trees of depth 6, using one-vs-rest for more than two classes.

    MLlib does not regularise leaf values, so a minimum leaf size prevents overfitting to individual rows.
    """
    defaults = {
        "maxIter": 100,
        "maxDepth": 6,
        "stepSize": 0.1,
        "minInstancesPerNode": 10,
    }
    booster = GBTClassifier(**COMMON_TREE_PARAMS | defaults | settings)
    return (
        booster
        if classes <= 2
        else OneVsRest(classifier=booster, parallelism=MAX_CONCURRENT_JOBS)
    )


def forest_regressor(**settings) -> RandomForestRegressor:
    """Create a random forest of 100 bootstrapped trees that use all features and have at least four rows per leaf.

    As in :func:`boosted_regressor`, the default depth is where the error on held-out store revenue stops improving.
    """
    defaults = {
        "numTrees": 100,
        "maxDepth": 10,
        "minInstancesPerNode": 4,
        "featureSubsetStrategy": "all",
    }
    return RandomForestRegressor(
        **COMMON_FOREST_PARAMS | {"maxBins": 64} | defaults | settings
    )


def boosted_regressor(**settings) -> GBTRegressor:
    """Create a regressor of 100 gradient-boosted trees with a learning rate of 0.1."""
    defaults = {
        "maxIter": 100,
        "stepSize": 0.1,
        "maxDepth": 10,
        "minInstancesPerNode": 20,
        "maxBins": 64,
    }
    return GBTRegressor(**COMMON_TREE_PARAMS | defaults | settings)


def split_into_subforests(estimator: Estimator) -> list[Estimator]:
    """Split a regression forest into equal subforests whose mean prediction is equivalent to a full forest's.

    MLlib splits a deep forest's nodes in sequential batches, whereas subforests can be fitted concurrently.
    Any other estimator is returned unchanged in a single-element list.
    """
    if not isinstance(estimator, RandomForestRegressor):
        return [estimator]
    num_trees = estimator.getNumTrees()
    seed = estimator.getSeed()
    num_subforests = max(
        count for count in range(1, MAX_SUBFORESTS + 1) if num_trees % count == 0
    )
    return [
        estimator.copy()
        .setNumTrees(num_trees // num_subforests)
        .setSeed(seed + (i << 32))
        for i in range(num_subforests)
    ]


def get_model_settings(trees: TreeSettings | None, model: str) -> dict[str, object]:
    """Return the parameter overrides for ``model`` from a job's ``trees`` option."""
    return dict((trees or {}).get(model, {}))
