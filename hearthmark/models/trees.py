"""Decision tree and random forest regressors, both trained with Spark ML."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hearthmark.functions.numbers import null_to_zero
from hearthmark.models.base import Model, Regressor
from hearthmark.models.shards import repartition_by_id, shard_count
from hearthmark.schemas import NUM_FOLDS, SEED
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

# The last digits of a mean depend on row order and, unless rounded, would break ties between equally good splits.
INTERCEPT_DECIMALS = 9

# Cache size per row and tree with node id caching enabled: the bootstrap sample and the node ids of the last levels.
CACHED_BYTES_PER_DRAW = 20

# Maximum ratio of that cache to free storage memory. The excess spills to disk, so this bounds executor disk usage.
MAX_CACHE_OVERFLOW = 8

# Above this row count one forest saturates the cluster, and training several concurrently would only use more memory.
MOST_ROWS_SIDE_BY_SIDE = 200_000


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted Spark ML pipeline whose trees predict the label's offset from ``intercept``."""

    intercept: float
    pipeline: PipelineModel

    SCHEMA = "intercept DOUBLE"

    def predict(self, rows: DataFrame) -> DataFrame:
        predictions = self.pipeline.transform(rows).drop("features")
        return predictions.withColumn("prediction", self.intercept + col("prediction"))

    def save(self, version: Version) -> None:
        version.write(
            model=create_small_df(version.spark, [(self.intercept,)], self.SCHEMA)
        )
        self.pipeline.save(version.path_of("trees"))

    @classmethod
    def load(cls, version: Version) -> "TreeModel":
        return cls(
            version.read("model", cls.SCHEMA).first().intercept,
            PipelineModel.load(version.path_of("trees")),
        )


def _free_cache_bytes(spark: SparkSession) -> int:
    """Return the application's remaining storage memory, in bytes."""
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    free_bytes = 0
    while memory_statuses.hasNext():
        free_bytes += memory_statuses.next()._2()
    return free_bytes


def _fit_trees(
    estimator: Estimator, train: DataFrame, features: Sequence[str]
) -> TreeModel:
    """Fit a tree estimator, repartitioning by id first because Spark ML draws its random numbers per partition.

    The labels are centred, so that a tree with an empty bootstrap sample predicts their mean rather than zero.
    """
    count, mean = train.agg(F.count("*"), null_to_zero(avg("label"))).first()
    intercept = round(mean, INTERCEPT_DECIMALS)
    rows = repartition_by_id(train, shard_count(count)).select(
        *features, (col("label") - intercept).alias("label")
    )
    if not count:
        # Spark ML rejects empty input. As in the other model families, a model trained on no rows predicts zero.
        rows = create_small_df(
            train.sparkSession, [[0.0] * len(rows.columns)], rows.schema
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return TreeModel(intercept, Pipeline(stages=[assembler, estimator]).fit(rows))


@dataclass(frozen=True)
class DecisionTree(Regressor):
    """A single squared-error regression tree. Its predictions include each row's ``leaf`` index."""

    depth: int = 14
    min_leaf_rows: int = 8
    bins: int = 128

    def fit(self, train: DataFrame, features: Sequence[str]) -> TreeModel:
        tree = DecisionTreeRegressor(
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            leafCol="leaf",
            seed=SEED,
        )
        return _fit_trees(tree, train, features)


@dataclass(frozen=True)
class RandomForest(Regressor):
    """Averages squared-error regression trees, each trained on a bootstrap sample of all rows."""

    trees: int = 100
    depth: int = 9
    min_leaf_rows: int = 3
    bins: int = 48
    feature_share: float = 0.5

    def fit(self, train: DataFrame, features: Sequence[str]) -> TreeModel:
        cached_bytes = train.count() * self.trees * CACHED_BYTES_PER_DRAW
        forest = RandomForestRegressor(
            numTrees=self.trees,
            bootstrap=True,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            featureSubsetStrategy=str(self.feature_share),
            # Avoids traversing every tree from its root at each level, which is slower than reading node ids from disk.
            cacheNodeIds=cached_bytes
            <= MAX_CACHE_OVERFLOW * _free_cache_bytes(train.sparkSession),
            checkpointInterval=-1,
            seed=SEED,
        )
        return _fit_trees(forest, train, features)

    def fit_folds(self, folded_df: DataFrame, features: Sequence[str]) -> list[Model]:
        if folded_df.count() <= MOST_ROWS_SIDE_BY_SIDE:
            return super().fit_folds(folded_df, features)
        return [
            self.fit(folded_df.filter(col("fold") != fold), features)
            for fold in range(NUM_FOLDS)
        ]
