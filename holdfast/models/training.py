"""Train logistic regression, decision tree and random forest churn models.

Churn features have low cardinality, so duplicate rows are first aggregated into weighted examples,
which every model then iterates over. Logistic regression and the decision tree use MLlib. The
forest uses ``grow_forest``, since MLlib's bootstrap cannot sample from aggregated rows.
"""

import math
from collections.abc import Sequence
from ctypes import c_int32
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.errors import TrainingError
from holdfast.functions.numeric import as_feature
from holdfast.models.forest import grow_forest
from holdfast.models.model import ChurnModel, ModelInput
from holdfast.models.scaling import fit_scaling, standardize
from holdfast.operators.staging import stage
from holdfast.settings import LABEL, SEED
from holdfast.sources.storage import scratch_path

MAX_ITERATIONS = 1000
# Maximum tree depth supported by MLlib.
FULL_DEPTH = 30
# Default number of quantiles per feature that a forest uses as split candidates.
FOREST_BINS = 64

_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Examples:
    """Deduplicated training rows, weighted by ``copies``, and their fitted scaling parameters."""

    tally: DataFrame
    scaling: tuple[ModelInput, ...]

    def where(self, condition: str) -> "Examples":
        """Filter the examples, keeping the same scaling parameters."""
        return Examples(self.tally.where(condition), self.scaling)

    @cached_property
    def size(self) -> Row:
        """Counts of distinct ``examples``, source ``rows`` and ``churned`` rows."""
        return self.tally.selectExpr(
            "count(*) AS examples",
            "coalesce(sum(copies), 0) AS rows",
            f"coalesce(sum(copies * {LABEL}), 0) AS churned",
        ).first()


def count_distinct_examples(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Group by features, label and ``by``, storing each group's row count in ``copies``."""
    feature_columns = (as_feature(feature).alias(feature) for feature in features)
    return df.groupBy(*feature_columns, LABEL, *by).agg(F.count("*").alias("copies"))


def prepare_examples(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> Examples:
    """Aggregate rows into weighted examples, also grouping on ``by``, and fit feature scaling."""
    weighted_df = stage(count_distinct_examples(df, features, by))
    return Examples(weighted_df, fit_scaling(weighted_df, features, weight="copies"))


def fit_logistic(examples: Examples, inverse_penalty: float = 1.0) -> ChurnModel:
    """Fit an L2-regularized logistic regression model.

    Minimizes the total log loss times ``inverse_penalty``, plus half the sum of squared weights.
    """
    if not 0 < examples.size.churned < examples.size.rows:
        raise TrainingError("A logistic model needs training rows of both classes")
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        tol=1e-12,
        # MLlib averages the loss, so the penalty is divided by the number of rows as well.
        regParam=1 / (inverse_penalty * examples.size.rows),
        standardization=False,
        weightCol="weight",
    )
    scaled_examples = replace(
        examples, tally=standardize(examples.tally, examples.scaling)
    )
    mllib_model = estimator.fit(_vectorize(scaled_examples))
    weights = zip(examples.scaling, mllib_model.coefficients.toArray().tolist())
    inputs = tuple(replace(scaler, weight=weight) for scaler, weight in weights)
    return ChurnModel("logistic", inputs, mllib_model.intercept)


def fit_tree(examples: Examples) -> ChurnModel:
    """Fit a decision tree on all rows and features until no split reduces Gini impurity.

    A feature can be split between any two of its values, regardless of cardinality.
    """
    estimator = _gini_tree(_required_max_bins(examples))
    nodes = _extract_tree_nodes(examples, estimator.fit(_vectorize(examples)))
    return ChurnModel("tree", examples.scaling, nodes=nodes)


def fit_forest(
    examples: Examples,
    trees: int,
    depth: int,
    seed: int = SEED,
    bins: int = FOREST_BINS,
) -> ChurnModel:
    """Fit a random forest on bootstrap samples, considering sqrt(n_features) features per split.

    Features with more than ``bins`` distinct values use only ``bins`` quantiles as split candidates.
    """
    _require_rows(examples)
    nodes = grow_forest(examples.tally, examples.scaling, trees, depth, bins, seed)
    return ChurnModel("forest", examples.scaling, nodes=nodes)


def _require_rows(examples: Examples) -> None:
    if not examples.size.rows:
        raise TrainingError("There are no rows to train on")


def _required_max_bins(examples: Examples) -> int:
    cardinality_df = examples.tally.select(
        *(F.count_distinct(s.feature) for s in examples.scaling)
    )
    bins = max(2, *cardinality_df.first())
    # MLlib samples bins * bins examples to find split candidates; that product can overflow int32.
    while c_int32(bins * bins).value < min(examples.size.examples, 1 << 30):
        bins += 1
    return bins


def _gini_tree(bins: int) -> RandomForestRegressor:
    """Build an estimator for an unpruned decision tree with Gini splits.

    The variance of a 0/1 label is half its Gini impurity, so the regressor chooses the same splits
    and its leaves hold the churn probability. MLlib's classifier would merge sibling leaves of the
    same class, losing the probabilities that risk tiers depend on.
    """
    return RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        maxDepth=FULL_DEPTH,
        maxBins=bins,
        featureSubsetStrategy="all",
        weightCol="weight",
        seed=SEED,
        cacheNodeIds=True,
        checkpointInterval=12,
    )


def _vectorize(examples: Examples) -> DataFrame:
    """Convert examples to MLlib's ``features``, ``label`` and ``weight`` columns."""
    _require_rows(examples)
    # MLlib samples per partition. Deterministic partitioning and sorting make the fit
    # reproducible regardless of storage layout or cluster configuration.
    features = [scaler.feature for scaler in examples.scaling]
    key_columns = [*features, LABEL, "copies"]
    num_partitions = max(math.ceil(examples.size.examples / _ROWS_PER_TASK), 2)
    partitioned_df = examples.tally.repartition(num_partitions, *key_columns)
    return partitioned_df.sortWithinPartitions(*key_columns).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
        F.col("copies").cast("double").alias("weight"),
    )


def _extract_tree_nodes(examples: Examples, mllib_model: Model) -> pa.Table:
    """Save the MLlib model and read back its nodes, which Python cannot otherwise access.

    Splits are invariant to scaling, so trees are fitted on raw values and their thresholds are
    scaled here. This keeps rounding error in a mean from changing which branch a row takes.
    """
    spark = examples.tally.sparkSession
    path = scratch_path(spark)
    mllib_model.save(path)
    raw_nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    feature_index = F.col("split.featureIndex")
    scaling_columns = {
        attr: F.get(
            F.lit([getattr(scaler, attr) for scaler in examples.scaling]), feature_index
        )
        for attr in ("feature", "center", "spread")
    }
    nodes_df = raw_nodes_df.withColumns(scaling_columns).selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "feature",
        "(get(split.leftCategoriesOrThreshold, 0) - center) / spread AS threshold",
        "nullif(leftChild, -1) AS left_node",
        "nullif(rightChild, -1) AS right_node",
        "prediction AS churn_share",
    )
    return nodes_df.toArrow()
