"""Fitted models as plain data, and their serialization to a single table row.

A model includes its feature names and scaling parameters, so it is self-contained when loaded.
"""

from dataclasses import asdict, dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.functions.numeric import as_feature
from holdfast.models.trees import Trees
from holdfast.sources.schemas import MODEL_BODY, TREE_NODE, schema_of
from holdfast.sources.storage import require_input

LINEAR_KINDS = ("logistic", "margin", "class_only")
TREE_KINDS = ("tree", "forest")

_MODEL_BODY_SCHEMA = schema_of(**MODEL_BODY)
_NODE_SCHEMA = to_arrow_schema(TREE_NODE)


@dataclass(frozen=True)
class ModelInput:
    """An input feature and its scaling parameters. Only linear models have a weight."""

    feature: str
    center: float
    spread: float
    weight: float | None = None

    def scaled(self) -> Column:
        """Return the feature column, centered and divided by its spread."""
        return (as_feature(self.feature) - self.center) / self.spread


@dataclass(frozen=True, eq=False)
class ChurnModel:
    """A linear model, or a tree model stored as a node table where node 0 is each tree's root."""

    kind: str
    inputs: tuple[ModelInput, ...]
    intercept: float = 0.0
    nodes: pa.Table = field(default_factory=_NODE_SCHEMA.empty_table, repr=False)
    version: int | None = None

    @cached_property
    def trees(self) -> Trees:
        """The tree nodes in the layout used for scoring."""
        return Trees(self.nodes, self.features)

    @property
    def features(self) -> list[str]:
        """The feature names, in model input order."""
        return [model_input.feature for model_input in self.inputs]


def collect_models(versions: DataFrame) -> list[ChurnModel]:
    """Collect models from registry rows, skipping versions registered without a model."""
    table = (
        versions.where("model_kind IS NOT NULL")
        .select("model_version", *MODEL_BODY)
        .toArrow()
    )
    return [
        ChurnModel(
            kind=row["model_kind"],
            inputs=tuple(ModelInput(**model_input) for model_input in row["inputs"]),
            intercept=row["intercept"],
            nodes=pa.Table.from_struct_array(nodes.values),
            version=row["model_version"],
        )
        for row, nodes in zip(table.drop_columns("nodes").to_pylist(), table["nodes"])
    ]


def persist_model(spark: SparkSession, model: ChurnModel, path: str) -> None:
    """Write a model as Parquet with the registry's columns, overwriting any existing model."""
    arrays = [
        column.combine_chunks() for column in model.nodes.cast(_NODE_SCHEMA).columns
    ]
    nodes = pa.StructArray.from_arrays(arrays, fields=list(_NODE_SCHEMA))
    columns = {
        "model_kind": [model.kind],
        "inputs": [[asdict(model_input) for model_input in model.inputs]],
        "intercept": [model.intercept],
        "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
    }
    df = spark.createDataFrame(
        pa.table(columns, to_arrow_schema(_MODEL_BODY_SCHEMA)), _MODEL_BODY_SCHEMA
    )
    df.write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load a stored model."""
    df = spark.read.schema(_MODEL_BODY_SCHEMA).parquet(require_input(spark, path))
    return collect_models(df.withColumn("model_version", F.lit(None).cast("bigint")))[0]
