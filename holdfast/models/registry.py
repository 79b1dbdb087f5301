"""Model registry with sequential versions and an alias that marks the production model."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import ModelUnavailableError
from holdfast.models.model import ChurnModel, collect_models
from holdfast.operators.ranking import with_row_index
from holdfast.operators.reshaping import union_all
from holdfast.operators.staging import stage
from holdfast.settings import PRODUCTION
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import BIGINT, DOUBLE, MODEL_BODY, TEXT, schema_of
from holdfast.sources.storage import exists
from holdfast.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

# Approximate number of terms (inputs plus tree nodes) loaded per batch, about 80 MB. Each model
# also adds its expressions to the query plan, so it counts as at least _MIN_TERMS.
TERMS_PER_GROUP = 2_000_000
_MIN_TERMS = 40_000

_VERSION_SCHEMA = schema_of(
    model_version=BIGINT,
    model_alias=TEXT,
    **MODEL_BODY,
    run_id=BIGINT,
    accuracy=DOUBLE,
    training_key=TEXT,
)


class ModelRegistry:
    """Model registry backed by the ``model_registry`` table in a job's output directory."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = KeyedTable(
            spark, f"{out_dir}/model_registry", _VERSION_SCHEMA, ["model_version"]
        )

    @classmethod
    def continuing(
        cls, spark: SparkSession, data_dir: str, out_dir: str
    ) -> "ModelRegistry":
        """Open the registry, seeding a new one from ``model_versions`` if that table exists."""
        registry = cls(spark, out_dir)
        if registry.is_new and exists(spark, table_path(data_dir, "model_versions")):
            registry._table.upsert(
                "imported", read_table(spark, data_dir, "model_versions")
            )
        return registry

    @property
    def is_new(self) -> bool:
        """Whether the registry has no commits yet."""
        return self._table.is_new

    def versions(self) -> DataFrame:
        """Return all versions, with the run ID and accuracy of those registered here."""
        return self._table.read()

    def trained_as(self, training_key: str) -> Row | None:
        """Return the ``model_version`` and ``run_id`` registered for ``training_key``, if any."""
        matching_df = self.versions().where(F.col("training_key") == training_key)
        return matching_df.select("model_version", "run_id").first()

    def promote(self, best_runs_df: DataFrame, models_df: DataFrame) -> int | None:
        """Register runs as new versions in start time order and promote the latest to Production.

        ``best_runs_df`` has ``run_id``, ``started_at``, ``accuracy`` and optionally
        ``training_key``; ``models_df`` has the saved models keyed by ``run_id``. A run with no saved
        model gets a version that cannot score, and a warning is logged if it becomes Production.
        Already registered runs are skipped. New versions and the alias update share one commit.

        Returns the new Production version, or None if there was nothing to register.
        """
        versions_df = self.versions()
        registered_runs_df = versions_df.select("run_id").where("run_id IS NOT NULL")
        new_runs_df = best_runs_df.join(registered_runs_df, "run_id", "left_anti")
        indexed_runs_df = with_row_index(
            new_runs_df, ["started_at", "run_id"], "position"
        )
        new_run_count = indexed_runs_df.count()
        if not new_run_count:
            return None
        next_version = (versions_df.select(F.max("model_version")).first()[0] or 0) + 1
        new_versions_df = indexed_runs_df.join(models_df, "run_id", "left").withColumns(
            {
                "model_version": F.col("position") + next_version,
                "model_alias": F.when(
                    F.col("position") == new_run_count - 1, PRODUCTION
                ),
            }
        )
        demoted_df = versions_df.where(F.col("model_alias") == PRODUCTION).drop(
            "model_alias"
        )
        updates_df = new_versions_df.unionByName(demoted_df, allowMissingColumns=True)
        self._table.upsert(f"from-version-{next_version}", updates_df)

        latest_version = next_version + new_run_count - 1
        if (
            self.versions()
            .where(f"model_version = {latest_version} AND model_kind IS NOT NULL")
            .isEmpty()
        ):
            logger.warning(
                "Production is now version %s, which has no saved model to score",
                latest_version,
            )
        return latest_version


def registered_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the registry in ``out_dir`` or ``data_dir``, falling back to ``model_versions``."""
    registry = ModelRegistry(spark, out_dir or data_dir)
    return (
        read_table(spark, data_dir, "model_versions")
        if registry.is_new
        else registry.versions()
    )


def batch_model_versions(
    versions_df: DataFrame, only: Sequence[int] = ()
) -> list[list[int]]:
    """Split all versions, or those in ``only``, into batches small enough to load together.

    Always returns at least one batch, which is empty if there are no versions.
    """
    if only:
        versions_df = versions_df.where(F.col("model_version").isin(*only))
    term_count_expr = f"greatest(array_size(inputs) + array_size(nodes), {_MIN_TERMS})"
    batches = [[]]
    remaining_capacity = TERMS_PER_GROUP
    for version, term_count in sorted(
        versions_df.selectExpr("model_version", term_count_expr).collect()
    ):
        if batches[-1] and term_count > remaining_capacity:
            batches.append([])
            remaining_capacity = TERMS_PER_GROUP
        batches[-1].append(version)
        remaining_capacity -= term_count
    return batches


def apply_to_models(
    versions_df: DataFrame,
    func: Callable[[list[ChurnModel]], DataFrame],
    only: Sequence[int] = (),
) -> DataFrame:
    """Apply ``func`` to the models in batches and union the results.

    With multiple batches, each result is staged before the next batch is loaded.
    """
    *earlier_batches, last_batch = batch_model_versions(versions_df, only)

    def process_batch(batch: list[int]) -> DataFrame:
        return func(
            collect_models(versions_df.where(F.col("model_version").isin(batch)))
        )

    return union_all(
        [
            *(stage(process_batch(batch)) for batch in earlier_batches),
            process_batch(last_batch),
        ]
    )


def production_version(versions_df: DataFrame) -> int | None:
    """Return the latest version with the Production alias, or None if there is none."""
    production_df = versions_df.where(F.col("model_alias") == PRODUCTION)
    return production_df.select(F.max("model_version")).first()[0]


def load_production_model(spark: SparkSession, folder: str) -> ChurnModel:
    """Load the Production model. Raises ``ModelUnavailableError`` if there is none."""
    return load_model_by_alias(registered_versions(spark, folder))


def load_model_by_alias(versions_df: DataFrame, alias: str = PRODUCTION) -> ChurnModel:
    """Load the latest model version with the given alias."""
    latest_df = (
        versions_df.where(F.col("model_alias") == alias)
        .orderBy(F.desc("model_version"))
        .limit(1)
    )
    return _load_single_model(latest_df, f"the alias {alias}")


def load_model_by_version(versions_df: DataFrame, version: int) -> ChurnModel:
    """Load the model with the given version number."""
    return _load_single_model(
        versions_df.where(F.col("model_version") == version), f"version {version}"
    )


def _load_single_model(version: DataFrame, wanted: str) -> ChurnModel:
    models = collect_models(version)
    if not models:
        raise ModelUnavailableError(
            f"The registry holds no loadable model with {wanted}"
        )
    return models[0]
