"""Train candidate models and promote the best one to Production."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.registry import ModelRegistry
from holdfast.models.selection import Holdout, Run, best_model, compare_models, hold_out
from holdfast.models.tracking import (
    RUN_BASELINES,
    RUN_COUNTRIES,
    record_runs,
    run_path,
    read_run_models,
    utc_now,
)
from holdfast.operators.cleaning import normalize_identifiers
from holdfast.operators.preparation import EXAMPLE_ID, TrainingSet, prepare_training
from holdfast.operators.staging import stage
from holdfast.operators.validation import in_domain, require_valid_features
from holdfast.settings import LABEL, PRODUCTION, REQUIRED_COLUMNS, SEED
from holdfast.sources.storage import exists
from holdfast.sources.tables import create_local_table, table_path, write_table

DRIFT_BASELINE = "drift_baseline"


@dataclass(frozen=True)
class PublishResult:
    """Result of a training job. ``baseline`` is the persisted table of its preprocessed rows."""

    holdout: Holdout
    runs: list[Run]
    run_ids: list[int]
    winner: Run
    version: int
    baseline: DataFrame

    def leaderboard(self) -> DataFrame:
        """Return one row per candidate with its hyperparameters, accuracy and promotion status."""
        records = (
            {
                "run_name": run.model.kind,
                "run_no": run_no,
                "train_rows": self.holdout.train.size.rows,
                "test_rows": self.holdout.test.size.rows,
                **run.settings,
                "accuracy": run.accuracy,
                "promoted": run is self.winner,
                "model_version": self.version if run is self.winner else None,
            }
            for run_no, run in enumerate(self.runs, start=1)
        )
        return create_local_table(
            self.baseline.sparkSession,
            records,
            "run_name string, run_no int, train_rows bigint, test_rows bigint, n_estimators int,"
            " max_depth int, accuracy double, promoted boolean, model_version bigint",
        )


def publish_best_model(
    training_set: TrainingSet,
    registry: ModelRegistry,
    out_dir: str,
    seed: int = SEED,
    training_key: str | None = None,
) -> PublishResult:
    """Compare the candidates, record all their runs and promote the most accurate one.

    The best run's country codes and drift baseline are written before promotion, so the serving
    model has a matching baseline even if the job fails partway. Pass a ``training_key`` to be able
    to check the registry later for whether the promotion was committed.
    """
    spark = training_set.rows.sparkSession
    started_at = utc_now()
    labelled_df = training_set.rows.where(in_domain(LABEL, (0, 1)))
    holdout = hold_out(labelled_df, EXAMPLE_ID, training_set.features, seed)
    runs = compare_models(holdout, seed)
    run_ids = record_runs(spark, out_dir, runs, started_at)

    best_run = best_model(runs)
    run_id = run_ids[runs.index(best_run)]
    training_set.countries.write.parquet(run_path(out_dir, RUN_COUNTRIES, run_id))
    training_set.baseline.write.parquet(run_path(out_dir, RUN_BASELINES, run_id))
    entry = {"run_id": run_id, "started_at": started_at, "accuracy": best_run.accuracy}
    version = registry.promote(
        create_local_table(
            spark,
            [entry | {"training_key": training_key}],
            "run_id bigint, started_at timestamp_ntz, accuracy double, training_key string",
        ),
        read_run_models(spark, out_dir).where(F.col("run_id") == run_id),
    )
    baseline_df = expose_baseline(spark, out_dir, run_id)
    return PublishResult(holdout, runs, run_ids, best_run, version, baseline_df)


def expose_baseline(spark: SparkSession, out_dir: str, run_id: int) -> DataFrame:
    """Copy a promoted run's baseline to ``drift_baseline`` for use by drift checks."""
    baseline_df = spark.read.parquet(run_path(out_dir, RUN_BASELINES, run_id))
    return write_table(baseline_df, out_dir, DRIFT_BASELINE)


def retrain(
    extract_df: DataFrame,
    registry: ModelRegistry,
    out_dir: str,
    seed: int = SEED,
    training_key: str | None = None,
) -> PublishResult:
    """Validate and preprocess a new feature extract, then publish the best model trained on it.

    Columns unused by validation and preprocessing are pruned so they are never computed.
    """
    name_pairs = zip(extract_df.columns, normalize_identifiers(extract_df.columns))
    unused_columns = (
        name for name, normalized in name_pairs if normalized not in REQUIRED_COLUMNS
    )
    valid_df = require_valid_features(stage(extract_df.drop(*unused_columns)))
    return publish_best_model(
        prepare_training(valid_df), registry, out_dir, seed, training_key
    )


def current_baseline(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """Return the baseline path for the Production model in ``out_dir``.

    Falls back to ``drift_baseline`` in that directory, then to the feature store.
    """
    paths = []
    if out_dir:
        prod_df = (
            ModelRegistry(spark, out_dir)
            .versions()
            .where(F.col("model_alias") == PRODUCTION)
        )
        for (run_id,) in prod_df.select("run_id").take(1):
            paths.append(run_path(out_dir, RUN_BASELINES, run_id))
        paths.append(table_path(out_dir, DRIFT_BASELINE))
    existing_paths = (path for path in paths if exists(spark, path))
    return next(existing_paths, table_path(data_dir, "feature_store"))


def published_countries(
    spark: SparkSession, folder: str, version: int
) -> DataFrame | None:
    """Return the country codes a version was trained with, if it was published to ``folder``."""
    registry = ModelRegistry(spark, folder)
    if registry.is_new:
        return None
    entry = (
        registry.versions()
        .where(F.col("model_version") == version)
        .select("run_id")
        .first()
    )
    path = run_path(folder, RUN_COUNTRIES, entry.run_id)
    return spark.read.parquet(path) if exists(spark, path) else None
