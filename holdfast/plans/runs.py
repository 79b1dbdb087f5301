"""Training run reports, model promotion and registry health checks."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import HoldfastError
from holdfast.models.registry import ModelRegistry, load_production_model
from holdfast.models.tracking import (
    read_run_models,
    summarize_experiments,
    training_winners,
    get_run_param,
)
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import create_local_table, read_table


def best_run_per_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run of each training job by test accuracy, with its hyperparameters."""
    best_runs = training_winners(read_table(spark, data_dir, "model_runs"))
    params = get_run_param("n_estimators"), get_run_param("max_depth")
    return best_runs.select(
        "training_id", "candidates", "run_id", "run_name", "accuracy", *params
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run count, training job count and best accuracy for each experiment."""
    return summarize_experiments(read_table(spark, data_dir, "model_runs"))


def promote_best_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each training job's best run and promote the latest one to Production.

    The job is idempotent: a run is never added to ``model_registry`` twice, so it is safe to rerun
    or to schedule after every training job.
    """
    registry = ModelRegistry.continuing(spark, data_dir, output_dir(spark, out_dir))
    best_runs = training_winners(read_table(spark, data_dir, "model_runs")).na.drop(
        subset="run_id"
    )
    models = read_run_models(spark, data_dir)
    registry.promote(best_runs.select("run_id", "started_at", "accuracy"), models)
    return registry.versions().select(
        "model_version", "model_alias", "run_id", "accuracy"
    )


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Production model's version and features, or the error if it fails to load."""
    try:
        model = load_production_model(spark, data_dir)
        health = {
            "status": "healthy",
            "model_version": model.version,
            "features": model.features,
        }
    except HoldfastError as error:
        health = {"status": "degraded", "problem": str(error)}
    schema = (
        "status string, model_version bigint, features array<string>, problem string"
    )
    return create_local_table(spark, [health], schema)
