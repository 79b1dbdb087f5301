"""Experiment tracking: record and summarize training runs."""

import time
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_number
from holdfast.models.model import persist_model
from holdfast.models.selection import Run
from holdfast.session import run_concurrently
from holdfast.sources.schemas import BIGINT, MODEL_BODY, SCHEMAS, schema_of
from holdfast.sources.tables import create_local_table, read_if_present, table_path

EXPERIMENT = "churn_prediction"
RUN_MODELS = "run_models"
RUN_COUNTRIES = "run_countries"
RUN_BASELINES = "run_baselines"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the runs table."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_path(out_dir: str, table: str, run_id: int) -> str:
    """Return the path of a run's partition in a table such as ``run_models``."""
    return f"{table_path(out_dir, table)}/run_id={run_id}"


def read_run_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read the models of all runs recorded in ``folder``, each with its ``run_id``."""
    schema = schema_of(**MODEL_BODY, run_id=BIGINT)
    return read_if_present(spark, table_path(folder, RUN_MODELS), schema)


def record_runs(
    spark: SparkSession,
    out_dir: str,
    runs: Sequence[Run],
    started_at: datetime,
    experiment: str = EXPERIMENT,
) -> list[int]:
    """Save a training job's models, append its runs to ``model_runs`` and return their IDs.

    Models are saved first so the table never references a run whose model is missing.
    """
    training_id = time.time_ns() // 1000
    run_ids = [training_id * 100 + run_no for run_no in range(1, len(runs) + 1)]
    run_concurrently(
        spark,
        (
            partial(
                persist_model, spark, run.model, run_path(out_dir, RUN_MODELS, run_id)
            )
            for run_id, run in zip(run_ids, runs)
        ),
    )
    records = (
        {
            "run_id": run_id,
            "training_id": training_id,
            "experiment": experiment,
            "run_name": run.model.kind,
            "started_at": started_at,
            "params": [
                {"param": name, "setting": str(val)}
                for name, val in run.settings.items()
            ],
            "accuracy": run.accuracy,
        }
        for run_id, run in zip(run_ids, runs)
    )
    runs_df = create_local_table(spark, records, SCHEMAS["model_runs"])
    runs_df.write.mode("append").parquet(table_path(out_dir, "model_runs"))
    return run_ids


def training_winners(runs_df: DataFrame) -> DataFrame:
    """Return each training job's ``candidates`` count and the columns of its best run, if any.

    The best run has the highest accuracy above 0. Ties go to the earliest run, then the lowest ID.
    """
    sort_key = F.when(
        as_number("accuracy") > 0, F.struct(-F.col("accuracy"), "started_at", "run_id")
    )
    run_struct = F.struct("run_id", "run_name", "started_at", "params", "accuracy")
    best_runs_df = runs_df.groupBy("training_id").agg(
        F.count("*").alias("candidates"), F.min_by(run_struct, sort_key).alias("winner")
    )
    return best_runs_df.select("training_id", "candidates", "winner.*")


def get_run_param(name: str) -> Column:
    """Return the first value for ``name`` in a run's ``params``, or null if it is absent."""
    return F.get(F.filter("params", lambda entry: entry["param"] == name), 0)[
        "setting"
    ].alias(name)


def summarize_experiments(runs_df: DataFrame) -> DataFrame:
    """Return each experiment's best accuracy and counts of runs, training jobs and scored runs."""
    return runs_df.groupBy("experiment").agg(
        F.count("*").alias("runs"),
        F.count_distinct("training_id").alias("trainings"),
        F.count(as_number("accuracy")).alias("scored_runs"),
        F.max(as_number("accuracy")).alias("best_accuracy"),
    )
