"""Automated retraining loop: score and log requests, detect drift, retrain and deploy models."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.models.publishing import current_baseline, expose_baseline, retrain
from holdfast.models.registry import (
    ModelRegistry,
    load_model_by_alias,
    load_model_by_version,
)
from holdfast.models.scoring import align_features, score_batch
from holdfast.operators.drift import BaselineBins, fit_baseline_bins
from holdfast.operators.labels import customer_features
from holdfast.operators.reshaping import union_all
from holdfast.operators.staging import stage
from holdfast.settings import AS_OF, DRIFT_THRESHOLD
from holdfast.sources.csv_files import read_file
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, schema_of
from holdfast.sources.storage import fingerprint, output_dir, releasing_scratch
from holdfast.sources.tables import create_local_table, read_tables, table_path
from holdfast.streaming.request_log import score_and_log_requests, request_stream
from holdfast.streaming.runner import batch_name, run_stream

_MONITORED_FEATURE = "total_orders"
_TRAINING_TABLES = ("shop_customers", "shop_orders")
_DEPLOYMENTS_SCHEMA = schema_of(
    model_version=BIGINT,
    caused_by=DATE,
    serves_from=DATE,
    trained_on=TEXT,
    edges=ArrayType(DOUBLE),
    counts=ArrayType(BIGINT),
)
_REQUEST_COUNT_KEYS = ["request_day", "model_version", _MONITORED_FEATURE]
_REQUEST_COUNTS_SCHEMA = schema_of(
    request_day=DATE, model_version=BIGINT, total_orders=DOUBLE, requests=BIGINT
)


def closed_retraining_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    threshold: float = DRIFT_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Score the request stream, retrain when a day's requests drift and deploy the new model.

    Any day served by the current model can trigger retraining, regardless of its request volume or
    how late its requests arrive. Returns one row per day with the serving model version, the scored
    request count, the PSI against that model's baseline, the retrained version that the day
    triggered (if any) and the ``outcome``:

    - ``stable``: no drift was detected;
    - ``retrained``: the day showed drift when it was checked and triggered a new version;
    - ``already_replaced``: the day drifted, but another day triggered its model's replacement;
    - ``awaiting_new_data``: the day drifted, but its model was trained on the current shop tables.
    """
    out_dir = output_dir(spark, out_dir)
    loop = RetrainingLoop(spark, data_dir, out_dir, as_of, threshold)
    # The training tables or the threshold may have changed while the loop was not running.
    loop.review()
    requests = request_stream(spark, data_dir)
    run_stream(requests, loop.handle, f"{loop.folder}/checkpoint", every)
    return loop.report()


@dataclass(frozen=True)
class Deployment:
    """A deployed model version with its serving start date and training baseline.

    ``caused_by`` is the day whose drift triggered retraining and ``trained_on`` is the fingerprint
    of the training tables. Both are ``None`` for the initial deployment, as is ``serves_from``.
    """

    model_version: int
    bins: BaselineBins
    caused_by: date | None = None
    serves_from: date | None = None
    trained_on: str | None = None


class RetrainingLoop:
    """Micro-batch handler for the loop. All state is persisted, so it can be stopped at any time.

    A new model starts serving after both the drifted day and the latest day already scored. Event
    time therefore determines a request's model, and a replayed batch gets the same scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        as_of: date,
        threshold: float,
    ):
        self.folder = f"{out_dir}/retraining_loop"
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir
        self._as_of = as_of
        self._threshold = threshold
        self._registry = ModelRegistry.continuing(spark, data_dir, out_dir)
        self._model = cache(
            lambda version: load_model_by_version(self._registry.versions(), version)
        )
        self._tallies = KeyedTable(
            spark,
            f"{self.folder}/tallies",
            _REQUEST_COUNTS_SCHEMA,
            _REQUEST_COUNT_KEYS,
            {"requests": F.sum("requests")},
        )
        self._history = KeyedTable(
            spark, f"{self.folder}/deployments", _DEPLOYMENTS_SCHEMA, ["model_version"]
        )
        self._deployments = [
            Deployment(version, BaselineBins(edges, counts), *metadata)
            for version, *metadata, edges, counts in sorted(
                self._history.read().collect()
            )
        ]
        if not self._deployments:
            version = load_model_by_alias(self._registry.versions()).version
            baseline = read_file(spark, current_baseline(spark, data_dir, out_dir))
            self._deploy(
                Deployment(version, fit_baseline_bins(baseline, _MONITORED_FEATURE))
            )

    def handle(self, requests: DataFrame, batch_id: int) -> None:
        """Check drift including these parsed requests, retrain if needed, then score and log them."""
        with releasing_scratch(self._spark):
            # Caching is not enough: in a self-union of a micro-batch, Spark uses the cache for the
            # first branch only, and deduplicates and parses the requests again for each of the rest.
            requests = stage(requests)
            if not self._tallies.has(batch_name(batch_id)):
                self.review(
                    _to_request_counts(align_features(requests.where("is_valid")))
                )
            scored = score_and_log_requests(
                requests, self._score, self.folder, batch_id
            )
            self._tallies.upsert(batch_name(batch_id), _to_request_counts(scored))

    def review(self, incoming_counts: DataFrame | None = None) -> None:
        """Check every day served by the current model, and replace the model if any has drifted.

        Retraining is skipped if the training data is unchanged, as it would yield the same model.
        """
        current = self._deployments[-1]
        scored_counts = request_counts = self._tallies.read()
        if incoming_counts is not None:
            request_counts = scored_counts.unionByName(
                incoming_counts, allowMissingColumns=True
            )
        daily_drift = self._daily_drift(
            current, request_counts.where(_on_or_after(current.serves_from))
        )
        drifted_day = (
            daily_drift.where("drifted").select(F.min("request_day")).first()[0]
        )
        if drifted_day is None:
            return
        data_fingerprint = fingerprint(
            self._spark,
            *(table_path(self._data_dir, name) for name in _TRAINING_TABLES),
        )
        trained_on = f"{self._as_of}-{data_fingerprint}"
        if trained_on == current.trained_on:
            return

        latest_day = scored_counts.select(
            F.greatest(F.max("request_day"), F.lit(drifted_day))
        ).first()[0]
        with releasing_scratch(self._spark):
            version, baseline = self._publish(
                f"after-{current.model_version}-on-{trained_on}"
            )
            bins = fit_baseline_bins(baseline, _MONITORED_FEATURE)
        self._deploy(
            Deployment(
                version, bins, drifted_day, latest_day + timedelta(days=1), trained_on
            )
        )

    def report(self) -> DataFrame:
        """Return each day's drift against its serving model and any retraining it triggered."""
        request_counts, reports = self._tallies.read(), []
        for deployment, successor in zip_longest(
            self._deployments, self._deployments[1:]
        ):
            served_counts = request_counts.where(
                F.col("model_version") == deployment.model_version
            )
            retrained_version = F.lit(None)
            drift_outcome = "awaiting_new_data"
            if successor:
                is_trigger_day = F.col("request_day") == successor.caused_by
                retrained_version = F.when(is_trigger_day, successor.model_version)
                drift_outcome = "already_replaced"
            outcome = F.when(F.isnotnull(retrained_version), "retrained").when(
                F.col("drifted"), drift_outcome
            )
            daily_drift = self._daily_drift(deployment, served_counts, "model_version")
            daily_drift = daily_drift.withColumn(
                "retrained_version", retrained_version.cast("bigint")
            )
            reports.append(
                daily_drift.withColumn("outcome", outcome.otherwise("stable"))
            )
        return union_all(reports)

    def _daily_drift(
        self, deployment: Deployment, request_counts: DataFrame, *group_cols: str
    ) -> DataFrame:
        group_cols = ["request_day", *group_cols]
        return deployment.bins.drift(
            request_counts,
            _MONITORED_FEATURE,
            group_cols,
            self._threshold,
            weight="requests",
        )

    def _publish(self, training_key: str) -> tuple[int, DataFrame]:
        """Publish and return a new version and its baseline, reusing one promoted before a restart."""
        if promoted := self._registry.trained_as(training_key):
            version, run_id = promoted
            return version, expose_baseline(self._spark, self._out_dir, run_id)
        features = customer_features(
            *read_tables(self._spark, self._data_dir, *_TRAINING_TABLES), self._as_of
        )
        published = retrain(
            features, self._registry, self._out_dir, training_key=training_key
        )
        return published.version, published.baseline

    def _deploy(self, deployment: Deployment) -> None:
        record = create_local_table(
            self._spark, [vars(deployment) | vars(deployment.bins)], _DEPLOYMENTS_SCHEMA
        )
        self._history.upsert(f"version-{deployment.model_version}", record)
        self._deployments.append(deployment)

    def _score(self, requests: DataFrame) -> DataFrame:
        """Score each request with its day's deployment, going newest first until all are scored."""
        unscored = requests.withColumn("request_day", F.to_date("requested_at"))
        scored_dfs = []
        for deployment in reversed(self._deployments):
            in_serving_period = _on_or_after(deployment.serves_from)
            scored_dfs.append(
                score_batch(
                    unscored.where(in_serving_period),
                    self._model(deployment.model_version),
                )
            )
            unscored = unscored.where(~in_serving_period)
            if unscored.isEmpty():
                break
        return union_all(scored_dfs)


def _to_request_counts(requests: DataFrame) -> DataFrame:
    """Convert requests to increments of the stored counts, so drift checks need not scan the log."""
    return requests.withColumns(
        {"request_day": F.to_date("requested_at"), "requests": F.lit(1)}
    )


def _on_or_after(day: date | None) -> Column:
    return F.col("request_day") >= day if day else F.lit(True)
