"""Random forest hyperparameter tuning and selection among the three model types."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from holdfast.errors import TrainingError
from holdfast.models.model import ChurnModel
from holdfast.models.scoring import score_batch, tree_probability
from holdfast.models.training import (
    Examples,
    fit_forest,
    fit_logistic,
    fit_tree,
    prepare_examples,
    count_distinct_examples,
)
from holdfast.operators.evaluation import accuracy, roc_auc
from holdfast.operators.sampling import FOLDS, split_train_test, stratified_folds
from holdfast.operators.staging import stage
from holdfast.session import run_concurrently
from holdfast.settings import SEED

# Hyperparameter grid for the random forest.
FOREST_SIZES = (50, 100)
FOREST_DEPTHS = (5, 10)


@dataclass(frozen=True)
class Holdout:
    """Training examples in stratified folds, and test examples held out from all fitting.

    ``rows`` holds the source rows of both sets, distinguished by ``is_test``.
    """

    rows: DataFrame
    train: Examples
    test: Examples

    def accuracy(self, model: ChurnModel) -> float | None:
        """Return the model's accuracy on the test set."""
        return (
            score_batch(self.test.tally, model)
            .select(accuracy(weight="copies"))
            .first()[0]
        )

    def roc_auc(self, model: ChurnModel) -> float:
        """Return the model's ROC AUC on the test set."""
        return roc_auc(score_batch(self.test.tally, model), weight="copies")


@dataclass(frozen=True)
class Trial:
    """One combination of forest hyperparameters and its accuracy on each fold."""

    n_estimators: int
    max_depth: int
    fold_accuracies: tuple[float, ...]

    @property
    def mean_accuracy(self) -> float:
        return fmean(self.fold_accuracies)

    @property
    def settings(self) -> dict[str, int]:
        return {"n_estimators": self.n_estimators, "max_depth": self.max_depth}


@dataclass(frozen=True)
class Run:
    """A fitted candidate model with its test accuracy and any tuned hyperparameters."""

    model: ChurnModel
    accuracy: float | None
    settings: dict[str, int] = field(default_factory=dict)


def hold_out(
    df: DataFrame, key: str, features: Sequence[str], seed: int = SEED
) -> Holdout:
    """Hold out a random 20% of rows for testing and assign the rest to stratified folds."""
    split_df = split_train_test(df, key, seed=seed)

    def prepare_train() -> Examples:
        folds_df = stratified_folds(split_df.where("NOT is_test"), key, seed=seed)
        return prepare_examples(folds_df, features, by=["fold"])

    def prepare_test() -> DataFrame:
        return stage(count_distinct_examples(split_df.where("is_test"), features))

    train, test_df = run_concurrently(df.sparkSession, [prepare_train, prepare_test])
    return Holdout(split_df, train, Examples(test_df, train.scaling))


def cross_validate_forests(
    train: Examples,
    sizes: Sequence[int] = FOREST_SIZES,
    depths: Sequence[int] = FOREST_DEPTHS,
    seed: int = SEED,
) -> list[Trial]:
    """Cross-validate every combination of forest size and depth, returning per-fold accuracies.

    Trees are independent and built top-down, so the first trees of a forest, truncated at a given
    depth, form a forest of that size and depth. One fit per fold therefore covers the whole grid.
    """
    grid = [(size, depth) for depth in depths for size in sizes]

    def score_fold(fold: int) -> tuple[float, ...]:
        forest = fit_forest(
            train.where(f"fold <> {fold}"), max(sizes), max(depths), seed
        )
        predictions = {
            f"answer_{size}_{depth}": (
                tree_probability(forest, size, depth) > 0.5
            ).cast("int")
            for size, depth in grid
        }
        scored_df = train.tally.where(f"fold = {fold}").withColumns(predictions)
        accuracies = tuple(
            scored_df.select(*(accuracy(c, "copies") for c in predictions)).first()
        )
        if None in accuracies:
            raise TrainingError(f"There are too few rows to fill {FOLDS} folds")
        return accuracies

    scores = run_concurrently(
        train.tally.sparkSession, [partial(score_fold, k) for k in range(FOLDS)]
    )
    return [
        Trial(*params, accuracies) for params, accuracies in zip(grid, zip(*scores))
    ]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the most accurate trial, breaking ties by lowest depth, then fewest trees."""
    return min(trials, key=lambda t: (-t.mean_accuracy, t.max_depth, t.n_estimators))


def tune_forest(holdout: Holdout, seed: int = SEED) -> tuple[list[Trial], Run]:
    """Cross-validate the grid, then refit the best trial on the full training set and test it."""
    trials = cross_validate_forests(holdout.train, seed=seed)
    best = best_trial(trials)
    forest = fit_forest(holdout.train, best.n_estimators, best.max_depth, seed)
    return trials, Run(forest, holdout.accuracy(forest), best.settings)


def compare_models(holdout: Holdout, seed: int = SEED) -> list[Run]:
    """Fit and test logistic regression, an unpruned tree and a tuned forest, returned in order."""

    def fit_and_evaluate(fit: Callable[[Examples], ChurnModel]) -> Run:
        model = fit(holdout.train)
        return Run(model, holdout.accuracy(model))

    candidates = (
        partial(fit_and_evaluate, fit_logistic),
        partial(fit_and_evaluate, fit_tree),
        lambda: tune_forest(holdout, seed)[1],
    )
    return run_concurrently(holdout.train.tally.sparkSession, candidates)


def best_model(runs: Sequence[Run]) -> Run:
    """Return the most accurate run, the earliest on a tie. Raises if no accuracy is above 0."""
    eligible_runs = [
        run for run in runs if run.accuracy is not None and run.accuracy > 0
    ]
    if not eligible_runs:
        raise TrainingError("No run reached an accuracy above 0")
    return max(eligible_runs, key=lambda run: run.accuracy)
