"""Exact-size random samples, train/test splits and cross-validation folds.

Each row gets a seeded hash of its key, which must be unique. The hashes at the target ranks are
computed as order statistics, and rows are assigned by comparing their hash with these cutoffs. The
rows are never sorted or shuffled, and the result does not depend on their physical layout.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import seeded_hash
from holdfast.operators.lookup import lookup_join
from holdfast.operators.quantiles import HASH_BUCKETS, order_statistics
from holdfast.operators.staging import materialize
from holdfast.settings import LABEL, SEED, TEST_FRACTION

FOLDS = 3


def sample_rows(df: DataFrame, n: int, key: str, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    return df.where(
        _in_random_sample(df, seeded_hash(key, "sample", seed), f"least(n, {n})")
    )


def split_train_test(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag that is true for ``test_fraction`` of the rows, rounded up."""
    numerator, denominator = Fraction(str(test_fraction)).as_integer_ratio()
    size_sql = f"(n * {numerator} + {denominator - 1}) DIV {denominator}"
    return df.withColumn(
        "is_test", _in_random_sample(df, seeded_hash(key, "split", seed), size_sql)
    )


def stratified_folds(
    df: DataFrame, key: str, label: str = LABEL, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, both per class and overall.

    Each class is split into equal slices, with remainder rows going to the first slices. Slices are
    assigned to folds round-robin, starting where the previous class's remainder rows ended.
    """
    slice_starts = [
        f"n DIV {folds} * {k} + least(n % {folds}, {k})" for k in range(folds)
    ]
    hashed_df = df.withColumn("_draw", seeded_hash(key, "fold", seed))
    cutoffs = order_statistics(
        hashed_df, "_draw", slice_starts, by=[label], buckets=HASH_BUCKETS
    )
    classes = cutoffs.groupBy(label, "n").agg(
        F.sort_array(F.collect_list("value")).alias("_starts")
    )
    # The unpartitioned window is cheap because its input has only one row per class.
    class_offset = F.sum("n").over(Window.orderBy(label)) - F.col("n")
    classes = materialize(
        classes.select(label, "_starts", class_offset.alias("_dealt"))
    )

    slice_index = " + ".join(
        f"IF(_draw >= get(_starts, {k}), 1, 0)" for k in range(1, folds)
    )
    fold = F.expr(f"int((_dealt + {slice_index}) % {folds})").alias("fold")
    return lookup_join(hashed_df, classes, [label], null_safe=True).select(
        *df.columns, fold
    )


def _in_random_sample(df: DataFrame, row_hash: Column, size_sql: str) -> Column:
    """Return a predicate that selects the rows with the lowest hashes.

    ``size_sql`` is a SQL expression for the sample size in terms of the row count ``n``.
    """
    hashes = df.select(row_hash.alias("draw"))
    cutoff = order_statistics(
        hashes, "draw", [f"{size_sql} - 1"], buckets=HASH_BUCKETS
    ).first()
    return row_hash <= cutoff.value if cutoff else F.lit(False)
