"""Data quality checks. Checks return DataFrames; the ``require_*`` functions raise on failure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import (
    NULL_KEY,
    ORPHAN,
    DUPLICATE_KEY,
    InvalidFileError,
    MissingColumnsError,
    ValidationError,
)
from holdfast.functions.shapes import explode_records
from holdfast.operators.lookup import lookup_join
from holdfast.settings import KEY, LABEL

# Feature table checks and their failure messages, in reporting order.
FEATURE_CHECKS = {
    "non_empty": "the table has no rows",
    "binary_label": "some labels are neither 0 nor 1",
    "unique_customer": "some customers occur more than once",
}


def require_columns(
    df: DataFrame, required: Sequence[str], source: str = "The input"
) -> DataFrame:
    """Return ``df``, or raise with a sorted list of the required columns it is missing."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {missing}")
    return df


def in_domain(column: str, allowed: Sequence[object]) -> Column:
    """Return whether the column's value is in ``allowed``. Nulls evaluate to false."""
    return F.coalesce(F.col(column).isin(*allowed), F.lit(False))


def check_features(features: DataFrame) -> DataFrame:
    """Run all ``FEATURE_CHECKS`` in a single scan and return one row per check.

    Null customer IDs are treated as equal, so one null passes the uniqueness check and two fail.
    """
    customer_counts = features.groupBy(KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(~in_domain(LABEL, (0, 1))).alias("bad_labels"),
    )
    violations = customer_counts.selectExpr(
        "bigint(count(*) = 0) AS non_empty",
        "coalesce(sum(bad_labels), 0) AS binary_label",
        "coalesce(sum(rows - 1), 0) AS unique_customer",
    )
    first_failure = F.coalesce(
        *(F.when(F.col(check) > 0, check) for check in FEATURE_CHECKS)
    )
    return violations.select(
        explode_records(
            {
                "check_name": check,
                "check_no": check_no,
                "violations": F.col(check),
                "passed": F.col(check) == 0,
                "first_failure": first_failure.eqNullSafe(check),
            }
            for check_no, check in enumerate(FEATURE_CHECKS, start=1)
        )
    )


def require_valid_features(features: DataFrame) -> DataFrame:
    """Return the feature table if it is valid, or raise an error naming the first failed check."""
    failure = (
        check_features(require_columns(features, (KEY, LABEL)))
        .where("first_failure")
        .first()
    )
    if failure:
        raise ValidationError(
            f"Check {failure.check_name} failed with {failure.violations} violation(s): "
            f"{FEATURE_CHECKS[failure.check_name]}"
        )
    return features


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Audit a primary key by counting rows, null keys, duplicate keys and excess duplicate rows."""
    key_counts = df.groupBy(F.col(key).alias("key")).count()
    return key_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_keys",
        "count_if(key IS NOT NULL AND count > 1) AS repeated_keys",
        "coalesce(sum(count - 1) FILTER (WHERE key IS NOT NULL), 0) AS surplus_rows",
    )


def repeated_keys(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts, ignoring ``row_id``."""
    data_cols = [name for name in df.columns if name != row_id]
    variants = df.groupBy(*data_cols).agg(
        F.count("*").alias("_rows"), F.min(row_id).alias(row_id)
    )
    key_counts = variants.groupBy(key).agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min(row_id).alias(f"first_{row_id}"),
    )
    return key_counts.where("row_count > 1")


def find_orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent table."""
    return lookup_join(
        child_df.where(F.isnotnull(key)), parent_df.select(key), [key], "left_anti"
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Audit a foreign key against the parent's unique key. Nulls are allowed and are not orphans.

    Child rows are aggregated by key before the join, so a hot key is looked up only once.
    """
    key_counts = child_df.groupBy(F.col(key).alias("key")).count()
    parent_keys = parent_df.select(F.col(key).alias("key"), F.lit(True).alias("known"))
    is_orphan = "key IS NOT NULL AND known IS NULL"
    return key_counts.join(parent_keys, "key", "left").selectExpr(
        "coalesce(sum(count), 0) AS child_rows",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_references",
        f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def require_valid_keys(
    df: DataFrame, key: str, parents: Mapping[str, DataFrame], file_name: str
) -> DataFrame:
    """Return ``df``, or raise if the file violates a primary key or foreign key constraint."""
    stats = check_unique(df, key).first()
    if stats.null_keys:
        raise InvalidFileError(
            file_name, NULL_KEY, f"{stats.null_keys} record(s) lack a {key}"
        )
    if stats.repeated_keys:
        raise InvalidFileError(
            file_name, DUPLICATE_KEY, f"{stats.repeated_keys} {key}(s) repeat"
        )
    for foreign_key, parent_df in parents.items():
        orphans = find_orphan_rows(df, parent_df, foreign_key)
        count, example_key = orphans.select(F.count("*"), F.min(key)).first()
        if count:
            detail = f"{count} record(s) have an unknown {foreign_key}, such as {key} {example_key}"
            raise InvalidFileError(file_name, ORPHAN, detail)
    return df
