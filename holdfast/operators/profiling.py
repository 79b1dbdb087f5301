"""Descriptive statistics for profiling tables."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from holdfast.functions.numeric import as_number, exact_mean
from holdfast.operators.quantiles import SKETCH_ACCURACY, quantiles
from holdfast.operators.reshaping import melt, name_at, append_null_row

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MAX_CORRELATION = 0.95


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns, excluding booleans."""
    return df.select(
        *(c.name for c in df.schema if isinstance(c.dataType, NumericType))
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row, column and cell counts."""
    num_columns = len(df.columns)
    return df.select(
        F.count("*").alias("row_count"),
        F.lit(num_columns).alias("column_count"),
        (F.count("*") * num_columns).alias("cell_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values per column, plus the table total."""
    float_columns = {
        c.name for c in df.schema if isinstance(c.dataType, (FloatType, DoubleType))
    }
    non_null_counts = [
        F.count(as_number(name) if name in float_columns else name)
        for name in df.columns
    ]
    counts = df.select(
        F.count("*").alias("rows"), F.array(*non_null_counts).alias("present")
    )
    counts = counts.withColumn("missing", F.expr("transform(present, n -> rows - n)"))
    missing_by_column = F.map_from_arrays(F.lit(df.columns), "missing")
    return counts.select(
        "*", F.explode(missing_by_column).alias("column_name", "missing_values")
    ).select(
        "column_name",
        "missing_values",
        F.try_divide("missing_values", "rows").alias("missing_share"),
        F.expr("aggregate(missing, 0L, (so_far, n) -> so_far + n)").alias(
            "table_missing"
        ),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    columns = select_numeric(df).columns
    melted = melt(df, columns)
    stats = melted.groupBy("place").agg(
        name_at(columns).alias("column_name"),
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = quantiles(melted, "value", list(QUARTILES.values()), by=["place"])
    return stats.join(quartiles, "place", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *_quartiles(),
        "max_value",
    )


def approx_describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile integer or decimal columns in one pass. Only the quartiles are approximate."""
    probabilities = list(QUARTILES.values())
    profiles = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            exact_mean(F.sum(column), F.count(column)).alias("mean"),
            F.min(column).cast("double").alias("min_value"),
            F.percentile_approx(
                as_number(column), probabilities, SKETCH_ACCURACY
            ).alias("quantiles"),
            F.max(column).cast("double").alias("max_value"),
        )
        for column in columns
    )
    return (
        df.select(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
        .select(
            "column_name",
            "value_count",
            "mean",
            "min_value",
            *_quartiles(),
            "max_value",
        )
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode, as a string, and its number of missing values.

    Ties are broken by the smallest value. Values are counted with a distributed aggregation
    because Spark's ``mode`` would hold all distinct values in one task.
    """
    value_counts = melt(df, columns, as_text=True).groupBy("place", "value").count()
    most_frequent = F.expr(
        "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    )
    # Exclude the extra null row that melt appends.
    missing_count = F.expr("sum(count) FILTER (WHERE value IS NULL) - 1")
    modes = value_counts.groupBy("place").agg(
        name_at(columns).alias("column_name"),
        most_frequent["value"].alias("mode_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("mode_rows"),
        missing_count.alias("rows_to_fill"),
    )
    return modes.drop("place")


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the absolute Pearson correlation of every ordered pair of numeric columns."""
    columns = select_numeric(df).columns
    upper_triangle = _correlations(df, list(combinations_with_replacement(columns, 2)))
    symmetric_pairs = F.expr(
        "inline(array_distinct(array(struct(column_a, column_b),"
        " struct(column_b AS column_a, column_a AS column_b))))"
    )
    return upper_triangle.select(symmetric_pairs, "pair_rows", "abs_corr")


def flag_correlated_columns(
    df: DataFrame, threshold: float = MAX_CORRELATION, protect: Sequence[str] = ()
) -> DataFrame:
    """Flag numeric columns that are highly correlated with any earlier column, even a dropped one.

    Columns in ``protect`` are still compared but are never flagged as dropped.
    """
    columns = select_numeric(df).columns
    # The first column has no predecessor, so pair it with itself to keep it in the output.
    correlations = _correlations(
        df, [(columns[0], columns[0]), *combinations(columns, 2)]
    )
    max_correlations = correlations.groupBy(F.col("column_b").alias("column_name")).agg(
        F.expr("max(abs_corr) FILTER (WHERE column_a <> column_b)").alias(
            "max_abs_corr"
        )
    )
    name = F.col("column_name")
    should_drop = (F.col("max_abs_corr") > threshold) & ~name.isin(list(protect))
    return max_correlations.select(
        name,
        F.array_position(F.lit(columns), name).cast("int").alias("column_no"),
        "max_abs_corr",
        F.coalesce(should_drop, F.lit(False)).alias("dropped"),
    )


def _quartiles() -> list[Column]:
    return [
        F.get("quantiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]


def _correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute absolute correlations of column pairs in one scan, using pairwise-complete rows."""
    columns = sorted({column for pair in pairs for column in pair})
    numeric_df = df.select(*(as_number(column).alias(column) for column in columns))
    pair_indices = ", ".join(map(str, range(len(pairs))))
    left_sql, right_sql = (
        f"CASE place {' '.join(f'WHEN {k} THEN `{name}`' for k, name in enumerate(names))} END"
        for names in zip(*pairs)
    )
    paired = (
        append_null_row(numeric_df)
        .selectExpr("*", f"explode(array({pair_indices})) AS place")
        .selectExpr("place", f"{left_sql} AS a", f"{right_sql} AS b")
        .selectExpr("place", "nvl2(b, a, NULL) AS x", "nvl2(a, b, NULL) AS y")
    )
    # Detect constant columns by min and max, as floating-point error can make their variance
    # nonzero. ``corr`` would raise on a constant column, whereas ``regr_r2`` does not.
    both_non_constant = "min(x) < max(x) AND min(y) < max(y)"
    abs_corr = F.expr(
        f"IF({both_non_constant}, nanvl(sqrt(regr_r2(x, y)), NULL), NULL) AS r"
    )
    pair_stats = paired.groupBy("place").agg(F.count("x").alias("pair_rows"), abs_corr)
    return pair_stats.select(
        name_at([a for a, _ in pairs]).alias("column_a"),
        name_at([b for _, b in pairs]).alias("column_b"),
        "pair_rows",
        F.expr("IF(r > 1 OR (r >= 0 AND column_a = column_b), 1D, r)").alias(
            "abs_corr"
        ),
    )
