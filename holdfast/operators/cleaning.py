"""Single cleaning steps: names, missing values, redundant columns and outliers."""

from collections import Counter
from collections.abc import Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from holdfast.errors import ValidationError
from holdfast.operators.profiling import column_modes
from holdfast.operators.quantiles import quantiles

# Distance from the quartiles to the outlier bounds, in interquartile ranges.
IQR_MULTIPLIER = Decimal("1.5")


def normalize_identifiers(columns: Sequence[str]) -> list[str]:
    """Trim and lowercase column names and replace spaces with underscores. Raises on duplicates."""
    names = ["_".join(name.strip().lower().split(" ")) for name in columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValidationError(
            f"Several columns normalize to the same name: {duplicates}"
        )
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns using ``normalize_identifiers``."""
    return df.toDF(*normalize_identifiers(df.columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls and empty strings in categorical columns with each column's mode.

    A column with no values stays null.
    """
    imputed_columns = {}
    for mode in column_modes(df, columns).collect():
        name = mode.column_name
        data_type = df.schema[mode.column_name].dataType
        value = F.nullif(name, F.lit("")) if isinstance(data_type, StringType) else name
        imputed_columns[name] = F.coalesce(
            value, F.lit(mode.mode_value).cast(data_type)
        )
    return df.withColumns(imputed_columns)


def drop_redundant(df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Remove the columns that a ``flag_correlated_columns`` report marks as dropped."""
    return df.drop(*(row.column_name for row in report_df.where("dropped").collect()))


def filter_iqr(
    df: DataFrame, column: str, k: Decimal | float = IQR_MULTIPLIER, exact: bool = True
) -> DataFrame:
    """Keep rows with a non-null value between ``Q1 - k * IQR`` and ``Q3 + k * IQR``, inclusive."""
    quartiles_row = quantiles(df, column, [0.25, 0.75], exact=exact).first()
    if quartiles_row is None:
        return df.where(F.lit(False))
    q1, q3 = quartiles_row.quantiles
    data_type = df.schema[column].dataType
    if isinstance(data_type, DecimalType):
        # Rounding the bounds inward to the column's decimal scale keeps the same rows and
        # enables predicate pushdown.
        margin = Decimal(str(k)) * (q3 - q1)
        quantum = Decimal(1).scaleb(-data_type.scale)
        lower = (q1 - margin).quantize(quantum, ROUND_CEILING)
        upper = (q3 + margin).quantize(quantum, ROUND_FLOOR)
    else:
        margin = float(k) * (q3 - q1)
        lower, upper = q1 - margin, q3 + margin
    return df.where(F.col(column).between(lower, upper))
