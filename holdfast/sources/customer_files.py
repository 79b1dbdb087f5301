"""Read labelled customer CSV files and write the encoded feature CSV used for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.operators.preparation import encode_features, first_labelled_rows
from holdfast.operators.staging import stage
from holdfast.operators.validation import require_valid_features
from holdfast.settings import REQUIRED_COLUMNS
from holdfast.sources.csv_files import load_csv, load_named_columns, write_csv
from holdfast.sources.csv_records import POSITION
from holdfast.sources.schemas import SCHEMAS

ENCODED_FILE = "encoded_features.csv"

_REQUIRED_SCHEMA = StructType(
    [SCHEMAS["customer_history"][name] for name in REQUIRED_COLUMNS]
)


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the required columns of each customer's first labelled record from a CSV path."""
    return stage(
        first_labelled_rows(load_named_columns(spark, path, _REQUIRED_SCHEMA), POSITION)
    )


def encode_and_validate(customers_df: DataFrame, out_dir: str) -> DataFrame:
    """Write encoded features to ``encoded_features.csv``, then read them back and validate them."""
    encoded_df = encode_features(customers_df)
    path = f"{out_dir}/{ENCODED_FILE}"
    write_csv(encoded_df, path)
    return require_valid_features(
        load_csv(customers_df.sparkSession, path, encoded_df.schema)
    )
