"""Synthetic labels for demo training runs before real labels are available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.rehearsal import add_demo_columns
from holdfast.settings import KEY, SEED
from holdfast.sources.schemas import CUSTOMERS
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import read_table, write_table


def demo_customer_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Build demo training data by adding random order counts and labels to the shop's customers.

    Writes to ``demo/customer_history`` to keep it separate from any real file of the same name.
    """
    customers = read_table(spark, data_dir, CUSTOMERS.name).select(
        F.col(KEY).alias("row_id"), "*"
    )
    labelled = add_demo_columns(customers, KEY, seed)
    return write_table(
        labelled, f"{output_dir(spark, out_dir)}/demo", "customer_history"
    )
