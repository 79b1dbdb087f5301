"""Streaming jobs that ingest orders and update churn labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.churn import churn_flag
from holdfast.operators.deliveries import LINE_KEY, parse_lines
from holdfast.operators.labels import filter_status, order_stats
from holdfast.settings import AS_OF, CHURN_DAYS, KEY, LABEL
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    INT,
    ORDERS,
    TEXT,
    TIME,
    schema_of,
)
from holdfast.sources.storage import fingerprint, output_dir
from holdfast.sources.tables import read_table, stream_table, table_path
from holdfast.streaming.runner import append_batch, batch_name, cached, run_stream

_ACTIVITY_SCHEMA = schema_of(
    customer_id=BIGINT,
    is_customer=BOOLEAN,
    total_orders=BIGINT,
    last_order_date=TIME,
    churned=INT,
)
_INGESTED_ORDERS_SCHEMA = schema_of(
    delivery_id=BIGINT,
    order_id=BIGINT,
    line_no=BIGINT,
    customer_id=BIGINT,
    order_date=TIME,
    status=TEXT,
    order_total=AMOUNT,
)


def stream_churn_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's order count, last order date and churn label in ``live_labels``.

    Customers are upserted on the first run, and on later runs if their table has changed. Each
    micro-batch is merged using sum and max without joining to customers, so the stream is stateless
    and independent of arrival order. The label is recomputed from the last order date, so
    ``as_of`` can be advanced on restart.
    """
    out_dir = output_dir(spark, out_dir)
    merge_exprs = {
        "is_customer": F.max("is_customer"),
        "total_orders": F.sum("total_orders"),
        "last_order_date": F.max("last_order_date"),
        LABEL: churn_flag(F.max("last_order_date"), as_of, days),
    }
    table = KeyedTable(
        spark, f"{out_dir}/live_labels", _ACTIVITY_SCHEMA, [KEY], merge_exprs
    )
    customers_df = read_table(spark, data_dir, "shop_customers")
    table.upsert(
        f"customers-{fingerprint(spark, table_path(data_dir, 'shop_customers'))}",
        customers_df.selectExpr(KEY, "true AS is_customer", "0 AS total_orders"),
    )

    def upsert_order_stats(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_name(batch_id), order_stats(batch_df))

    orders_df = filter_status(stream_table(spark, data_dir, "shop_orders"))
    run_stream(
        orders_df, upsert_order_stats, f"{out_dir}/checkpoints/live_labels", every
    )
    labels_df = table.read().withColumn(
        LABEL, churn_flag("last_order_date", as_of, days)
    )
    return labels_df.where("is_customer").drop("is_customer")


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest order file lines into ``ingested_orders``, deduplicated by delivery and order id.

    The row with the lowest line number is kept, regardless of arrival order. Malformed lines and
    lines without an id are written to ``order_quarantine``. The customer foreign key is not
    validated because the customer file may arrive later.
    """
    out_dir = output_dir(spark, out_dir)
    keys = ["delivery_id", "order_id"]
    merge_exprs = {
        name: F.min_by(name, "line_no")
        for name in _INGESTED_ORDERS_SCHEMA.names
        if name not in keys
    }
    table = KeyedTable(
        spark, f"{out_dir}/ingested_orders", _INGESTED_ORDERS_SCHEMA, keys, merge_exprs
    )

    @cached
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.where("fault IS NOT NULL").select(
            *LINE_KEY, "line_text", "fault"
        )
        append_batch(rejected_df, out_dir, "order_quarantine", batch_id)
        table.upsert(batch_name(batch_id), batch_df.where("fault IS NULL"))

    records_df = parse_lines(stream_table(spark, data_dir, "csv_lines"), ORDERS)
    run_stream(
        records_df, ingest_batch, f"{out_dir}/checkpoints/ingested_orders", every
    )
    return table.read()
