"""Tests for the JDBC reader, table storage, demo columns and the shared directory."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from holdfast.errors import HoldfastError
from holdfast.operators.rehearsal import add_demo_columns
from holdfast.operators.staging import materialize, stage
from holdfast.plans import demo, features, features_sql
from holdfast.session import run_concurrently
from holdfast.sources.schemas import CUSTOMERS, ORDERS
from holdfast.sources.storage import releasing_scratch, shared_dir
from holdfast.sources.tables import read_table, overwrite_partitions
from tests.support import (
    append_rows,
    assert_matches_sql,
    count_jobs,
    get_physical_plan,
    read_arrow_table,
    collect_sorted_rows,
    list_scratch_dirs,
)


def test_demo_columns_are_added_only_when_missing(spark, small):
    demo_pdf = demo.demo_customer_file(spark, small).toArrow().to_pandas()
    assert set(demo_pdf.total_orders) == set(range(1, 50))
    assert demo_pdf.churned.mean() == pytest.approx(0.3, abs=0.025)
    input_df = spark.sql("SELECT 1L AS customer_id, 700 AS total_orders")
    assert add_demo_columns(input_df).first().total_orders == 700


def test_jdbc_extract_is_independent_of_database_collation(spark, tmp_path, configure):
    append_rows(
        tmp_path,
        "shop_customers",
        [(-5, "a", "b", "c", date(2021, 3, 9), "", True), (900,)],
    )
    orders = [
        (1, -5, datetime(2024, 5, 24), "completed", Decimal("0.10")),
        (2, -5, None, "completed", Decimal("0.25")),
        (10**12, 900, datetime(2024, 8, 1), "completed ", None),
    ]
    data_dir = append_rows(tmp_path, "shop_orders", orders)

    # Derby runs in-process and treats 'completed ' as equal to 'completed' in a VARCHAR column.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    url = "jdbc:derby:memory:shop;create=true"
    varchar_status_options = {"createTableColumnTypes": "STATUS VARCHAR(20)"}
    for table, write_options in ((CUSTOMERS, {}), (ORDERS, varchar_status_options)):
        df = read_table(spark, data_dir, table.name).toDF(
            *map(str.upper, table.schema.names)
        )
        df.write.options(**write_options).jdbc(url, table.entity)

    extract_df = features.extract_from_database(spark, url, connections=3)
    assert_matches_sql(extract_df, features_sql.CUSTOMER_FEATURES, data_dir)
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "FROM orders WHERE status = 'completed'" in get_physical_plan(extract_df)
    for _ in range(2):
        features_df = features.build_features_from_database(
            spark, url, f"{tmp_path}/out"
        )
        assert_matches_sql(features_df, features_sql.FEATURE_TABLE, data_dir)


def test_job_count_does_not_scale_with_cleared_partitions(spark, tmp_path):
    def count_overwrite_jobs(num_partitions: int) -> int:
        out_dir = f"{tmp_path}/{num_partitions}"
        df = spark.range(num_partitions).selectExpr("id AS value", "int(id) AS part")
        overwrite_partitions(df, out_dir, "table", "part", covering=df)
        replacement_df = df.where("part = 0").selectExpr("-1L AS value", "part")
        target_partitions_df = df.where("part <> 1")
        num_jobs = count_jobs(
            spark,
            lambda: overwrite_partitions(
                replacement_df, out_dir, "table", "part", target_partitions_df
            ),
        )
        assert collect_sorted_rows(read_arrow_table(out_dir, "table")) == [
            (-1, 0),
            (1, 1),
        ]
        assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/table.parquet")) == [
            (-1, 0),
            (1, 1),
        ]
        return num_jobs

    assert count_overwrite_jobs(30) <= count_overwrite_jobs(3) + 1


def test_large_materialized_result_is_computed_once(spark, nothing_is_small):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        materialize(spark.range(100).mapInArrow(count_rows, "id long")).count()
        == rows_read.value
        == 100
    )


def test_scratch_context_cleans_up_only_its_own_and_child_thread_dirs(spark):
    outer_df = stage(spark.range(3))
    initial_dirs = list_scratch_dirs(spark)
    with releasing_scratch(spark):
        run_concurrently(spark, [lambda: stage(outer_df), lambda: stage(outer_df)])
        assert len(list_scratch_dirs(spark) - initial_dirs) == 2
    assert list_scratch_dirs(spark) == initial_dirs and outer_df.count() == 3


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
