"""Tests for strict, splittable CSV reads, using synthetic and deliberately malformed records."""

import csv
import io
from decimal import Decimal
from random import Random

import pytest

from holdfast.errors import InvalidFileError, MissingColumnsError, ValidationError
from holdfast.plans import features, ingest, ingest_sql
from holdfast.sources.csv_files import load_csv
from holdfast.sources.schemas import BIGINT, ORDERS, SHOP_TABLES, TEXT, schema_of
from tests.support import (
    append_rows,
    assert_matches_sql,
    read_arrow_table,
    collect_sorted_rows,
)

EDGE_CASE_STRINGS = [
    " a ",
    "a,b",
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "NA",
    "#",
    "",
    None,
]


def write_export(folder, **records_by_entity: list[str] | None) -> str:
    for table in SHOP_TABLES:
        if (records := records_by_entity.get(table.entity, [])) is not None:
            header = ",".join(table.required_columns)
            (folder / table.file_name).write_bytes(
                "\n".join([header, *records]).encode()
            )
    return str(folder)


def test_edge_case_strings_round_trip_across_repeated_exports(spark, tmp_path, out_dir):
    customers = [
        (n, text, "é" * 5000, text, None, text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    data_dir = append_rows(tmp_path, "shop_customers", customers)
    for _ in range(2):
        exported_df = ingest.export_customers_csv(spark, data_dir, out_dir)
        assert_matches_sql(exported_df, ingest_sql.EXPORTED_CUSTOMERS, data_dir)


@pytest.mark.parametrize(
    "record",
    [
        '1,,,,"1,5"',
        "1,,,,1e2",
        "+1,,,,",
        '1,,,comp"leted,',
        '1,,,"never closed,',
        '1,,,a"b,\n3,,,c"d,',
        "1,,,a\rb,",
        "1,,2024-02-30 00:00:00,,",
        "1,,,",
        "",
    ],
)
def test_single_malformed_record_fails_read(spark, tmp_path, record):
    write_export(tmp_path, orders=[record, "2,,,,"])
    with pytest.raises(InvalidFileError, match=r"orders.csv .*\(malformed\)"):
        load_csv(spark, f"{tmp_path}/orders.csv", ORDERS.schema)


def test_accepts_header_only_file_and_rejects_missing_or_malformed_header(
    spark, tmp_path
):
    path = tmp_path / "orders.csv"
    path.write_text('"order\nid",b,c,d,e\n')
    assert load_csv(spark, str(path), ORDERS.schema).count() == 0
    for text in ("", "\n", 'order"id"\n'):
        path.write_text(text)
        with pytest.raises(InvalidFileError, match="header"):
            load_csv(spark, str(path), ORDERS.schema)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "scraps", [["a", ",", '"'], ["a", ",", '"', "\n", "\r\n", "\n7,x\n"]]
)
def test_single_file_is_split_across_tasks(
    spark, tmp_path, configure, line_end, scraps
):
    rng = Random(0)
    rows = [(n, "".join(rng.choices(scraps, k=rng.randint(1, 9)))) for n in range(900)]
    rows[400] = (400, "".join(scraps) * 600)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("id", "".join(scraps)), *rows]
    )
    (tmp_path / "notes.csv").write_bytes(buffer.getvalue().encode())

    configure("spark.sql.files.maxPartitionBytes", "1500")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loaded_df = load_csv(
        spark, f"{tmp_path}/notes.csv", schema_of(id=BIGINT, note=TEXT)
    )
    assert collect_sorted_rows(loaded_df) == rows and len(loaded_df.inputFiles()) > 2


def test_rerun_overwrites_tables_and_fills_omitted_columns_with_defaults(
    spark, tmp_path, out_dir
):
    for product in ("7,Cup,,1", '1,Mug,"",2.505'):
        ingest.load_csv_export(
            spark, write_export(tmp_path, products=[product]), out_dir
        )
    assert collect_sorted_rows(read_arrow_table(out_dir, "shop_products")) == [
        (1, "Mug", None, Decimal("2.51"), True)
    ]


@pytest.mark.parametrize(
    "lines, file_name, fault",
    [
        (
            {"customers": ["1,,,,,,", "01,,,,,,"], "products": None},
            "customers.csv",
            "repeated_key",
        ),
        ({"customers": ["1,,,,,,", "1,,,,,,", ",x,,,,,"]}, "customers.csv", "null_key"),
        ({"products": None, "orders": ["x"]}, "products.csv", "missing_file"),
        ({"orders": ["1,,,,", "2,5,,,"]}, "orders.csv", "orphan"),
    ],
)
def test_load_fails_on_first_error_before_writing(
    spark, tmp_path, out_dir, lines, file_name, fault
):
    with pytest.raises(InvalidFileError) as exc_info:
        ingest.load_csv_export(spark, write_export(tmp_path, **lines), out_dir)
    assert (exc_info.value.file_name, exc_info.value.fault) == (file_name, fault)
    assert not (tmp_path / "out").exists()


def test_transform_csv_resolves_columns_by_name_and_keeps_first_labelled_record(
    spark, tmp_path
):
    path = tmp_path / "customers.csv"
    header = (
        " Churned,Email,Total Orders,marketing_opt_in,signup_date,country,CUSTOMER_ID\n"
    )
    records = ',x,9,,,A,1\n1,"two\nlines",-4,true,2021-02-30,C,1\n0,,5,,,B,1\n0,,,,2022-07-01,,\n'
    path.write_text(header + records)
    expected = [(None, None, None, 0, 2022, 7, -1), (1, True, 0, 1, 2020, 1, 0)]
    assert collect_sorted_rows(features.transform_csv(spark, str(path))) == expected

    path.write_text(header + "2,,,,,,1\n")
    with pytest.raises(ValidationError, match="binary_label"):
        features.transform_csv(spark, str(path))
    path.write_text("signup_date,customer_id,total_orders,marketing_opt_in\n")
    with pytest.raises(MissingColumnsError, match=r"\['churned', 'country'\]"):
        features.transform_csv(spark, str(path))
