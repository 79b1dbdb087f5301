"""Tests for exact and approximate quantiles, using NumPy as the reference."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from holdfast.errors import EmptyInputError
from holdfast.operators.quantiles import order_statistics, quantiles
from holdfast.plans import drift, profiling
from tests.support import append_rows, query, read_arrow_table, collect_sorted_rows

QUANTILE_LEVELS = [0, 0.1, 0.25, 1 / 3, 0.5, 0.7, 0.999, 1]


def compute_reference_psi(edges: list, baseline: list, live: list) -> float:
    def get_bin_shares(values: list) -> list[float]:
        counts = Counter(bisect_right(edges, value) for value in values)
        return [
            max(counts[bin_index] / len(values), 0.0001)
            for bin_index in range(len(edges) + 1)
        ]

    return sum(
        (a - e) * math.log(a / e)
        for e, a in zip(get_bin_shares(baseline), get_bin_shares(live))
    )


def assert_near_rank(estimate, level: float, values: list) -> None:
    assert (
        sum(value < estimate for value in values) <= (level + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values) >= (level - 0.001) * len(values) - 1
    )


def test_grouped_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "single": [4.5],
        "constant": [0.1] * 50,
        "one value holds a third": [7.0] * 300 + list(rng.normal(7, 1, 600)),
        "both signs and zeros": [0.0, -0.0, *rng.normal(0, 1e-3, 500)],
        "all magnitudes": list(
            rng.choice([-1, 1], 500) * 10 ** rng.uniform(-300, 300, 500)
        ),
        "neighbouring doubles": [1 + step * 2.0**-52 for step in range(200)] + [1.0001],
        None: list(rng.exponential(50, 500)),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [
        ("constant", None),
        ("constant", math.nan),
        ("missing", None),
        ("missing", math.nan),
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["name", "x"]))

    actual = {
        row.name: row
        for row in quantiles(df, "x", QUANTILE_LEVELS, by=["name"]).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].n == len(values)
        expected = np.quantile(values, QUANTILE_LEVELS)
        assert actual[name].quantiles == pytest.approx(expected, rel=1e-9, abs=0), name


def test_order_statistics_preserve_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 1000)
    result_df = order_statistics(df, "id", ["0", "n DIV 2", "n - 1", "n"])
    assert collect_sorted_rows(result_df) == [
        (1000, rank, 2**62 + rank) for rank in (0, 500, 999)
    ]


def test_infinite_values_rank_first_and_last(spark):
    df = spark.createDataFrame(pa.table({"x": [-math.inf, 1.0, 2.0, 3.0, math.inf]}))
    assert quantiles(df, "x", [0, 0.5, 1]).first().quantiles == [
        -math.inf,
        2.0,
        math.inf,
    ]


def test_weights_count_as_repeated_rows(spark):
    df = spark.createDataFrame(pa.table({"x": [1, 2, 9], "copies": [3, 1, 6]}))
    expected = np.quantile([1] * 3 + [2] + [9] * 6, QUANTILE_LEVELS)
    actual = quantiles(df, "x", QUANTILE_LEVELS, weight="copies").first()
    assert actual.quantiles == pytest.approx(expected)


def test_approximate_quartiles_are_within_rank_tolerance(spark, small):
    profile = {
        row.column_name: row
        for row in profiling.approx_quartiles(spark, small).collect()
    }
    assert profile.keys() == {"order_total", "quantity", "unit_price"}
    for column, row in profile.items():
        table = read_arrow_table(
            small, "shop_orders" if column == "order_total" else "shop_order_items"
        )
        values = [float(value) for value in table[column].drop_null().to_pylist()]
        expected = (len(values), np.mean(values), min(values), max(values))
        assert (
            row.value_count,
            row.mean,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected)
        for quartile, level in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_near_rank(quartile, level, values)


def test_outlier_counts_are_exact_for_approximate_iqr_bounds(spark, small):
    totals_by_country = defaultdict(list)
    join_sql = "SELECT country, order_total FROM shop_orders JOIN shop_customers USING (customer_id)"
    for country, total in collect_sorted_rows(
        query(f"{join_sql} WHERE order_total IS NOT NULL", small)
    ):
        totals_by_country[country].append(total)

    report = profiling.approx_outlier_bounds(spark, small).collect()
    assert {row.country: row.order_count for row in report} == {
        country: len(values) for country, values in totals_by_country.items()
    }
    for row in report:
        values, iqr_margin = totals_by_country[row.country], Decimal("1.5") * (
            row.q3 - row.q1
        )
        assert {row.q1, row.q3} <= set(values)
        assert_near_rank(row.q1, 0.25, values)
        assert_near_rank(row.q3, 0.75, values)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert row.outliers == sum(
            not row.lower_fence <= v <= row.upper_fence for v in values
        )


def test_price_drift_psi_is_exact_for_approximate_bin_edges(spark, small):
    prices_by_month, baseline = defaultdict(list), []
    prices_sql = """
        SELECT date_trunc('month', order_date)::DATE, unit_price
        FROM shop_order_items JOIN shop_orders USING (order_id)
        WHERE year(order_date) >= 2023 AND unit_price IS NOT NULL
    """
    for month, price in collect_sorted_rows(query(prices_sql, small)):
        (baseline if month.year == 2023 else prices_by_month[month]).append(price)

    report = drift.approx_price_drift(spark, small).collect()
    assert {row.order_month for row in report} == prices_by_month.keys()
    edges = report[0].edges
    assert len(edges) == 9 and set(edges) <= set(baseline)
    for decile, edge in enumerate(edges, start=1):
        assert_near_rank(edge, decile / 10, baseline)
    for row in report:
        live = prices_by_month[row.order_month]
        assert (row.edges, row.live_rows, row.drifted) == (
            edges,
            len(live),
            row.psi > 0.2,
        )
        assert row.psi == pytest.approx(compute_reference_psi(edges, baseline, live))


def test_approximate_jobs_handle_small_edge_case_dataset(spark, tmp_path):
    append_rows(
        tmp_path,
        "shop_customers",
        [{"customer_id": 1}, {"customer_id": 2, "country": ""}],
    )
    totals = [
        (1, -900),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 7),
        (1, None),
        (2, 5),
        (99, 6),
        (None, 6),
    ]
    timestamps = [datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1), *[None] * 7]
    orders = [
        (n, customer_id, timestamps[n], None, total)
        for n, (customer_id, total) in enumerate(totals)
    ]
    append_rows(tmp_path, "shop_orders", orders)
    prices = [(0, 5), (0, 5), (1, 80), (1, None), (2, 5), (None, 5)]
    items = [
        (n, order_id, None, None, price) for n, (order_id, price) in enumerate(prices)
    ]
    data_dir = append_rows(tmp_path, "shop_order_items", items)

    assert collect_sorted_rows(profiling.approx_quartiles(spark, data_dir))[1:] == [
        ("quantity", 0, *[None] * 6),
        ("unit_price", 5, 20, 5, 5, 5, 5, 80),
    ]
    assert collect_sorted_rows(profiling.approx_outlier_bounds(spark, data_dir)) == [
        (None, 5, 2, 4, -1, 7, 1),
        ("", 1, 5, 5, 5, 5, 0),
    ]
    assert collect_sorted_rows(drift.approx_price_drift(spark, data_dir)) == [
        (date(2024, 1, 1), 1, [], 0.0, False)
    ]
    with pytest.raises(EmptyInputError):
        drift.approx_price_drift(spark, data_dir, baseline_year=2022)
