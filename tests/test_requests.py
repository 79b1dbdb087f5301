"""Tests for scoring request validation. All payloads, valid or malformed, are synthetic."""

import json
import math
import re
from datetime import datetime
from random import Random

from holdfast.plans import scoring
from tests.support import (
    append_rows,
    corrupt_text,
    read_arrow_table,
    collect_sorted_rows,
)

REQUIRED_FIELDS_JSON = '"total_orders": 5, "country_encoded": 2'
DEFAULTS = (5.0, 2, 2020, 1, False)


def build_payload(extra_fields: str) -> str:
    return f"{{{REQUIRED_FIELDS_JSON}, {extra_fields}}}"


VALID_PAYLOADS = {
    f"{{{REQUIRED_FIELDS_JSON}}}": DEFAULTS,
    f"\n {{\t{REQUIRED_FIELDS_JSON}\r\n}} ": DEFAULTS,
    '{"country_encoded": "2", "total_orders": "0.5e1"}': DEFAULTS,
    '{"total_orders": 0, "country_encoded": 2147483647}': (
        0.0,
        2**31 - 1,
        2020,
        1,
        False,
    ),
    '{"total_orders": -1, "total_orders": 5, "country_\\u0065ncoded": 2.0}': DEFAULTS,
    build_payload('"Signup_Year": 1, "old": {"signup_month": 99}'): DEFAULTS,
    build_payload(f'"note": "{"x" * 100_000}"'): DEFAULTS,
    build_payload('"signup_year": 1900, "signup_month": 12'): (5.0, 2, 1900, 12, False),
    build_payload('"signup_year": 2.1e3, "marketing_opt_in": 1'): (
        5.0,
        2,
        2100,
        1,
        True,
    ),
    build_payload('"marketing_opt_in": "true"'): (5.0, 2, 2020, 1, True),
    build_payload('"marketing_opt_in": "0"'): DEFAULTS,
}
INVALID_PAYLOADS = {
    "{}": "total_orders,country_encoded",
    '{"Total_Orders": 5, "country_encoded": 2}': "total_orders",
    build_payload(
        '"marketing_opt_in": 2, "signup_year": 2101'
    ): "signup_year,marketing_opt_in",
    **{
        build_payload(f'"{field}": {value}'): field
        for field, values in {
            "total_orders": (
                "null",
                "-0.1",
                "1e400",
                '"NaN"',
                '"5d"',
                '""',
                "[5]",
                "true",
            ),
            "country_encoded": ("2.5", "-1", "2147483648", '"UK"', "{}"),
            "signup_year": ("null", "1899"),
            "signup_month": ("null", "0", "13"),
            "marketing_opt_in": ("null", '"maybe"', "0.5"),
        }.items()
        for value in values
    },
}
MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "5", '"text"', "total_orders=5"),
    f"{{{REQUIRED_FIELDS_JSON}",
    f"{{{REQUIRED_FIELDS_JSON},}}",
    f"[{{{REQUIRED_FIELDS_JSON}}}]",
    f"{{{REQUIRED_FIELDS_JSON}}} trailing",
    f"{{{REQUIRED_FIELDS_JSON}}}{{}}",
    f"{{{REQUIRED_FIELDS_JSON}}}]",
    f'{{{REQUIRED_FIELDS_JSON}}},{{"seal": "0"}}]',
    f"{{{REQUIRED_FIELDS_JSON}}}".replace('"', "'"),
    build_payload('"note": NaN'),
    build_payload('"note": 01'),
    build_payload('"note": {"nested": tru}'),
]


def test_validates_and_deduplicates_requests(spark, tmp_path):
    expected = {
        payload: (True, "", *values) for payload, values in VALID_PAYLOADS.items()
    }
    for payload, errors in (
        INVALID_PAYLOADS | dict.fromkeys(MALFORMED_PAYLOADS, "payload")
    ).items():
        expected[payload] = (False, errors, *[None] * 5)
    requests = [
        (n, datetime(2024, 8, 23), payload) for n, payload in enumerate(expected)
    ]

    data_dir = append_rows(tmp_path, "prediction_requests", requests * 2)
    results = collect_sorted_rows(scoring.validate_requests(spark, data_dir))
    assert len(results) == len(expected)
    for (payload, expected_result), row in zip(expected.items(), results):
        assert row[1:] == expected_result, str(payload)[:100]


def compute_reference_validation(payload: str) -> tuple:
    try:
        body = json.loads(payload, parse_constant=int)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return (False, "payload", *[None] * 5)

    rules = {
        "total_orders": (None, 0, math.inf),
        "country_encoded": (None, 0, 2**31),
        "signup_year": (2020, 1900, 2101),
        "signup_month": (1, 1, 13),
        "marketing_opt_in": (0, 0, 2),
    }
    values = {}
    for field, (default, min_value, max_exclusive) in rules.items():
        raw_value = body.get(field, default)
        text = raw_value if isinstance(raw_value, str) else json.dumps(raw_value)
        if field == "marketing_opt_in":
            text = {"true": "1", "false": "0"}.get(text, text)
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text):
            number = float(text)
            if min_value <= number < max_exclusive and (
                field == "total_orders" or number.is_integer()
            ):
                values[field] = number
    errors = ",".join(field for field in rules if field not in values)
    return (False, errors, *[None] * 5) if errors else (True, "", *values.values())


def test_validation_of_fuzzed_payloads_matches_python_reference(spark, small, tmp_path):
    rng = Random(5)
    fuzz_tokens = [
        *'",: -.0\\\n\t{}[]\x0c\xa0',
        "",
        ".0",
        "e1",
        "E+2",
        "null",
        "/**/",
        "NaN",
    ]
    seed_payloads = (
        read_arrow_table(small, "prediction_requests")["payload"]
        .drop_null()
        .to_pylist()
    )
    payloads = [
        corrupt_text(payload, fuzz_tokens, rng) for payload in seed_payloads * 2
    ]
    requests = [
        (n, datetime(2024, 8, 23), payload) for n, payload in enumerate(payloads)
    ]

    data_dir = append_rows(tmp_path, "prediction_requests", requests)
    results = collect_sorted_rows(scoring.validate_requests(spark, data_dir))
    for payload, row in zip(payloads, results, strict=True):
        assert row[1:] == compute_reference_validation(payload), payload
