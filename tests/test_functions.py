"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from gridhaul.functions import clock, hosts, text, units
from tests.support import create_df

CASES = {
    "integer": (
        text.integer,
        "string",
        {
            "-07": -7,
            "+1": None,
            " 1": None,
            "1\n": None,
            "1.0": None,
            "٣": None,
            "9" * 19: None,
        },
    ),
    "unsigned": (text.unsigned, "string", {"007": 7, "-7": None, "": None, None: None}),
    "token": (
        lambda value: text.token_at(value, -2),
        "string",
        {" a\t b  c ": "b", "a": None},
    ),
    "pieces": (
        lambda value: text.split_non_empty(value, ":"),
        "string",
        {":a::a": ["a", "a"], None: []},
    ),
    "model_name": (
        hosts.model_name,
        "string",
        {
            "wn-007.a.xa": "wn-7.a.xa",
            "r2wn-007.a1.xa": "rwn-2007.a1.xa",
            "plain": "plainNA",
            "w_1.xa": "w_NA.xa",
            f"n{'1' * 22}.xa": "nNA.xa",
        },
    ),
    "shortened_forms": (
        hosts.shortened_forms,
        "string",
        {"a.b.c": ["a", "a.b", "a.b.c"]},
    ),
    "mips": (
        lambda value: units.mips(value, step=10),
        "string",
        {
            "4805.00Mf": 4800,
            "4815Mf": 4820,
            f"4805.{'0' * 30}1Mf": 4810,
            "4804.99Mf": 4800,
            "Mf": None,
            "1e3Mf": None,
            f"{'9' * 30}Mf": None,
        },
    ),
    "megabits": (
        units.megabits,
        "string",
        {"10Gbps": 10_000, "-1Mbps": -1, "2.5Gbps": None, "UnknownMbps": None},
    ),
    "centiseconds": (
        units.centiseconds,
        "long",
        {5: 0, 15: 2, 25: 2, -15: -2, 1006: 101},
    ),
    "whole_bps": (
        units.whole_bps,
        "double",
        {2.5: 2, 3.5 - 1e-12: 4, 2.5 + 1e-12: 2, 2.501: 3},
    ),
    "capacity": (units.capacity, "double", {97_000.0: 100_000, 12.0: 1000, -5.0: 1000}),
    "floor_to": (
        lambda value: clock.floor_to(value, 10),
        "long",
        {-11: -20, -10: -10, 19: 10},
    ),
    "ceil_to": (
        lambda value: clock.ceil_to(value, 10),
        "long",
        {-11: -10, 10: 10, 11: 20},
    ),
    "week": (
        clock.week,
        "long",
        {
            1708905599: date(2024, 2, 19),
            1708905600: date(2024, 2, 26),
            -1: date(1969, 12, 29),
        },
    ),
    "month": (
        clock.month,
        "long",
        {1709251199: date(2024, 2, 1), 1709251200: date(2024, 3, 1)},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, data_type, expected = CASES[name]
    input_df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert (
        dict(input_df.select("value", expression(col("value"))).collect()) == expected
    )
