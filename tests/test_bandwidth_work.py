"""Bandwidth estimation selects the file type and aggregates its metrics in a single shuffle."""

from gridhaul.operators import bandwidth
from tests.support import create_df, to_sorted_tuples

SCHEMA = (
    "workflow string, se string, direction string, file_type string, bandwidth double"
)


def test_estimate_bandwidths_uses_single_shuffle(spark, capsys):
    rows = [
        ("w", "a", "from", "Release", 10.0),
        ("w", "a", "from", "Input", 50.0),
        ("w", "b", "from", "Wrapper", 20.2),
        ("w", "b", "from", "Input", 19.9),
        ("w", "b", "from", "Input", 1.9),
    ]
    corrected_df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "bandwidth * 2 AS corrected_se"
    )
    estimates_df = bandwidth.estimate_bandwidths(corrected_df, ["se"])
    estimates_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    columns = (
        "se",
        "file_type",
        "transfers",
        *bandwidth.METRIC_COLUMNS,
        "overall_peak",
    )
    assert to_sorted_tuples(estimates_df, *columns) == [
        ("a", "Release", 1, 10, 10, 20, 50),
        ("b", "Input", 2, 11, 20, 40, 20.2),
    ]
