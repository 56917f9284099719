"""The live catalog keeps its state in native Spark aggregations, with no Python UDF call per file."""

from gridhaul.streaming import streams
from tests.support import create_df, to_sorted_tuples
from tests.test_streams import StreamHarness, make_log


def test_uses_no_pandas_udf_and_later_duplicates_add_no_state(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    streams.LIVE_CATALOG.transform(
        create_df(session, [make_log(1)], "job_logs")
    ).explain()
    assert "Pandas" not in capsys.readouterr().out

    harness = StreamHarness(session, streams.LIVE_CATALOG, tmp_path)
    harness.deliver(job_logs=[make_log(3, se="a.xa", size=3), make_log(4, se="b.xa")])
    harness.deliver(job_logs=[make_log(5, se="b.xa"), make_log(6, se="a.xa")])
    catalog_df = harness.deliver(job_logs=[make_log(2, se="b.xa", size=2)])
    assert to_sorted_tuples(catalog_df, "file_size", "locations") == [(2, "b.xa:a.xa")]
    relay_df = session.read.parquet(
        f"{harness.stream.home(f'{tmp_path}/out')}/relay/inbox"
    )
    first_seen_logs = [(f"gate.sh-{number}.sh.out",) for number in (2, 3, 4)]
    assert to_sorted_tuples(relay_df.select("file_name").distinct()) == first_seen_logs
