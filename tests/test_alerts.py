"""Fee alerts are the same however the requests arrive."""

import os

import pytest

from submetrics.operators.sqltext import load_sql
from submetrics.sources.store import TableStore
from submetrics.sources.tables import load_tables
from submetrics.streaming import alerts
from submetrics.streaming.usage import read_stream
from tests.compare import diff, duck_rows, same_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, scale):
    path = data_dir(scale)
    got, want = spark_rows(alerts.run_stream_fee_usage_alerts(spark, path)), duck_rows(path, load_sql("stream_fee_usage_alerts"))
    assert want and same_rows(got, want), diff(got, want)


def test_late_and_repeated_rows_correct_earlier_alerts(spark, scratch):
    path, arrived = data_dir("odd"), os.path.join(scratch, "arrived")
    t, store = load_tables(spark, path), TableStore(spark, os.path.join(scratch, "store"))
    # The later half arrives first, then everything, in two runs of one stream.
    for part in (t.ai_request.filter("ai_request_id % 2 = 1"), t.ai_request):
        part.coalesce(1).write.mode("append").parquet(arrived)
        source = read_stream(spark, arrived, "ai_request")
        alerts.start_alert_stream(source, t, store, os.path.join(scratch, "checkpoint")).awaitTermination()
    got, want = spark_rows(alerts.fee_usage_alerts(store)), duck_rows(path, load_sql("stream_fee_usage_alerts"))
    assert same_rows(got, want), diff(got, want)
