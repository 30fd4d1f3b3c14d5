"""Streams reach the batch result, survive a restart and ignore a replayed batch."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from submetrics.operators import profitability as pf
from submetrics.schema import SCHEMAS
from submetrics.sources.store import TableStore
from submetrics.sources.tables import load_tables, read_table
from submetrics.streaming import usage as su
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import ts


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Cut a stored table into ``parts`` files in stored order, to arrive one by one."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def test_ai_stream_survives_restart(spark, scratch):
    path = data_dir("odd")
    incoming = os.path.join(scratch, "incoming")
    files = _split(os.path.join(path, "ai_request.parquet"), os.path.join(scratch, "all"), 4)
    os.makedirs(incoming)
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        source = su.read_stream(spark, incoming, "ai_request")
        su.start_monthly_stream(source, store, "ai_cost_by_user_month", su.ai_request_deltas,
                                checkpoint).awaitTermination()
    want = pf.monthly_ai_cost_by_user(load_tables(spark, path))
    assert same_rows(spark_rows(su.ai_cost_totals(store)), spark_rows(want))


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    deltas = su.ad_event_deltas(t.ad_impression)
    su.merge_monthly_totals(store, "ad_revenue_by_user_month", deltas, 0)
    su.merge_monthly_totals(store, "ad_revenue_by_user_month", deltas, 0)
    assert same_rows(spark_rows(su.ad_revenue_totals(store)), spark_rows(pf.monthly_ad_revenue_by_user(t)))


def test_quarantine_writes_each_clean_id_once(spark, scratch):
    path = data_dir("odd")
    store = TableStore(spark, os.path.join(scratch, "store"))
    events = read_table(spark, path, "ad_impression")
    users = read_table(spark, path, "user_account").select("user_account_id")
    su.quarantine_batch(store, events, users, 0)
    su.quarantine_batch(store, events, users, 1)
    clean = su.clean_events(store)
    assert clean.count() == clean.select("ad_impression_id").distinct().count()
    assert clean.filter(F.col("user_account_id").isNull()).count() == 0
    # Each clean id is written once although the events arrived twice; none is lost.
    known = users.select("user_account_id")
    expected = (events.filter(F.col("event_type").isin("impression", "click"))
                .join(known, "user_account_id", "left_semi").select("ad_impression_id").distinct().count())
    assert clean.count() == expected


def test_events_without_a_time_are_written_once(spark, scratch):
    # Made-up events, delivered twice: clean ones, unknown accounts and wrong types, with and without a time.
    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = [(i, i % 3, "click" if i % 2 else "view", ts("2024-05-01") if i < 6 else None) for i in range(12)]
    events = spark.createDataFrame(rows, SCHEMAS["ad_impression"])
    users = spark.createDataFrame([(1,), (2,)], "user_account_id long")
    for batch in range(2):
        su.quarantine_batch(store, events, users, batch)
    clean = [row[0] for row in spark_rows(su.clean_events(store))]
    assert sorted(clean) == [i for i in range(12) if i % 2 and i % 3]
    stored = [(r.ad_impression_id, r.reason) for r in store.read("quarantine_ad_impression").collect()]
    assert len(stored) == len(set(stored)) == 10
