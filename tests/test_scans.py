"""What jobs read: each fact table once, and the schema of new files only."""

import pytest

from submetrics.operators import insights as ins
from submetrics.sources import tables
from submetrics.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [ins.revenue_by_plan, ins.cost_by_plan, ins.plan_profitability_monthly, ins.reprice_usage])
def test_each_fact_table_is_scanned_once(spark, job):
    # Unioned candidates repeat the plan text, but share one exchange; count scans of one candidate.
    args = [(("A", "9.99", 10, "0.01"),)] if job is ins.reprice_usage else []
    plan = job(load_tables(spark, data_dir("sf0.001")), *args)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line]
    for column in ("payment_id", "ai_request_id", "ad_impression_id"):
        assert sum(column in line for line in scans) == 1


def test_only_new_files_have_their_schema_read(spark, scratch, monkeypatch):
    read, schemas = [], tables.stored_schemas
    monkeypatch.setattr(tables, "stored_schemas", lambda spark, files: read.extend(files) or schemas(spark, files))
    requests = spark.read.parquet(f"{data_dir('sf0.001')}/ai_request.parquet")
    target, record = f"{scratch}/ai_request.parquet", f"{scratch}/checked files"
    requests.repartition(7).write.parquet(target)
    # A record serves all sessions, so each load stands for a new one.
    for appended, checked in ((None, 7), (None, 0), (requests.coalesce(1), 1), (None, 0)):
        if appended is not None:
            appended.write.mode("append").parquet(target)
        read.clear()
        rows = load_tables(spark, scratch, record=record).ai_request
        assert len(read) == checked
    assert rows.count() == 2 * requests.count()

    requests.drop("context_length").coalesce(1).write.mode("append").parquet(target)
    for _ in range(2):
        with pytest.raises(tables.SchemaMismatchError, match="context_length is missing"):
            load_tables(spark, scratch, record=record).ai_request


def test_a_session_checks_a_file_once(spark, scratch, monkeypatch):
    read, schemas = [], tables.stored_schemas
    monkeypatch.setattr(tables, "stored_schemas", lambda spark, files: read.extend(files) or schemas(spark, files))
    plans = spark.read.parquet(f"{data_dir('sf0.001')}/plan.parquet").coalesce(1)
    for _ in range(2):
        plans.write.mode("append").parquet(f"{scratch}/plan.parquet")
        read.clear()
        load_tables(spark, scratch).plan.count()
        assert len(read) == 1
    read.clear()
    load_tables(spark, scratch).plan.count()
    assert not read
