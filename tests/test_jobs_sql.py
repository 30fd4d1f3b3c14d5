"""Jobs over a folder of tables agree with SQL statements of their results."""

import os

import pytest
from submetrics.plans import analytics, commands, preparation
from submetrics.sources.store import TableStore
from submetrics.sources.tables import load_tables
from tests.compare import diff
from tests.conftest import data_dir

CASES = [
    ("snapshot_export", commands.run_snapshot_export, True),
    ("snapshot_restore", commands.run_snapshot_restore, False),
    ("write_facts_by_month", commands.run_write_facts_by_month, False),
    ("publish_views", analytics.run_publish_views, False),
    ("deduplicate_events", preparation.run_deduplicate_events, False),
    ("renew_subscriptions", commands.run_renew_subscriptions, False),
    ("restore_missing_documents", commands.run_restore_missing_documents, False),
    ("share_masked_usage", commands.run_share_masked_usage, False),
]


def test_validate_run_writes_the_report(spark, scratch):
    path = data_dir("sf0.001")
    target = os.path.join(scratch, "report")
    commands.run_validate_run(spark, path, report_path=target)
    assert spark.read.parquet(target).count() > 0


def test_renewals_are_not_added_twice(spark, scratch):
    path = data_dir("sf0.001")
    assert commands.run_renew_subscriptions(spark, path, scratch).filter("is_new").count() > 0
    again = commands.run_renew_subscriptions(spark, path, scratch)
    assert again.filter("is_new").isEmpty()
    assert again.count() == again.select("subscription_id").distinct().count()


def test_every_request_gets_one_document(spark, scratch):
    path = data_dir("odd")
    before = load_tables(spark, path).ai_request.count()
    assert commands.run_restore_missing_documents(spark, path, scratch).count() > 0
    assert commands.run_restore_missing_documents(spark, path, scratch).isEmpty()
    stored = commands.stored_tables(TableStore(spark, scratch))
    documents = stored.document_metadata.select("document_metadata_id")
    assert documents.count() == documents.distinct().count()
    assert stored.ai_request.join(documents, "document_metadata_id").count() == before
