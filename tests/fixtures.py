"""Small hand-built tables for exact tests.  All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from submetrics.schema import SCHEMAS, TABLE_NAMES
from submetrics.sources.tables import Tables, tables_from_frames

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CATALOG = {
    "plan": [(1, "Free", True), (2, "Pro", True)],
    "plan_price": [
        (1, 1, D("0.00"), "monthly", "USD", ts("2024-01-01"), True),
        (2, 2, D("13.99"), "monthly", "USD", ts("2024-01-01"), True),
        (3, 2, D("129.99"), "yearly", "USD", ts("2024-01-01"), True),
    ],
    "feature": [(1, "spelling", "Checks spelling"), (2, "grading", None)],
    "plan_feature": [(1, 1, True, None, None), (1, 2, True, 5, None), (2, 1, True, None, None),
                     (2, 2, True, None, None)],
    "document_setting": [(1, "general", "everyone", "neutral"), (2, "email", "colleagues", "formal")],
}


def make_tables(spark, **rows) -> Tables:
    data = {name: rows.get(name, CATALOG.get(name, [])) for name in TABLE_NAMES}
    return tables_from_frames({name: spark.createDataFrame(data[name], SCHEMAS[name])
                               for name in TABLE_NAMES})


def golden(spark) -> Tables:
    """Six users whose report rows pin rounding, window edges and missing months."""
    users = [(i, f"user{i}", f"user{i}@example.test", "x" * 60, None, ts("2023-01-01"),
              ts("2024-03-10")) for i in range(1, 7)]
    subs = [
        (1, 1, 2, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "active"),
        (2, 2, 3, ts("2024-01-31 10:00:00"), ts("2025-01-31 10:00:00"), ts("2025-01-31 10:00:00"), "active"),
        (3, 3, 1, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "active"),
        (4, 4, 1, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "active"),
        (5, 5, 2, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "past_due"),
        (6, 6, 3, ts("2023-12-31 23:59:59"), ts("2024-12-31 23:59:59"), ts("2024-12-31 23:59:59"), "active"),
    ]
    pays = [
        (1, 1, D("13.99"), "USD", ts("2024-03-01"), "succeeded"),
        (2, 2, D("129.99"), "USD", ts("2024-01-31 10:00:00"), "succeeded"),
        (3, 5, D("13.99"), "USD", ts("2024-03-01"), "failed"),
        (4, 6, D("129.99"), "USD", ts("2023-12-31 23:59:59"), "succeeded"),
    ]
    docs = [(1, 1, 1, ts("2024-02-01"), ts("2024-02-01"), 500),
            (2, 2, 1, ts("2024-02-01"), ts("2024-02-01"), 800)]
    reqs = [
        (1, 1, 1, "feedback", 5, ts("2024-03-02")),
        (2, 1, 1, "rewrite", 1000, ts("2024-03-02")),
        (3, 2, 2, "feedback", 5, ts("2024-02-10")),
        (4, 2, 2, "suggestion", 5, ts("2024-02-10")),
    ]
    ads = [(1, 3, "impression", ts("2024-03-05")), (2, 3, "impression", ts("2024-03-05")),
           (3, 3, "impression", ts("2024-03-05")), (4, 3, "click", ts("2024-03-05")),
           (5, 4, "click", ts("2024-03-05"))]
    return make_tables(spark, user_account=users, subscription=subs, payment=pays,
                       document_metadata=docs, ai_request=reqs, ad_impression=ads)
