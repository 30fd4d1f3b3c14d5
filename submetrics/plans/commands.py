"""The platform's commands: setup, validate, refresh, append, snapshot and upsert jobs.

Jobs that write take the location to write to.  Called with only a session
and the folder of delivered tables, they write under a new folder inside the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from submetrics.model import DEFAULT_AS_OF
from submetrics.operators import contracts as ct
from submetrics.operators import insights as ins
from submetrics.operators import prepare as pr
from submetrics.operators import profitability as pf
from submetrics.operators import quality as q
from submetrics.operators import renewals
from submetrics.operators import standardize as std
from submetrics.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from submetrics.sources import snapshots as snap
from submetrics.sources.storage import scratch_path
from submetrics.sources.store import TableStore
from submetrics.sources.tables import Tables, load_tables, table_path, tables_from_frames

#: Each table's columns with the reasons for which a row was rejected.
QUARANTINE = {name: StructType([*SCHEMAS[name].fields, StructField("reasons", ArrayType(StringType()))])
              for name in TABLE_NAMES}

TABLES_AT_ONCE = 4

ACTIVITY_TABLES = ("ad_impression", "ai_request", "document_metadata")


def stored_tables(store: TableStore) -> Tables:
    """The current version of the eleven tables in a store."""
    frames = {}
    for name in TABLE_NAMES:
        df = store.read(name, SCHEMAS[name])
        frames[name] = df if df is not None else store.spark.createDataFrame([], SCHEMAS[name])
    return tables_from_frames(frames)


def link_delivered(store: TableStore, path: str) -> None:
    """Point a store at delivered tables as its current version, without copying them."""
    store.commit([store.link_table(name, table_path(path, name)) for name in TABLE_NAMES], tag="link")


def _stage_split(store: TableStore, t: Tables, names=TABLE_NAMES) -> list:
    """Write valid and rejected rows of each table in one pass; returns the entries that publish them.

    Several tables are written side by side, so a small one does not hold up the others.
    """
    current = store.current()
    offending = ct.offending_values(t.as_dict(), names)
    frames = ct.collapse(t, names, offending)

    def stage(name: str) -> list:
        location, entries = store.new_location(name), []
        (ct.annotate(frames, name, offending).withColumn("_valid", F.size("reasons") == 0)
         .write.partitionBy("_valid").parquet(location))
        files = store.spark.read.schema(QUARANTINE[name]).parquet(location).inputFiles()
        for folder, table in (("_valid=true", name), ("_valid=false", f"quarantine_{name}")):
            if any(f"/{folder}/" in file for file in files):
                entries.append((table, "", f"{location}/{folder}"))
                entries += [(table, r.part, None) for r in current if r.table_name == table and r.part and r.location]
            else:
                entries += store.stage_table(table, store.spark.createDataFrame([], QUARANTINE[name]))
        return entries

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return [entry for entries in pool.map(stage, names) for entry in entries]


def ingest_with_contract(t: Tables, store: TableStore, strict: bool = False) -> DataFrame:
    """Write valid rows per table and rejected rows with all their reasons to a quarantine.

    Returns, per table and reason, the rejected rows that were written, and the
    valid ones. With ``strict`` any rejected row raises ``ContractViolation`` and
    nothing is published.
    """
    entries = _stage_split(store, t)
    written = {table: store.spark.read.schema(QUARANTINE[table.removeprefix("quarantine_")]).parquet(location)
               for table, _, location in entries if location}
    summary = ct.written_summary({name: (written[name], written[f"quarantine_{name}"]) for name in TABLE_NAMES})
    if strict:
        ct.raise_on_rejected(summary)
    store.commit(entries, tag="ingest")
    return summary


def setup_refresh(t: Tables, store: TableStore) -> DataFrame:
    """Guard inputs, split each table by its contract, replace the stored tables with valid rows.

    Nothing is written when a guard fails.  Valid rows and the quarantine of
    rejected rows (with reasons) are written to new folders and published
    together by one manifest commit.  Returns the row counts written.
    """
    pr.ensure_inputs(t)
    entries = _stage_split(store, t)
    store.commit(entries, tag="setup")
    return pr.row_counts(stored_tables(store))


def validate_run(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Run all 44 checks first, then build the profitability report with the same as_of.

    Failing checks are findings and never fail the run.  Returns the quality
    report (materialised: at most 44 rows) and the lazy profitability report.
    """
    return q.quality_report(t, as_of), pf.profitability_report(t, as_of)


def refresh_activity_tables(t: Tables, store: TableStore) -> DataFrame:
    """Rebuild documents, AI requests and ad events from delivered rows; keep everything else.

    Rows are judged against the stored accounts and settings.
    """
    stored = stored_tables(store)
    pr.ensure_inputs(stored, guards=("users_present", "settings_present"))
    delivered = stored.replace(**{name: t.get(name) for name in ACTIVITY_TABLES})
    store.commit(_stage_split(store, delivered, ACTIVITY_TABLES), tag="refresh_activity")
    return pr.row_counts(stored_tables(store), ACTIVITY_TABLES)


def append_validated(t: Tables, store: TableStore, batch: str | None = None,
                     incoming: DataFrame | None = None, table: str = "ai_request") -> DataFrame:
    """Append a batch of rows to a stored table after checking it against the contract.

    The batch (by default the delivered table) collapses its repeats; rows
    breaking a rule of the table, judged against the delivered parents, or
    whose key is already stored, are quarantined with their reasons.  Each
    append adds a part of its own, and many small parts are merged; appending the
    same rows again adds nothing, neither valid rows nor rejected ones that the
    quarantine already holds.  ``batch`` labels the append in the manifest.
    Returns (appended_rows, rejected_rows).
    """
    part = uuid.uuid4().hex
    key = list(PRIMARY_KEYS[table])
    batch_rows = (incoming if incoming is not None else t.get(table)).distinct()
    parents = {parent for child, _, parent, _ in FOREIGN_KEYS if child == table and parent != table}
    frames = {name: t.get(name).distinct() for name in parents}
    frames[table] = batch_rows
    tagged = ct.annotate(frames, table)
    stored = store.read(table, SCHEMAS[table])
    if stored is not None:
        known = stored.select(*key).distinct().withColumn("_stored", F.lit(True))
        tagged = (tagged.join(known, key, "left")
                  .withColumn("reasons", F.when(F.col("_stored"), F.array_append("reasons", F.lit("already_stored")))
                              .otherwise(F.col("reasons"))).drop("_stored"))
    tagged = tagged.persist()
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.filter(F.size("reasons") > 0)
    appended = valid.count()
    entries = []
    if appended:
        entries.append(store.stage_batch(table, valid, part))
    held = store.read(f"quarantine_{table}")
    row = F.to_json(F.struct(*SCHEMAS[table].names))
    new = rejected if held is None else rejected.join(held.select(row.alias("_row")).distinct(), row == F.col("_row"), "left_anti")
    if not new.isEmpty():
        entries.append(store.stage_batch(f"quarantine_{table}", new, part))
    store.commit(entries, tag=f"append:{table}:{batch or part}")
    store.merge_batches(table, SCHEMAS[table])
    store.merge_batches(f"quarantine_{table}", QUARANTINE[table])
    result = t.spark.createDataFrame([(appended, rejected.count())], "appended_rows bigint, rejected_rows bigint")
    tagged.unpersist()
    return result


def seed_catalog(store: TableStore, catalog: dict[str, DataFrame]) -> list[str]:
    """Write the given catalog tables into a store where it lacks them; returns those written."""
    current = {r.table_name for r in store.current() if r.location}
    missing = [name for name in catalog if name not in current]
    store.commit([entry for name in missing for entry in store.stage_table(name, catalog[name])], tag="seed")
    return missing


def profitability_upsert(t: Tables, store: TableStore, from_month: dt.date) -> DataFrame:
    """Recompute monthly user profitability from ``from_month`` on and merge it into the store.

    Recomputed months replace their stored version (new keys inserted,
    changed rows replaced, vanished keys deleted); earlier months are not
    touched.  All months are published by one manifest commit, so a stopped
    run leaves no partial month and a rerun gives the same table.
    """
    if from_month.day != 1:
        raise ValueError(f"from_month must be the first day of a month, not {from_month}")
    fresh = pf.monthly_user_profitability(t, since=from_month)
    entries = store.stage_months("monthly_user_profitability", fresh, refresh_from=from_month)
    store.commit(entries, tag=f"upsert:{from_month.isoformat()}")
    return store.read("monthly_user_profitability").select(
        "user_account_id", "month_ref", "subscription_revenue", "estimated_ad_revenue", "estimated_ai_cost",
        "baseline_cost", "estimated_profit")


def standardize_tables(t: Tables, store: TableStore) -> DataFrame:
    """Write all tables with repaired coded and contact text; report repairs and what stays invalid.

    Whole-row repeats collapse to one row, and no other row drops. Repairs are counted
    while the tables are written, so each table is read once.
    """
    entries, counts = [], {}
    for name, rows in ct.collapse(t).items():
        fixed = std.repairs(name)
        if fixed:
            seen = Observation(f"repairs-{name}")
            rows = rows.observe(seen, *std.repair_counts(name)).withColumns(fixed)
        entries += store.stage_table(name, rows)
        if fixed:
            counts[name] = seen.get
    store.commit(entries, tag="standardize")
    users = store.read("user_account", SCHEMAS["user_account"])
    report = []
    for table, column, _, broken in std.TREATED:
        if broken:
            invalid = counts[table].get(f"invalid_{column}", 0)
        else:
            shared = users.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
            invalid = shared.agg(F.sum("count")).first()[0] or 0
        report.append((table, column, counts[table].get(f"changed_{column}", 0), invalid))
    return t.spark.createDataFrame(
        report, "table_name string, column_name string, changed_rows bigint, invalid_rows bigint")


def analytics_refresh(t: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Standardise the tables, store the reports built from them, and return a monthly scorecard per plan.

    Revenue is added over intervals and currencies without conversion. New users are
    those whose first term starts that month on that plan.
    """
    standardize_tables(t, store)
    clean = stored_tables(store)
    reports = {"monthly_revenue_by_plan": pf.monthly_revenue_by_plan(clean), "churn_by_plan": ins.churn_by_plan(clean),
               "retention_by_plan": ins.retention_by_plan(clean, as_of), "usage_distribution": ins.usage_distribution(clean)}
    store.commit([entry for name, report in reports.items() for entry in store.stage_table(name, report)], tag="analytics")
    revenue, churn, retention = (store.read(name, reports[name].schema) for name in list(reports)[:3])
    parts = [revenue.select("month_ref", "plan_name", "gross_revenue", "payment_count"),
             churn.select("month_ref", "plan_name", "terms_ending", "canceled_terms"),
             retention.select(F.col("cohort_month").alias("month_ref"), "plan_name",
                              F.when(F.col("months_since") == 0, F.col("cohort_users")).alias("new_users"))]
    rows = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    measures = {"gross_revenue": "decimal(20,2)", "payment_count": "bigint", "terms_ending": "bigint",
                "canceled_terms": "bigint", "new_users": "bigint"}
    return rows.groupBy("month_ref", "plan_name").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in measures.items()])


def post_due_charges(t: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF, plans=("Pro",)) -> DataFrame:
    """Add a pending payment for each first charge due by as_of that is neither paid nor pending.

    New payments are numbered on from the highest stored id by charge date, then
    subscription, and published in one step; as they are pending, a rerun adds none
    twice. Returns the stored payments with those added now marked ``is_new``.
    """
    schema = SCHEMAS["payment"]
    before = store.read("payment", schema)
    if before is None:
        before = t.spark.createDataFrame([], schema)
    settled = before.filter(F.col("payment_status").isin("succeeded", "pending")).select("subscription_id").distinct()
    due = pr.billing_schedule(t, as_of, 1, plans).join(settled, "subscription_id", "left_anti")
    last = before.agg(F.max("payment_id")).first()[0] or 0
    numbered = pr.assign_ids(due, [F.col("charge_date"), F.col("subscription_id")], "payment_id", last + 1)
    posted = numbered.select("payment_id", "subscription_id", "amount", "currency_code",
                             F.col("charge_date").alias("payment_date"), F.lit("pending").alias("payment_status"))
    entry = store.stage_batch("payment", posted, uuid.uuid4().hex)
    added = t.spark.read.schema(schema).parquet(entry[2])
    if not added.isEmpty():
        store.commit([entry], tag=f"charges:{as_of.isoformat()}")
    return before.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))



def renew_subscriptions(t: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append the terms that active subscriptions lack up to ``as_of`` to the stored table.

    All new terms are published in one step, and each renewed subscription then ends
    after ``as_of``, so a rerun adds none twice. Returns the stored terms with those
    added now marked ``is_new``.
    """
    schema = SCHEMAS["subscription"]
    before = store.read("subscription", schema)
    if before is None:
        before = t.spark.createDataFrame([], schema)
    entry = store.stage_batch("subscription", renewals.due_renewals(t.replace(subscription=before), as_of), uuid.uuid4().hex)
    added = t.spark.read.schema(schema).parquet(entry[2])
    if not added.isEmpty():
        store.commit([entry], tag=f"renewals:{as_of.isoformat()}")
    return before.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))


def restore_missing_documents(store: TableStore) -> DataFrame:
    """Give every stored AI request a document: add those missing and fill the empty references.

    Documents and requests are published together, so a stopped run changes neither and
    a rerun adds nothing. Returns the documents added, with their number of requests.
    """
    t = stored_tables(store)
    location = store.new_location("missing_document")
    pr.missing_documents(t).write.parquet(location)
    missing = store.spark.read.parquet(location)
    if not missing.isEmpty():
        documents = missing.withColumn("word_count", F.lit(None).cast("int")).select(*SCHEMAS["document_metadata"].names)
        entries = [store.stage_batch("document_metadata", documents, uuid.uuid4().hex)]
        unnamed = missing.filter("NOT named")
        if not unnamed.isEmpty():
            own = unnamed.select("user_account_id", F.col("document_metadata_id").alias("_own"))
            filled = t.ai_request.join(own, "user_account_id", "left").withColumn(
                "document_metadata_id", F.coalesce("document_metadata_id", "_own"))
            entries += store.stage_table("ai_request", filled.select(*SCHEMAS["ai_request"].names))
        store.commit(entries, tag="restore_documents")
    return missing.drop("named")


def share_masked_usage(t: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write accounts and AI requests without contacts, exact sizes and exact times; return the requests."""
    requests = pr.masked_requests(t, ins.usage_segments(t), as_of)
    store.commit(store.stage_table("user_account", pr.pseudonymize_accounts(t.user_account))
                 + store.stage_table("ai_request", requests), tag="share")
    return store.read("ai_request", SCHEMAS["ai_request"])

# -- jobs over a folder of delivered tables ---------------------------------------------


def _store(spark: SparkSession, store: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store or scratch_path(spark, purpose))


def run_setup_refresh(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return setup_refresh(load_tables(spark, path), _store(spark, store, "setup"))


def run_ingest_with_contract(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return ingest_with_contract(load_tables(spark, path), _store(spark, store, "ingest"))


def run_validate_run(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF,
                     report_path: str | None = None) -> DataFrame:
    quality, report = validate_run(load_tables(spark, path), as_of)
    report.write.mode("errorifexists").parquet(report_path or scratch_path(spark, "profitability-report"))
    return quality


def run_setup_and_validate(spark: SparkSession, path: str, store: str | None = None,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Setup on the delivered tables, then validate the valid rows it stored."""
    target = _store(spark, store, "setup")
    setup_refresh(load_tables(spark, path), target)
    quality, report = validate_run(stored_tables(target), as_of)
    report.write.mode("errorifexists").parquet(scratch_path(spark, "profitability-report"))
    return quality


def run_refresh_activity_tables(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Refresh the activity tables of a store; a new store starts from the delivered tables."""
    target = _store(spark, store, "activity")
    if store is None:
        link_delivered(target, path)
    return refresh_activity_tables(load_tables(spark, path), target)


def run_append_validated(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return append_validated(load_tables(spark, path), _store(spark, store, "append"))


def run_standardize_tables(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return standardize_tables(load_tables(spark, path), _store(spark, store, "standardized"))


def run_analytics_refresh(spark: SparkSession, path: str, store: str | None = None,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics_refresh(load_tables(spark, path), _store(spark, store, "analytics"), as_of)


def run_post_due_charges(spark: SparkSession, path: str, store: str | None = None,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Post charges to a store's payments; a new store starts from the delivered ones."""
    target = _store(spark, store, "billing")
    if "payment" not in {r.table_name for r in target.current()}:
        target.commit([target.link_table("payment", table_path(path, "payment"))], tag="link")
    return post_due_charges(load_tables(spark, path), target, as_of)


def run_profitability_upsert(spark: SparkSession, path: str, store: str | None = None,
                             from_month: dt.date = dt.date(1970, 1, 1)) -> DataFrame:
    return profitability_upsert(load_tables(spark, path), _store(spark, store, "upsert"), from_month)


def run_snapshot_export(spark: SparkSession, path: str, root: str | None = None,
                        stamp: str = "20250101_120000") -> DataFrame:
    return snap.export_snapshot(load_tables(spark, path), root or scratch_path(spark, "snapshots"), stamp)


def run_snapshot_restore(spark: SparkSession, path: str, root: str | None = None,
                         stamp: str = "20250101_120000") -> DataFrame:
    """Export a snapshot of the delivered tables, restore it and compare it with the source."""
    source = load_tables(spark, path)
    target = root or scratch_path(spark, "snapshots")
    snap.export_snapshot(source, target, stamp)
    return snap.compare_tables(source, snap.restore_snapshot(spark, target, stamp))


def run_write_facts_by_month(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    return snap.write_facts_by_month(load_tables(spark, path), root or scratch_path(spark, "facts-by-month"))


def run_renew_subscriptions(spark: SparkSession, path: str, store: str | None = None,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The renewal run on a store that starts with the delivered tables."""
    target = _store(spark, store, "renewals")
    if not target.parts("subscription"):
        link_delivered(target, path)
    return renew_subscriptions(load_tables(spark, path), target, as_of)


def run_restore_missing_documents(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Restore missing documents in a store that starts with the delivered tables."""
    target = _store(spark, store, "documents")
    if not target.parts("ai_request"):
        link_delivered(target, path)
    return restore_missing_documents(target)


def run_share_masked_usage(spark: SparkSession, path: str, store: str | None = None,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return share_masked_usage(load_tables(spark, path), _store(spark, store, "shared-usage"), as_of)
