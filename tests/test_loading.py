"""Loading tables at once stores what inserting their rows one at a time would."""

from submetrics.operators import contracts as ct
from submetrics.plans.commands import stored_tables
from submetrics.plans.loading import LOAD_ORDER, load_consistent_tables
from submetrics.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS
from submetrics.sources.store import TableStore
from submetrics.sources.tables import load_tables
from tests.conftest import data_dir
from tests.fixtures import make_tables, ts


def insert_rows(t):
    """Counts per table from inserting rows one at a time; rules on one row alone are judged by the library."""
    stored, report = {}, set()
    for name in LOAD_ORDER:
        names = SCHEMAS[name].names
        unique = [PRIMARY_KEYS[name], *((column,) for table, column in UNIQUE_COLUMNS if table == name)]
        broken = ct.F.lit(False)
        for _, rule in ct.simple_rules(name):
            broken = broken | ct.F.coalesce(rule, ct.F.lit(False))
        rows = [r.asDict() for r in t.get(name).distinct().withColumn("_broken", broken).collect()]
        rows.sort(key=lambda r: [(r[k] is not None, r[k]) for k in PRIMARY_KEYS[name]])
        seen, kept, orphans = set(), [], 0
        for row in rows:
            values = {(columns, tuple(row[c] for c in columns)) for columns in unique if all(row[c] is not None for c in columns)}
            if name == "plan_price" and row["is_enabled"]:
                values.add(("enabled", (row["plan_id"], row["billing_interval"])))
            orphan = any(row[column] is not None and row[column] not in stored[parent]
                         for child, column, parent, _ in FOREIGN_KEYS if child == name)
            if not row["_broken"] and not values & seen:
                orphans += orphan
                if not orphan:
                    seen |= values
                    kept.append(row)
        stored[name] = {row[names[0]] for row in kept}
        report.add((name, len(kept), len(rows) - len(kept), orphans))
    return report


def test_load_equals_inserting_rows(spark, scratch):
    t, store = load_tables(spark, data_dir("odd")), TableStore(spark, f"{scratch}/store")
    assert {tuple(r) for r in load_consistent_tables(t, store).collect()} == insert_rows(t)
    # What was stored satisfies every rule, so loading it again refuses nothing.
    again = load_consistent_tables(stored_tables(store), TableStore(spark, f"{scratch}/again")).collect()
    assert not any(r.refused_rows for r in again)


def test_refused_rows_leave_their_values_free(spark, scratch):
    # Made-up accounts: 2 repeats the email of 1, 3 the telephone of 2, 4 the name of 3; 6 waits for 5, which is invalid.
    def account(i, name, email, phone, login="2024-02-01"):
        return i, name, email, "x", phone, ts("2024-01-01"), ts(login)

    t = make_tables(spark, user_account=[
        account(1, "a", "one@example.test", None), account(2, "b", "one@example.test", "22"), account(3, "c", "c@example.test", "22"),
        account(4, "c", "d@example.test", None), account(5, "e", "e@example.test", None, "2023-01-01"), account(6, "e", "f@example.test", None)])
    store = TableStore(spark, scratch)
    load_consistent_tables(t, store)
    assert sorted(r[0] for r in store.read("user_account").select("user_account_id").collect()) == [1, 3, 6]
