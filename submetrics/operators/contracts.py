"""Schema contracts: the constraints a relational store would enforce on write.

Parquet enforces none of them, so each becomes a validation job.  The count
checks (``check_*``) return ``(table_name, rule_name, offending_rows)`` with
zeros kept and count rows as stored.  ``split_by_contract`` is the write-time
rejection: whole-row repeats collapse first, then every remaining row is
tagged with all the rules it breaks, and rows with no reason are valid.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from submetrics.operators.quality import orphan_count
from submetrics.schema import (
    CURRENCY_PATTERN, ENUMS, FOREIGN_KEYS, MAX_LENGTHS, NON_NEGATIVE, PRIMARY_KEYS, SCHEMAS,
    TABLE_NAMES, UNIQUE_COLUMNS, required_columns,
)
from submetrics.sources.storage import reliable_checkpoint
from submetrics.sources.tables import BROADCAST_ROW_LIMIT, Tables, stored_schemas, table_files

PARTIAL_UNIQUE_RULE = "ux_plan_price_one_active_per_interval"

#: So many ids are broadcast at most; one takes about 50 bytes.
BROADCAST_ID_LIMIT = 1_000_000

#: Marks a value that its own table holds; rules take the lower bits.
KNOWN = 1 << 62


class ContractViolation(ValueError):
    """Raised in strict mode when a table has rejected rows."""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count_rows(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate over ``df`` giving one (table, rule, count) row per broken-rule predicate."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)]
    pairs = ", ".join(f"'{rule}', CAST(r{i} AS BIGINT)" for i, (rule, _) in enumerate(rules))
    return df.agg(*aggs).selectExpr(
        f"'{table}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule_name, offending_rows)")


def row_rules(table: str) -> list[tuple[str, Column]]:
    """Row-level CHECK rules of a table as (rule_name, broken) predicates; NULL passes."""
    c = F.col
    bad_currency = ~c("currency_code").rlike(CURRENCY_PATTERN)
    return {
        "user_account": [("ck_user_account_last_login_after_created",
                          ~(c("last_login_date") >= c("created_date")))],
        "document_metadata": [("ck_document_metadata_modified_after_created",
                               ~(c("last_modified_date") >= c("created_date")))],
        "subscription": [("ck_subscription_dates_order", ~(c("plan_end_date") > c("plan_start_date"))),
                         ("ck_subscription_renewal_after_start",
                          ~(c("next_renewal") >= c("plan_start_date")))],
        "plan_price": [("ck_plan_price_currency_code_format", bad_currency)],
        "payment": [("ck_payment_currency_code_format", bad_currency)],
        "plan_feature": [
            ("ck_plan_feature_limits_nonnegative",
             ~((c("daily_limit").isNull() | (c("daily_limit") >= 0))
               & (c("monthly_limit").isNull() | (c("monthly_limit") >= 0)))),
            ("ck_plan_feature_disabled_has_no_limits",
             ~(c("is_enabled") | (c("daily_limit").isNull() & c("monthly_limit").isNull()))),
        ],
    }.get(table, [])


def simple_rules(table: str) -> list[tuple[str, Column]]:
    """Rules judged on one row alone: not-null, enum, length, non-negative and CHECK rules."""
    rules = [(f"not_null:{col}", F.col(col).isNull()) for col in required_columns(table)]
    rules += [(f"enum:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*values))
              for tbl, col, values in ENUMS if tbl == table]
    rules += [(f"length:{col}", F.char_length(col) > n) for tbl, col, n in MAX_LENGTHS if tbl == table]
    rules += [(f"non_negative:{col}", F.col(col) < 0) for tbl, col in NON_NEGATIVE if tbl == table]
    return rules + row_rules(table)


def check_not_null(t: Tables) -> DataFrame:
    """NULLs in every required column; one row per table and column."""
    return _union([_count_rows(t.get(name), name, [(f"not_null:{c}", F.col(c).isNull())
                                                   for c in required_columns(name)])
                   for name in TABLE_NAMES])


def _repeated_rows(df: DataFrame, cols: list[str], nulls_offend: bool) -> DataFrame:
    """Rows whose value of ``cols`` occurs on more than one row (or has a NULL part)."""
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    has_null = F.lit(False)
    for col in cols:
        has_null = has_null | F.col(col).isNull()
    offends = (F.col("_n") > 1) | has_null if nulls_offend else (F.col("_n") > 1) & ~has_null
    return per_key.agg(F.coalesce(F.sum(F.when(offends, F.col("_n"))), F.lit(0)).cast("long").alias("n"))


def check_primary_keys(t: Tables) -> DataFrame:
    """Rows whose key has a NULL part or occurs on more than one row; every such row counts."""
    return _union([
        _repeated_rows(t.get(name), list(PRIMARY_KEYS[name]), True).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule_name"),
            F.col("n").alias("offending_rows"))
        for name in TABLE_NAMES])


def check_unique(t: Tables) -> DataFrame:
    """Rows repeating a non-NULL value of a unique column, compared exactly as stored."""
    return _union([
        _repeated_rows(t.get(table), [col], False).select(
            F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("rule_name"),
            F.col("n").alias("offending_rows"))
        for table, col in UNIQUE_COLUMNS])


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key, for the eleven foreign keys."""
    return _union([
        orphan_count(t.get(child), col, t.get(parent), pkey, keep_nulls=False,
                     small_parent=t.is_small(parent)).select(
            F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule_name"),
            F.col("n").alias("offending_rows"))
        for child, col, parent, pkey in FOREIGN_KEYS])


def _per_column(t: Tables, spec, rule_prefix: str, broken) -> DataFrame:
    tables = []
    for table in dict.fromkeys(s[0] for s in spec):
        rules = [(f"{rule_prefix}:{s[1]}", broken(*s)) for s in spec if s[0] == table]
        tables.append(_count_rows(t.get(table), table, rules))
    return _union(tables)


def check_enums(t: Tables) -> DataFrame:
    """Non-NULL values outside the seven vocabularies; case and white space matter."""
    return _per_column(t, ENUMS, "enum",
                       lambda _t, col, values: F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_lengths(t: Tables) -> DataFrame:
    """Strings longer than their limit in characters (code points)."""
    return _per_column(t, MAX_LENGTHS, "length", lambda _t, col, n: F.char_length(col) > n)


def check_non_negative(t: Tables) -> DataFrame:
    """Values below zero; zero and NULL pass."""
    return _per_column(t, NON_NEGATIVE, "non_negative", lambda _t, col: F.col(col) < 0)


def check_row_rules(t: Tables) -> DataFrame:
    """The eight CHECK rules on time order, currency format and feature limits."""
    return _union([_count_rows(t.get(table), table, row_rules(table))
                   for table in ("user_account", "document_metadata", "subscription", "plan_price",
                                 "payment", "plan_feature")])


def check_partial_unique(t: Tables) -> DataFrame:
    """Enabled prices sharing their plan and interval with another enabled price."""
    enabled = t.plan_price.filter(F.col("is_enabled"))
    return _repeated_rows(enabled, ["plan_id", "billing_interval"], False).select(
        F.lit("plan_price").alias("table_name"), F.lit(PARTIAL_UNIQUE_RULE).alias("rule_name"),
        F.col("n").alias("offending_rows"))


# ---------------------------------------------------------------------------
# Write-time split


@dataclass(frozen=True)
class KeyRule:
    """A rule on the values of a column over a whole table: no value twice, or each in a parent table."""

    table: str
    name: str
    value: Column
    parent: tuple[str, str] | None = None
    #: The value is one id, a long; others are text.
    is_id: bool = False


def key_rules() -> list[KeyRule]:
    """Every unique and foreign-key rule; single ids stay numbers, other values are compared as text."""
    def text(column: str) -> Column:
        return F.col(column).cast("string")

    def together(*columns: str) -> Column:
        return F.concat(*(part for column in columns for part in (text(column), F.lit(" "))))

    price = F.when(F.col("is_enabled"), together("plan_id", "billing_interval"))
    def primary(table: str) -> KeyRule:
        key = PRIMARY_KEYS[table]
        return KeyRule(table, "primary_key", F.col(key[0]) if len(key) == 1 else together(*key), is_id=len(key) == 1)

    return [*(primary(table) for table in TABLE_NAMES),
            *(KeyRule(table, f"unique:{column}", text(column)) for table, column in UNIQUE_COLUMNS),
            *(KeyRule(child, f"foreign_key:{column}", F.col(column), (parent, key), True) for child, column, parent, key in FOREIGN_KEYS),
            KeyRule("plan_price", PARTIAL_UNIQUE_RULE, price)]


@dataclass(frozen=True)
class Offending:
    """Values that break a key rule, as rows (rule, value), and how many each rule has.

    The rule ``<table>/repeated`` lists the ids that several stored rows have, equal or not.
    """

    values: DataFrame
    counts: dict[str, int]

    def ids(self, rule: str, name: str) -> DataFrame:
        """The ids listed for a rule, as a column ``name``."""
        return self.values.filter(F.col("rule") == rule).select(F.col("value").cast("long").alias(name))


def offending_values(frames: dict[str, DataFrame], names) -> Offending:
    """Find all repeated and unknown values of the tables ``names`` in one pass.

    Each table is read once and gives a narrow row per value of a rule; NULLs give none.
    Values are combined before they are shuffled, so a frequent one costs a row per task.
    Whole-row repeats count as one row: a value is repeated if rows with different
    contents have it. Foreign keys are judged against the parents in ``frames``.
    """
    rules = [rule for rule in key_rules() if rule.table in names]
    homes = [rule.parent or (rule.table, PRIMARY_KEYS[rule.table][0] if rule.name == "primary_key" else rule.name) for rule in rules]
    groups = list(dict.fromkeys(homes))
    facts: dict[str, list[Column]] = {}

    def fact(table: str, home: tuple[str, str], value: Column, is_id: bool, bits: int, row: Column) -> None:
        """References meet the ids of their parents; ``rules`` has a bit for each rule that refers to the value."""
        facts.setdefault(table, []).append(F.struct(
            F.lit(groups.index(home)).alias("group"), (value if is_id else F.lit(None)).cast("long").alias("id"),
            (F.lit(None) if is_id else value).cast("string").alias("text"), F.lit(bits).cast("long").alias("rules"),
            row.cast("long").alias("row")))

    for i, (rule, home) in enumerate(zip(rules, homes, strict=True)):
        if rule.parent:
            fact(rule.table, home, rule.value, True, 1 << i, F.lit(None))
        else:
            fact(rule.table, home, rule.value, rule.is_id, 1 << i | KNOWN, F.xxhash64(*frames[rule.table].columns))
    for table, key in dict.fromkeys(rule.parent for rule in rules if rule.parent and rule.parent[0] not in names):
        fact(table, (table, key), F.col(key), True, KNOWN, F.lit(None))
    rows = _union([frames[table].select(F.explode(F.array(*columns)).alias("fact")).select("fact.*") for table, columns in facts.items()])
    met = rows.filter("id IS NOT NULL OR text IS NOT NULL").groupBy("group", "id", "text").agg(
        F.bit_or("rules").alias("rules"), F.min("row").alias("low"), F.max("row").alias("high"), F.count("row").alias("n"))

    def has(bit: int) -> Column:
        return F.col("rules").bitwiseAND(F.lit(bit).cast("long")) != 0

    shared = F.col("n") > 1
    names_of = [F.when(has(1 << i) & (~has(KNOWN) if rule.parent else F.col("low") != F.col("high")), F.lit(f"{rule.table}/{rule.name}"))
                for i, rule in enumerate(rules)]
    names_of += [F.when(has(1 << i) & shared, F.lit(f"{rule.table}/repeated"))
                 for i, rule in enumerate(rules) if rule.is_id and not rule.parent]
    values = reliable_checkpoint(met.filter(shared | ~has(KNOWN)).select(
        F.explode(F.array_compact(F.array(*names_of))).alias("rule"), F.coalesce(F.col("id").cast("string"), "text").alias("value")))
    return Offending(values, {r.rule: r["count"] for r in values.groupBy("rule").count().collect()})


def annotate(frames: dict[str, DataFrame], table: str, offending: Offending | None = None) -> DataFrame:
    """The rows of ``frames[table]`` with ``reasons``: every contract rule each row breaks.

    ``frames`` maps table names to the (collapsed) tables. Offending values of all its
    tables may be found beforehand; a rule without any costs nothing here. Up to a
    checked number they are broadcast, so rows stay where they are; beyond it the rows
    are shuffled, those without a value spread evenly.
    """
    df = frames[table]
    cols = df.columns
    offending = offending or offending_values(frames, (table,))
    named = simple_rules(table)
    for i, rule in enumerate(rule for rule in key_rules() if rule.table == table):
        name = f"{table}/{rule.name}"
        count = offending.counts.get(name, 0)
        broken = F.lit(False)
        if count:
            if rule.is_id and count <= BROADCAST_ID_LIMIT:
                bad, value = F.broadcast(offending.ids(name, f"_value{i}")), rule.value
            else:
                bad = offending.values.filter(F.col("rule") == name).select(F.col("value").alias(f"_value{i}"))
                if count <= BROADCAST_ROW_LIMIT:
                    bad = F.broadcast(bad)
                # No key holds a line break, so a row without a value meets nothing.
                value = F.coalesce(rule.value.cast("string"), F.concat(F.lit("\n"), F.xxhash64(*PRIMARY_KEYS[table]).cast("string")))
            df = df.join(bad.withColumn(f"_bad{i}", F.lit(True)), value == F.col(f"_value{i}"), "left")
            broken = F.coalesce(F.col(f"_bad{i}"), F.lit(False))
        if rule.name == "primary_key":
            broken = broken | rule.value.isNull()
        named.append((rule.name, broken))
    named = [(rule, F.coalesce(broken, F.lit(False))) for rule, broken in named]
    # Few rows break a rule, so only those build a list.
    reasons = F.when(reduce(or_, [broken for _, broken in named]), F.array_compact(F.array(*[
        F.when(broken, F.lit(rule)) for rule, broken in named]))).otherwise(F.array().cast("array<string>"))
    return df.select(*cols, reasons.alias("reasons"))


def collapse(t: Tables, names=TABLE_NAMES, offending: Offending | None = None) -> dict[str, DataFrame]:
    """Each table with whole-row repeats collapsed to one row.

    Equal rows are combined before the shuffle. With the ``offending`` values of the
    stored tables only rows that share their id, or have none, are compared and
    shuffled; the others stay where they are.
    """
    return {name: _collapsed(t.get(name), name, offending) for name in names}


def _collapsed(df: DataFrame, table: str, offending: Offending | None) -> DataFrame:
    key, rule = PRIMARY_KEYS[table], f"{table}/repeated"
    if offending is None or len(key) > 1 or offending.counts.get(rule, 0) > BROADCAST_ID_LIMIT:
        return df.distinct()
    shared = F.broadcast(offending.ids(rule, "_shared"))
    marked = df.join(shared, F.col(key[0]) == F.col("_shared"), "left")
    alone = F.col(key[0]).isNotNull() & F.col("_shared").isNull()
    return marked.filter(alone).select(*df.columns).unionAll(marked.filter(~alone).select(*df.columns).distinct())


def split_by_contract(frames: dict[str, DataFrame], table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their ``reasons``) of one collapsed table."""
    tagged = annotate(frames, table)
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.filter(F.size("reasons") > 0)
    return valid, rejected


def written_summary(written: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(table_name, reason, rejected_rows) from each table's stored valid and rejected rows.

    One row per reason that a row carries, and one row 'valid' with the valid rows.
    """
    parts = []
    for table, (valid, rejected) in written.items():
        reasons = rejected.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
            F.count(F.lit(1)).alias("rejected_rows"))
        parts += [part.select(F.lit(table).alias("table_name"), "reason", "rejected_rows") for part in (
            reasons, valid.agg(F.count(F.lit(1)).alias("rejected_rows")).withColumn("reason", F.lit("valid")))]
    return _union(parts)


def raise_on_rejected(summary: DataFrame) -> None:
    """Stop with every table and reason that has rejected rows; the rule list bounds their number."""
    bad = summary.filter(F.col("reason") != "valid").orderBy("table_name", "reason").collect()
    if bad:
        raise ContractViolation(", ".join(f"{r.table_name}/{r.reason}={r.rejected_rows}" for r in bad))


def schema_conformance(spark, path: str) -> DataFrame:
    """Declared against stored columns and types of each table, read from every file's footer."""
    rows = []
    for table in TABLE_NAMES:
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
        files = [{f.name: f.dataType.simpleString() for f in schema.fields}
                 for schema in stored_schemas(spark, table_files(spark, path, table))]
        for col in dict.fromkeys([*declared, *(c for have in files for c in have)]):
            exp = declared.get(col)
            # One file that departs from the declaration decides the column's status.
            got = next((have.get(col) for have in files if have.get(col) != exp), exp)
            status = ("ok" if exp == got else "missing" if got is None
                      else "extra" if exp is None else "mismatch")
            rows.append((table, col, exp, got, status))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("table_name", "column_name", "expected_type", "found_type", "status")])
    return spark.createDataFrame(rows, schema)
