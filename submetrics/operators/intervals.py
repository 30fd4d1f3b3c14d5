"""Range joins between timestamps and subscription terms, bucketed by calendar month.

Spark has no native range join: an equi-join on the user alone compares
every event of a user with every term of that user, which is quadratic for a
heavy user and puts all of a hot user's rows in one task.  Both joins here
add the calendar month to the join key: an event is matched only against the
terms live in its month (a term is exploded into the months it spans), and
the exact interval condition is applied as a residual filter.  A hot user is
then spread over as many keys as it has active months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from submetrics.functions import month_of, months_covered


def events_in_terms(events: DataFrame, user_col: str, time_col: str, terms: DataFrame,
                    term_cols: list[str]) -> DataFrame:
    """Pairs of an event and a term of the same user with start <= time <= end.

    ``terms`` needs ``user_account_id``, ``plan_start_date`` and
    ``plan_end_date``; its columns named in ``term_cols`` are carried over
    with a ``term_`` prefix.  Both ends are inclusive; an event inside two
    terms gives two rows and repeated events give repeated rows.

    A (user, month) that is still hot is split at run time by Adaptive Query
    Execution's skew-join handling, which sizes the pieces from the actual
    shuffle.
    """
    ev = events.withColumn("_bucket", month_of(time_col))
    tm = terms.select(
        F.col("user_account_id").alias("_term_user"),
        F.col("plan_start_date").alias("_term_start"),
        F.col("plan_end_date").alias("_term_end"),
        *[F.col(c).alias(f"term_{c}") for c in term_cols],
        F.explode(months_covered(F.col("plan_start_date"), F.col("plan_end_date"),
                                 inclusive_end=True)).alias("_term_bucket"),
    )
    inside = (F.col(time_col) >= F.col("_term_start")) & (F.col(time_col) <= F.col("_term_end"))
    cond = (F.col(user_col) == F.col("_term_user")) & (F.col("_bucket") == F.col("_term_bucket")) & inside
    joined = ev.join(tm, cond, "inner")
    return joined.drop("_bucket", "_term_bucket", "_term_user", "_term_start", "_term_end")


def overlapping_pairs(terms: DataFrame) -> DataFrame:
    """Unordered pairs of terms of one user where each starts strictly before the other ends.

    Each pair is found once: at the month where the later-starting term (in
    start, then id order) begins, against the earlier term exploded over the
    months it covers.  Terms that only touch do not overlap.  Output columns:
    user_account_id, first_subscription_id < second_subscription_id,
    overlap_start (later start) and overlap_end (earlier end).
    """
    base = terms.select("subscription_id", "user_account_id", "plan_start_date", "plan_end_date")
    starters = base.select(
        F.col("subscription_id").alias("s_id"), F.col("user_account_id").alias("s_user"),
        F.col("plan_start_date").alias("s_start"), F.col("plan_end_date").alias("s_end"),
        month_of("plan_start_date").alias("s_bucket"))
    coverers = base.select(
        F.col("subscription_id").alias("c_id"), F.col("user_account_id").alias("c_user"),
        F.col("plan_start_date").alias("c_start"), F.col("plan_end_date").alias("c_end"),
        F.explode(months_covered(F.col("plan_start_date"), F.col("plan_end_date"))).alias("c_bucket"))
    earlier = ((F.col("c_start") < F.col("s_start"))
               | ((F.col("c_start") == F.col("s_start")) & (F.col("c_id") < F.col("s_id"))))
    cond = ((F.col("s_user") == F.col("c_user")) & (F.col("s_bucket") == F.col("c_bucket"))
            & earlier & (F.col("c_start") < F.col("s_end")) & (F.col("s_start") < F.col("c_end")))
    pairs = starters.join(coverers, cond, "inner")
    return pairs.select(
        F.col("s_user").alias("user_account_id"),
        F.least("s_id", "c_id").alias("first_subscription_id"),
        F.greatest("s_id", "c_id").alias("second_subscription_id"),
        F.greatest("s_start", "c_start").alias("overlap_start"),
        F.least("s_end", "c_end").alias("overlap_end"))


def plan_held_per_month(keys: DataFrame, terms: DataFrame) -> DataFrame:
    """For each (user_account_id, month_ref) key, the term live that month with the latest start.

    A term overlaps month m when plan_start_date < first day after m and
    plan_end_date > m.  Ties on start go to the highest subscription id.
    ``terms`` carries subscription_id, user_account_id, the two dates and
    plan_name, billing_interval.  Keys without a term get 'none' and a NULL id.
    Other columns of ``keys`` are carried along at the end.
    """
    live = terms.select(
        "user_account_id",
        F.explode(months_covered(F.col("plan_start_date"), F.col("plan_end_date"))).alias("month_ref"),
        F.struct("plan_start_date", "subscription_id", "plan_name", "billing_interval").alias("t"))
    held = live.groupBy("user_account_id", "month_ref").agg(F.max("t").alias("t"))
    joined = keys.join(held, ["user_account_id", "month_ref"], "left")
    return joined.select(
        "user_account_id", "month_ref",
        F.col("t.subscription_id").alias("subscription_id"),
        F.coalesce(F.col("t.plan_name"), F.lit("none")).alias("plan_name"),
        F.coalesce(F.col("t.billing_interval"), F.lit("none")).alias("billing_interval"),
        *[c for c in keys.columns if c not in ("user_account_id", "month_ref")])


def held_stretches(terms: DataFrame, term_cols: list[str]) -> DataFrame:
    """The times at which each term is its user's current one, as stretches that never overlap.

    A term holds from its start until just before its end. Of several the latest start
    wins, then the highest subscription id. Stretches end with the calendar month:
    user_account_id, ``month``, ``from``, ``until`` (excluded; NULL is the month's end)
    and the columns ``term_cols``.
    """
    start, end, key = F.col("plan_start_date"), F.col("plan_end_date"), ["user_account_id", "month"]
    live = terms.filter(start < end).select(
        "user_account_id", F.explode(months_covered(start, end)).alias("month"), start.alias("start"), end.alias("end"),
        F.struct(start, F.col("subscription_id"), *[F.col(c).alias(f"held_{c}") for c in term_cols]).alias("term"))
    # The current term can only change where one starts or ends.
    opens = F.greatest("start", F.col("month").cast("timestamp_ntz"))
    turns = live.select(*key, F.explode(F.array(opens, F.when(month_of("end") == F.col("month"), F.col("end")))).alias("from"))
    until = F.lead("from").over(Window.partitionBy(*key).orderBy("from"))
    stretches = turns.filter("from IS NOT NULL").distinct().withColumn("until", until)
    return (stretches.join(live, key).filter((F.col("start") <= F.col("from")) & (F.col("from") < F.col("end")))
            .groupBy(*key, "from", "until").agg(F.max("term").alias("term"))
            .select(*key, "from", "until", *[F.col(f"term.held_{c}").alias(c) for c in term_cols]))


def current_term(events: DataFrame, time_col: str, stretches: DataFrame) -> DataFrame:
    """Each event with the columns of the stretch of its user that holds its time.

    An event meets one stretch at most and is shuffled once. Repeated events stay
    repeated; those outside every stretch drop.
    """
    time = F.col(time_col)
    carried = stretches.columns[4:]
    held = stretches.withColumnsRenamed({"month": "_month", "from": "_from", "until": "_until"})
    return (events.withColumn("_month", month_of(time_col)).join(held, ["user_account_id", "_month"])
            .filter((F.col("_from") <= time) & (F.col("_until").isNull() | (time < F.col("_until"))))
            .select(*events.columns, *carried))


def term_of_event(events: DataFrame, time_col: str, terms: DataFrame, term_cols: list[str]) -> DataFrame:
    """Each event with the columns ``term_cols`` of its user's current term at that time."""
    return current_term(events, time_col, held_stretches(terms, term_cols))
