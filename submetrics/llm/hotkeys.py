"""Joins of many rows with one fact row per key, where a few keys may own most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many is frequent, so there are always fewer frequent keys than this.
FREQUENT = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, copies: str) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``facts`` has for each key.

    ``copies`` of ``facts`` counts the rows of a key. The facts of frequent keys are at
    most a thousand and are broadcast, so the rows of such a key stay spread over all
    tasks; the others meet in a shuffle. Both frames are read more than once and should
    be stored; ``facts`` must be narrow and no key may be null.
    """
    total = facts.agg(F.sum(copies)).first()[0] or 0
    frequent = F.col(copies) * FREQUENT > total
    few = F.broadcast(facts.where(frequent))
    rest = rows.join(few.select(key), key, "left_anti").join(facts.where(~frequent), key)
    return rows.join(few, key).unionByName(rest)
