"""Subscription profitability and data-quality analytics on Spark.

The library reads the eleven tables of a subscription writing platform
(accounts, plan catalog, subscription terms, payments, documents, AI
assistant calls and ad events) and computes monthly revenue, cost, profit
and margin per user and per plan with exact decimal arithmetic, validates
the tables against their schema contract and a suite of data-quality
checks, prepares billing data and reports on usage, churn, retention and
pricing options.  Every operator is a DataFrame-to-DataFrame function built
from Spark's own functions, so the same code runs on a laptop or a cluster.
"""

from submetrics.model import DEFAULT_AS_OF, CostModel
from submetrics.sources.tables import Tables, load_tables

__all__ = ["CostModel", "DEFAULT_AS_OF", "Tables", "load_tables"]
