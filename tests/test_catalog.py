"""A given plan catalog seeds an empty store once and satisfies the rebuild guards."""

import os

from submetrics.operators import prepare as pr
from submetrics.plans import commands as cmd
from submetrics.sources.store import TableStore
from tests.fixtures import CATALOG, golden


def test_catalog_seeds_once(spark, scratch):
    store, t = TableStore(spark, os.path.join(scratch, "store")), golden(spark)
    catalog = {name: t.get(name) for name in CATALOG}
    assert sorted(cmd.seed_catalog(store, catalog)) == sorted(CATALOG)
    assert cmd.seed_catalog(store, catalog) == []
    stored = t.replace(**{name: store.read(name) for name in CATALOG})
    assert all(r.passed for r in pr.require_inputs(stored).collect())
    assert all(store.read(name).count() == len(CATALOG[name]) for name in CATALOG)
