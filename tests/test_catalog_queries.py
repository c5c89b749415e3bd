"""Every catalog query that has reference SQL agrees with it on two folders of tables."""

from __future__ import annotations

import pytest

from tablewash.plans import catalog_updates, clean_catalog, deliveries, jobs, raw_catalog
from tests.conftest import assert_same_rows, data_dir, duck_for

MODULES = (catalog_updates, clean_catalog, raw_catalog, deliveries, jobs)


def _cases():
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, value, id=f"{module.__name__.rsplit('.', 1)[-1]}.{fn.__name__}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", list(_cases()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)
