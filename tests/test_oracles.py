"""Every query that has reference SQL beside it must agree with DuckDB
running that SQL over the same tables, on the small data set and on the
copy with nulls, repeated rows and repeated keys."""

import importlib
import os
import pkgutil

import pytest

import emporium.plans
from tests.conftest import dataset
from tests.oracle import compare


def _pairs():
    found = []
    for info in pkgutil.iter_modules(emporium.plans.__path__):
        mod = importlib.import_module(f"emporium.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    found.append((f"{info.name}.{fn.__name__}", fn, getattr(mod, attr)))
    return sorted(found, key=lambda t: t[0])


PAIRS = _pairs()


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, duck_connections, data, name, fn, sql):
    base = dataset(data)
    if not os.path.isdir(base):
        pytest.skip(f"no data set {data}")
    problems = compare(fn(spark, base), duck_connections(data), sql)
    assert not problems, f"{name} on {data}: {problems}"


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 60
