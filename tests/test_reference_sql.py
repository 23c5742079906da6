"""Every job that has a plain-SQL statement returns exactly the rows DuckDB computes from it.

Runs on the ``odd`` tables (nulls, repeated rows, repeated keys) and on sf0.001.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import rollwright.plans as plans
import rollwright.streaming as streaming
from rollwright.plans import reference_sql, reference_sql_names
from tests.compare import diff, duck


def runner(name: str):
    for pkg in (plans, streaming):
        for mod in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{pkg.__name__}.{mod.name}")
            fn = getattr(module, f"run_{name}", None)
            if fn is not None:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = runner(name)(spark, root)
    missing, extra, n_got, n_want = diff(df, duck(root), reference_sql(name))
    assert not missing and not extra and n_got == n_want, (n_got, n_want, missing, extra)
