"""Plan shape: native expressions only, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from lastro.plans import address, company, ingest, raw, reports, statements, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_queries():
    import inspect

    out = []
    for module in (address, company, ingest, raw, reports, statements, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and rest_default:
                out.append(fn)
    return out


QUERIES = _batch_queries()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf_or_cartesian_product(spark, sf001, query):
    df = query(spark, sf001)
    if not hasattr(df, "_jdf"):
        pytest.skip("not a DataFrame")
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_incremental_batch_filter_reaches_the_scan(spark, sf001):
    plan = _plan(warehouse.dim_address_incremental(spark, sf001))
    assert "PushedFilters: [IsNotNull(data), GreaterThanOrEqual(data," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(address.house_number_fill_rate(spark, sf001))
    assert "nome_instituicao" not in plan and "telefone" not in plan
