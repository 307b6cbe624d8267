"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["pings", "ping_lines", "zones", "zone_files", "leader_log"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_arrow(tbl, digits: int = 10) -> collections.Counter:
    cols = [c.to_pylist() for c in tbl.columns]
    return collections.Counter(tuple(_norm(v, digits) for v in row) for row in zip(*cols))


def spark_rows(df, digits: int = 10) -> collections.Counter:
    return rows_of_arrow(df.toArrow(), digits)


def duck_rows(root: str, sql: str, digits: int = 10) -> collections.Counter:
    return rows_of_arrow(duck_connect(root).sql(sql).to_arrow_table(), digits)


def assert_same_rows(df, root: str, sql: str, digits: int = 10) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(root, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )


def _nodes(plan):
    """Every node of an executed plan that did its own work; reused results are not entered."""
    name = plan.getClass().getSimpleName()
    yield name, plan
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
    elif name != "ReusedExchangeExec":
        children = plan.children()
        for i in range(children.size()):
            yield from _nodes(children.apply(i))


def scans_of(df, table: str) -> int:
    """How often running ``df`` reads the Parquet table ``table``."""
    df.collect()
    return sum(
        name == "FileSourceScanExec" and f"{table}.parquet" in node.toString()
        for name, node in _nodes(df._jdf.queryExecution().executedPlan())
    )


def nodes_of(df) -> list[str]:
    """Names of the plan nodes that running ``df`` takes."""
    df.collect()
    return [name for name, _ in _nodes(df._jdf.queryExecution().executedPlan())]
