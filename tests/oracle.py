"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables.

Rows are compared as plain Python values (Spark ``collect``, DuckDB ``fetchall``) so NULL and
NaN stay distinct; doubles are compared to 6 decimal places, timestamps in UTC.
"""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["race_results", "event_schedule", "scenarios", "scenario_overrides",
          "score_requests", "feature_edits"]


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def run_sql(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: Result) -> None:
    """Same column names in order, same multiset of rows."""
    assert list(spark_df.columns) == list(expected.columns), (
        list(spark_df.columns), list(expected.columns))
    a = _sorted([tuple(r) for r in spark_df.collect()])
    b = _sorted(expected.rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
