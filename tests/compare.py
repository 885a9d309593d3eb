"""Row comparison between Spark results and the DuckDB statements of the same rules."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(v) for v in r) for r in df.select(cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def _same(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6g}"))
        if isinstance(v, int):
            return (1, v)
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))

    return tuple(k(v) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], key: tuple[int, ...] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        g = {tuple(r[i] for i in key): r for r in got}
        w = {tuple(r[i] for i in key): r for r in want}
        assert len(g) == len(got), "duplicate keys in result"
        assert g.keys() == w.keys(), f"keys differ: {sorted(set(g) ^ set(w), key=str)[:5]}"
        bad = [(k, g[k], w[k]) for k in g if not _same(g[k], w[k], rel, abs_)]
    else:
        gs, ws = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(gs, ws)) if not _same(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
