"""Each job against its reference SQL over the same sf0.01 tables."""

from __future__ import annotations

import pytest
from ledgerscore.plans import ledger_jobs as LJ
from ledgerscore.plans import reference_sql as SQL
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_scaled_usd_without_broadcast_matches_reference_sql(spark, sf001, duck_sf001, monkeypatch):
    from ledgerscore.operators import ledger as L

    monkeypatch.setattr(L, "BROADCAST_SEGMENTS_LIMIT", 0)
    got = LJ.usd_value_scaled(spark, sf001)
    assert_same_rows(spark_rows(got), duck_rows(duck_sf001, SQL.SCALED_USD_SQL))
