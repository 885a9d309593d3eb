"""Physical plans: the feature table is one pruned scan with the wallet filter
pushed into it, one shuffle and no Python."""

from __future__ import annotations

import contextlib
import io
import re

from ledgerscore.plans import feature_jobs as FJ


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_table_plan(spark, sf001):
    text = plan_text(FJ.features_of(spark, sf001))
    nodes = re.findall(r"^\(\d+\) (\w[\w ]*)", text, re.M)
    assert nodes.count("Exchange") == 1
    assert nodes.count("Scan parquet ") + nodes.count("Scan parquet") == 1
    assert "PushedFilters: [IsNotNull(userWallet)]" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("network", "protocol", "logId", "blockNumber", "createdAt", "updatedAt"):
        assert unused not in read
    for python in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python not in text
