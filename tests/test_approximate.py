"""Approximate jobs against exact brute-force answers, within their stated bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketspread.operators import deviation as dev
from marketspread.plans import queries as q
from tests.conftest import data_dir


def _rank_ok(values: list[float], got: float, quantile: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - quantile * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deviation_percentiles_rank_error(spark, folder):
    base = data_dir(folder)
    rows = q.all_deviation(spark, base).where(F.col("deviation").isNotNull()).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.base, r.quote, r.ref, r.exchange)].append(r.deviation)
    got = dev.deviation_percentiles(q.all_deviation(spark, base)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.base, r.quote, r.ref, r.exchange)]
        assert r.n == len(values)
        for quantile, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(values, value, quantile), (r, quantile)
