"""Every job that SQL can state, against its DuckDB formulation over the same tables."""

from __future__ import annotations

import pytest

from marketspread.operators import alerts, deviation, spreads, watermark
from marketspread.plans import jobs, streams
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def test_spreads_from_messages_match_sql_over_the_published_trades(spark, tmp_path):
    base_dir = data_dir("sf0.001")
    jobs.publish_trade_records(spark, base_dir, str(tmp_path))
    con = duck(base_dir)
    con.execute(f"CREATE OR REPLACE VIEW trade_records AS SELECT * FROM read_parquet('{tmp_path}/all/*/*.parquet')")
    actual = spark_rows(streams.messages_to_spreads(spark, base_dir))
    assert_same_rows(actual, duck_rows(con, watermark.TWO_STAGE_SPREADS_SQL), ["base", "quote", "start", "exchanges"])
