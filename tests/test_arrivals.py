"""How a capture arrives in a service's folder, on made-up messages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from marketspread.plans import streams
from marketspread.schemas import FEED_MESSAGES

NOON = datetime(2020, 1, 20, 12, tzinfo=timezone.utc)


def test_a_long_capture_arrives_in_few_parts_and_in_order(spark, tmp_path):
    capture = spark.createDataFrame([(n, NOON + timedelta(hours=n // 2), "x", "") for n in range(60)] + [(60, None, "x", "")], FEED_MESSAGES)
    folder, sizes = f"{tmp_path}/in", []

    def arrived():
        ids = sorted(r.msg_id for r in spark.read.parquet(folder).collect())
        assert 60 in ids and ids[:-1] == list(range(len(ids) - 1))
        sizes.append(len(ids))

    streams.replay(capture, "received_at", folder, arrived)
    assert len(sizes) == streams.PARTS and sizes[-1] == 61 and 25 <= sizes[0] <= 36
