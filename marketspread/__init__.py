"""Compare traded prices across cryptocurrency venues with Spark.

The package turns captured venue messages and topic records into one trade
table, computes volume-weighted average prices per time window, derives the
spread between every two venues that trade the same market, and reports how
far each venue deviates from a chosen reference venue.  Every operator is a
DataFrame -> DataFrame function, so the same code serves batch tables and
Structured Streaming micro-batches.
"""

from marketspread.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
