"""Dropping rows in the same pass that looks at their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, judge: Callable[[], Callable[[pa.Array], Sequence[bool]]], text_column: str = "text") -> DataFrame:
    """The rows whose texts are to stay, all columns as they were.

    `judge()` is called once in each task and returns the function that takes
    a batch of texts.  Every row is decided by its own text, so null and
    repeated ids make no difference, and nothing is shuffled.
    """
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stays = judge()
        for batch in batches:
            yield batch.filter(pa.array(stays(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
