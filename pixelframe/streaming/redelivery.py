"""Deduplicate streams with at-least-once delivery."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixelframe.batches import Batches, map_batches


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    No watermark is used, because it would let late duplicates through or drop late originals, so the state retains
    every key. The stateful operator has no map-side deduplication; deduplicating each Arrow batch first prevents a
    heavily duplicated key from overloading a single task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return map_batches(stream, deduplicate_batches, stream.schema).dropDuplicates([key])
