"""List a folder tree on the executors.

Spark's built-in file sources hold the whole listing in one process, and omit folders, empty files and names that
start with '_' or '.'; a mirror built on them would lose objects.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import map_records, create_local_dataframe
from pixelframe.functions.paths import is_folder_key
from pixelframe.runtime import cores, materialize
from pixelframe.sources.folders import Folder

ENTRIES_PER_TASK = 50_000


def list_tree(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return a manifest ``(object_key, is_folder, n_bytes)`` of the keys under ``root`` that start with ``prefix``."""
    folder = Folder.at(root)
    if not folder.is_folder():
        raise FileNotFoundError(f"No folder at {root}")
    start_key = prefix[: prefix.rfind("/") + 1]
    start_keys = [start_key] if folder.is_folder(start_key) else []
    return list_keys(
        spark, folder, start_keys, prefix, entries_per_task=entries_per_task
    ).drop("level")


def list_keys(
    spark: SparkSession,
    folder: Folder,
    start_keys: Sequence[str],
    prefix: str = "",
    max_level: float = math.inf,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return a manifest of ``start_keys`` (at ``level`` 0) and their descendants, down to ``max_level``.

    The traversal runs in rounds. Each task descends into subfolders until its entry budget is exhausted, then returns
    the pending folders to be repartitioned for the next round. Deep nesting therefore needs no extra rounds, and a
    large subtree is spread across all tasks. The first round has few tasks, so it gets a smaller budget.
    """
    frontier = create_local_dataframe(
        spark, [(key, 0) for key in start_keys], "object_key string, level int"
    )
    budget, listings = entries_per_task // 10, []
    while True:
        walk = partial(_walk, folder, prefix, max_level, budget)
        observation = Observation()
        listing = map_records(
            frontier,
            walk,
            "object_key string, level int, n_bytes bigint, pending boolean",
        )
        listing = materialize(
            listing.observe(observation, F.count_if("pending").alias("n_pending"))
        )
        listings.append(listing.filter(~F.col("pending")))
        if not (n_pending := start_keys and observation.get["n_pending"]):
            break
        n_tasks = max(
            min(n_pending, cores(spark)), math.ceil(n_pending / entries_per_task)
        )
        frontier = (
            listing.filter("pending")
            .select("object_key", "level")
            .repartition(n_tasks, "object_key")
        )
        budget = entries_per_task
    entries = reduce(DataFrame.union, listings)
    return entries.select(
        "object_key", is_folder_key("object_key").alias("is_folder"), "n_bytes", "level"
    )


def _walk(
    folder: Folder,
    prefix: str,
    max_level: float,
    budget: int,
    frontier: Iterable[tuple],
) -> Iterator[tuple]:
    for entry in frontier:
        queue = deque([entry])
        while queue:
            key, level = queue.popleft()
            if key and not key.endswith("/"):
                yield key, level, folder.size(key), False
                continue
            if key and key.startswith(prefix):
                yield key, level, None, False
            for child, size in folder.children(key) if level < max_level else ():
                if not child.startswith(prefix):
                    continue
                budget -= 1
                if size is None and budget >= 0:
                    queue.append((child, level + 1))
                else:
                    yield child, level + 1, size, size is None
