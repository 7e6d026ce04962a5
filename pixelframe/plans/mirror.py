"""Download and upload directory trees. Each job runs eagerly and returns the write results of ``write_objects``."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import paths
from pixelframe.operators.transfer import mark_conflicts, mark_stored, write_objects
from pixelframe.runtime import cores, materialize, spread
from pixelframe.sources.csv_files import write_csv_run
from pixelframe.sources.folders import Folder
from pixelframe.sources.listing import list_tree

log = logging.getLogger(__name__)

_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 1 << 30


def download_tree(
    spark: SparkSession,
    source: str,
    destination: str,
    prefix: str = "",
    resume: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Copy every file and folder under ``source`` whose key starts with ``prefix``.

    With ``resume``, files that already exist at the destination with the same size are skipped.
    """
    manifest = list_tree(spark, source, prefix)
    objects = repartition_manifest(
        manifest if Folder.at(source).is_mounted else mark_conflicts(manifest)
    )
    if resume:
        objects = mark_stored(objects, destination, source=source, by_content=False)
    return _copy(objects, destination, source, verify)


def download_objects(
    objects: DataFrame,
    destination: str,
    prefix: str = "",
    resume: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Like :func:`download_tree`, for a bucket represented as a DataFrame ``(object_key, content)``."""
    filtered_df = objects.select("object_key", "content").filter(
        F.col("object_key").startswith(prefix)
    )
    marked_df = mark_conflicts(spread(filtered_df, "object_key"), among=filtered_df)
    if resume:
        marked_df = mark_stored(marked_df, destination, by_content=False)
    return _copy(marked_df, destination, None, verify)


def upload_tree(
    spark: SparkSession,
    root: str,
    destination: str,
    name_contains: str = paths.JPG_EXTENSION,
    only_changed: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Copy the files under ``root`` that match the name filter, prefixing their keys with the basename of ``root``.

    With ``only_changed``, objects whose content already matches are skipped. Nothing is ever deleted.
    """
    parent, root_name = Folder.holding(root)
    if not parent.is_folder(root_name):
        raise FileNotFoundError(f"No folder at {root}")
    manifest = list_tree(spark, parent.uri(), f"{root_name}/")
    files = repartition_manifest(
        manifest.filter(
            ~F.col("is_folder") & paths.name_contains("object_key", name_contains)
        )
    )
    if only_changed:
        files = mark_stored(files, destination, source=parent.uri(), by_content=True)
    return _copy(files, destination, parent.uri(), verify)


def report_failures(write_results: DataFrame, report_path: str) -> DataFrame:
    """Write any failures to ``report_path`` as CSV and return the successful write results."""
    has_failed = F.col("outcome").isin("rejected", "conflict", "unreadable")
    failures = write_results.filter(has_failed).select("object_key", "outcome")
    if not failures.isEmpty():
        log.warning(
            "Some files were not stored; they are named in %s",
            write_csv_run(failures, report_path),
        )
    return write_results.filter(~has_failed)


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition files evenly to avoid skew, since a listing puts all files of a large folder in one partition."""
    n_files, n_bytes = manifest.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
    ).first()
    n_tasks = math.ceil(
        max(
            cores(manifest.sparkSession),
            n_files / _FILES_PER_TASK,
            n_bytes / _BYTES_PER_TASK,
        )
    )
    return manifest.repartition(n_tasks, "object_key")


def _copy(
    objects: DataFrame, destination: str, source: str | None, verify: bool
) -> DataFrame:
    Folder.at(destination).make_folder()
    return materialize(
        write_objects(objects, destination, source=source, verify=verify)
    )
