"""Decode an image directory tree of any size in a single pass, apply a transform, and persist the results.

Trees are always read in slices, even when one slice is enough. Each completed slice is checkpointed and skipped on
restart, provided the file listing and job options are unchanged.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import overlapped
from pixelframe.functions.images import FIELDS
from pixelframe.runtime import default_conf, scratch_folder
from pixelframe.sources.csv_files import write_csv_run
from pixelframe.sources.folders import Folder
from pixelframe.sources.images import DECODING_CONF, ImageTree, TransformFn
from pixelframe.sources.tables import IMAGE_WRITE_OPTIONS, literal_reader

log = logging.getLogger(__name__)

# Spark's file index uses about 1 KB of memory per file, all in a single JVM.
MAX_FILES_PER_SCAN = 1_000_000


def scan_tree(
    spark: SparkSession,
    roots: str | Sequence[str] | ImageTree,
    transform: TransformFn,
    max_files: int = MAX_FILES_PER_SCAN,
    on_invalid: str = "error",
    checkpoint_dir: str | None = None,
    **listing_options: object,
) -> DataFrame:
    """Eagerly compute ``transform(read_images(spark, roots, ...))``. ``transform`` must process rows independently.

    Results are written to ``checkpoint_dir``, which defaults to a new scratch folder. To resume an interrupted scan,
    pass the same folder and the same ``transform``.
    """
    tree = (
        roots
        if isinstance(roots, ImageTree)
        else ImageTree.at(spark, roots, **listing_options)
    )
    folder = Folder.at(
        f"{checkpoint_dir or scratch_folder(spark, 'scan')}/{_job_fingerprint(tree, max_files, on_invalid)}"
    )
    return literal_reader(spark).parquet(
        *map(folder.uri, _write_slices(tree, transform, max_files, on_invalid, folder))
    )


def ingest_tree(
    spark: SparkSession,
    roots: str | Sequence[str],
    table_path: str,
    max_files: int = MAX_FILES_PER_SCAN,
    on_invalid: str = "error",
    **listing_options: object,
) -> DataFrame:
    """Ingest the decoded images into a new Parquet table, which is much faster to read than many small files.

    Slices are staged in a hidden subfolder. Once all are complete, their files are moved to the table root and
    ``_SUCCESS`` is written last. Repeat the call to resume. Raises ``FileExistsError`` if the table holds other data.
    """
    tree = ImageTree.at(spark, roots, **listing_options)
    target = Folder.at(table_path)
    staging_prefix = f"_slices/{_job_fingerprint(tree, max_files, on_invalid)}/"
    if (
        target.has_visible_entries()
        and target.size(f"{staging_prefix}complete") is None
    ):
        raise FileExistsError(f"{table_path} already holds another table")
    slice_dirs = _write_slices(
        tree,
        lambda df: df,
        max_files,
        on_invalid,
        Folder.at(target.uri(staging_prefix)),
    )
    target.write(f"{staging_prefix}complete", [])
    for slice_dir in slice_dirs:
        part_files = [
            key
            for key, _ in target.children(staging_prefix + slice_dir)
            if key.endswith(".parquet")
        ]
        deque(
            overlapped(
                lambda key: target.move(key, key.rpartition("/")[2]), part_files
            ),
            maxlen=0,
        )
    target.write("_SUCCESS", [])
    return literal_reader(spark).parquet(table_path)


def scan_decodable(
    spark: SparkSession,
    roots: str | Sequence[str],
    transform: TransformFn,
    output_dir: str,
    **options: object,
) -> DataFrame:
    """Run :func:`scan_tree`, dropping undecodable files and listing them in ``output_dir/undecodable/run=N/``.

    ``transform`` adds columns to the image table. The result contains ``origin`` and those columns, but no pixel data.
    """

    def transform_and_flag(images_df: DataFrame) -> DataFrame:
        return (
            transform(images_df)
            .withColumn("_decoded", F.col("height") > 0)
            .drop(*FIELDS)
        )

    results_df = scan_tree(
        spark, roots, transform_and_flag, on_invalid="keep", **options
    )
    observation = Observation()
    is_undecodable = ~F.col("_decoded")
    observed_df = results_df.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.count_if(is_undecodable).alias("n_undecodable"),
    )
    write_csv_run(
        observed_df.filter(is_undecodable).select("origin"), f"{output_dir}/undecodable"
    )
    counts = {**observation.get, "n_columns": 1 + len(FIELDS)}
    log.info(
        "Scanned %(n_rows)d rows of %(n_columns)d columns; %(n_undecodable)d files are undecodable",
        counts,
    )
    return results_df.filter("_decoded").drop("_decoded")


def _job_fingerprint(tree: ImageTree, max_files: int, on_invalid: str) -> str:
    job_spec = repr(
        (
            tree.roots,
            tree.base,
            tree.depth,
            tree.n_files,
            tree.fingerprint,
            max_files,
            on_invalid,
        )
    )
    return hashlib.sha256(job_spec.encode()).hexdigest()[:16]


def _write_slices(
    tree: ImageTree,
    transform: TransformFn,
    max_files: int,
    on_invalid: str,
    folder: Folder,
) -> list[str]:
    """Write pending slices and return the output folder key of every slice. Each attempt writes to a unique folder."""
    slice_dirs = []
    for keys in tree.slices(max_files):
        marker_key = f"{hashlib.sha256(repr(keys).encode()).hexdigest()[:16]}.done"
        if folder.size(marker_key) is None:
            attempt_dir = f"{uuid.uuid4().hex}/"
            results_df = transform(tree.read(keys, on_invalid))
            with default_conf(results_df.sparkSession, DECODING_CONF):
                results_df.write.options(**IMAGE_WRITE_OPTIONS).parquet(
                    folder.uri(attempt_dir)
                )
            folder.write(marker_key, [attempt_dir.encode()])
        slice_dirs.append(folder.read(marker_key).decode())
    return slice_dirs
