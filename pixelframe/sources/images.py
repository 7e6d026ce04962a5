"""Read image files into image tables: the executors list and validate them, and Spark's image source decodes them.

A file's format is detected from its content, not its name. Empty files and paths with a segment that starts with '_' or
'.' are skipped. ``origin`` is the file's unescaped URI, or its key relative to ``base`` if that is given.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import batch_udf, map_records, overlapped
from pixelframe.functions import paths
from pixelframe.functions.images import FIELDS
from pixelframe.runtime import (
    broadcast_if_small,
    cores,
    default_conf,
    materialize,
    scratch_folder,
    get_max_tasks,
)
from pixelframe.sources.flaws import CUT, UNSUPPORTED, detect_image_defect
from pixelframe.sources.folders import Folder
from pixelframe.sources.listing import list_keys
from pixelframe.sources.tables import (
    PLAIN_FILE_OPTIONS,
    file_stream_options,
    literal_reader,
)

ON_INVALID_MODES = ("error", "drop", "keep")
HIDDEN, EMPTY = "hidden", "empty"

TransformFn = Callable[[DataFrame], DataFrame]

_READ_OPTIONS = {"recursiveFileLookup": "true", **PLAIN_FILE_OPTIONS}

# Spark settings for jobs that execute an image scan themselves.
DECODING_CONF = {
    # The image source reruns row encoder codegen for each file, which costs more than decoding a small image.
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    # By default a split holds at most 32 files, however small they are, which is too little work for a task.
    "spark.sql.files.openCostInBytes": "128k",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Spark's file sources treat names with this suffix as in-progress uploads and never open them.
_COPY_IN_PROGRESS_PATTERN = r"\._COPYING_(/|\z)"


@dataclass(frozen=True)
class ImageTree:
    """A point-in-time listing of the files under one or more roots in the same store.

    ``manifest`` has ``(object_key, is_folder, n_bytes, is_selected, flaw, is_copied)``, with keys relative to the store
    root. ``flaw`` is the reason a selected file cannot be read as an image: 'hidden', 'empty', 'cut' (truncated) or
    'unsupported'. Files that Spark ignores by name are decoded from ``copies``. ``fingerprint`` changes when the name
    or size of any selected file changes.
    """

    store: Folder
    roots: Sequence[str]
    base: Folder | None
    depth: int | None
    name_contains: str
    manifest: DataFrame
    copies: Folder
    n_files: int
    fingerprint: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        roots: str | Sequence[str],
        base: str | None = None,
        depth: int | None = None,
        name_contains: str | None = None,
    ) -> ImageTree:
        """List and validate the files under ``roots``, which are literal paths to folders or single files.

        ``depth`` selects the files that many folders below a root, and nothing deeper is listed; 0 disables recursion.
        """
        folders = [
            Folder.at(root) for root in ([roots] if isinstance(roots, str) else roots)
        ]
        store = folders[0].top
        base_folder = _resolve_base(folders, base)
        copies = Folder.at(scratch_folder(spark, "copies"))
        root_keys = sorted(set(map(_get_root_key, folders)))
        max_level = math.inf if depth is None else depth + 1
        key, level = F.col("object_key"), F.col("level")
        is_selected = ~F.col("is_folder") & paths.name_contains(
            key, name_contains or ""
        )
        is_selected &= F.lit(True) if depth is None else level.isin(0, max_level)
        skip_reason = F.when(_is_hidden(key, root_keys), HIDDEN).when(
            F.zeroifnull("n_bytes") == 0, EMPTY
        )
        entries = list_keys(spark, store, root_keys, max_level=max_level)
        entries = entries.repartition(
            max(cores(spark), entries.rdd.getNumPartitions()), key
        )
        entries = entries.select(
            key,
            "is_folder",
            "n_bytes",
            is_selected,
            skip_reason,
            key.rlike(_COPY_IN_PROGRESS_PATTERN),
        )

        observation = Observation()
        fingerprint = F.bit_xor(
            F.when(F.col("is_selected"), F.xxhash64(key, "n_bytes"))
        )
        metrics = [
            F.count_if(~F.col("is_folder")).alias("n_files"),
            F.hex(fingerprint).alias("fingerprint"),
        ]
        manifest = materialize(
            _inspect_files(entries, store, copies).observe(observation, *metrics)
        )
        return cls(
            store,
            root_keys,
            base_folder,
            depth,
            name_contains or "",
            manifest,
            copies,
            **observation.get,
        )

    @property
    def files(self) -> DataFrame:
        """``(origin, n_bytes, flaw)`` for each selected file."""
        return self.manifest.filter("is_selected").select(
            _origin_column(self.store, self.base), "n_bytes", "flaw"
        )

    def slices(self, max_files: float = math.inf) -> Iterator[list[str]]:
        """Yield sorted lists of keys that together cover the selected files, each with at most ``max_files`` files.

        Spark lists input folders recursively, so a folder key is used only if the folder has no subfolders and fits in
        one slice; other files are listed individually. At least one slice is always yielded, though it may be empty.
        """
        if self.depth is None and self.n_files <= max_files:
            yield list(self.roots)
            return
        key = F.col("object_key")
        is_root = F.col("object_key").isin(list(self.roots))
        parent = F.when(is_root, key).otherwise(
            paths.parent_folder(F.regexp_replace(key, r"/\z", ""))
        )
        entries = self.manifest.filter(~(is_root & F.col("is_folder"))).withColumn(
            "folder", parent
        )
        is_small_leaf = (~F.bool_or("is_folder") & (F.count("*") <= max_files)).alias(
            "is_whole"
        )
        has_selected_files = F.bool_or("is_selected").alias("is_used")
        folders = entries.groupBy("folder").agg(
            F.count("*").alias("n"), is_small_leaf, has_selected_files
        )
        single_files = entries.filter("is_selected").join(
            folders.filter("NOT is_whole"), "folder", "left_semi"
        )
        inputs = (
            folders.filter("is_whole AND is_used")
            .select("folder", "n")
            .union(single_files.select(key, F.lit(1)))
        )
        inputs = inputs.repartitionByRange(
            max(math.ceil(self.n_files / max_files), 1), "folder"
        )
        keys, slice_size = [], 0
        for input_key, n_files in inputs.sortWithinPartitions(
            "folder"
        ).toLocalIterator():
            if slice_size + n_files > max_files:
                yield keys
                keys, slice_size = [], 0
            keys.append(input_key)
            slice_size += n_files
        yield keys

    def read(self, keys: Sequence[str], on_invalid: str = "error") -> DataFrame:
        """Read one of :meth:`slices` as an image table. Defects are joined by key, so no pixel data reaches Python."""
        if on_invalid not in ON_INVALID_MODES:
            raise ValueError(
                f"on_invalid must be one of {ON_INVALID_MODES}, not {on_invalid!r}"
            )
        spark = self.manifest.sparkSession
        key = F.col("object_key")
        files = _decode_images(spark, map(self.store.uri, keys))
        files = files.filter(
            ~_is_hidden(key, self.roots) & paths.name_contains(key, self.name_contains)
        )
        entries = self.manifest.filter(
            key.between(keys[0], keys[-1]) | key.startswith(keys[-1])
            if keys
            else F.lit(False)
        )
        if self.copies.is_folder():
            lookup = broadcast_if_small(
                entries.filter("is_copied").select(key, F.sha2(key, 256).alias("copy"))
            )
            copies = _decode_images(spark, [self.copies.uri()]).select(
                paths.file_name(key).alias("copy"), "image"
            )
            files = files.filter(~key.rlike(_COPY_IN_PROGRESS_PATTERN)).unionByName(
                copies.join(lookup, "copy").drop("copy")
            )
        defects = broadcast_if_small(
            entries.filter(F.col("flaw").isin(CUT, UNSUPPORTED)).select(key, "flaw")
        )
        files = files.join(defects, "object_key", "left")

        is_decoded = F.col("flaw").isNull() & (F.col("image.height") > 0)
        origin = _origin_column(self.store, self.base)
        if on_invalid == "drop":
            files = files.filter(is_decoded)
        elif on_invalid == "error":
            error_message = F.concat(F.lit("Cannot decode image file "), origin)
            files = files.filter(F.assert_true(is_decoded, error_message).isNull())
        fields = (
            F.when(is_decoded, F.col("image")[name])
            .otherwise(F.lit(b"" if name == "data" else -1))
            .alias(name)
            for name in FIELDS
        )
        return files.select(origin, *fields)


def read_images(
    spark: SparkSession,
    roots: str | Sequence[str],
    *,
    on_invalid: str = "error",
    **listing_options: object,
) -> DataFrame:
    """Decode the files selected by :meth:`ImageTree.at` in a single scan.

    ``on_invalid`` controls how an undecodable file is handled: fail the job with the file's name ('error'), skip the
    file ('drop'), or return a row with -1 in the four integer fields and empty data ('keep').
    """
    tree = ImageTree.at(spark, roots, **listing_options)
    (keys,) = tree.slices()
    return tree.read(keys, on_invalid)


def stream_images(
    spark: SparkSession,
    root: str,
    transform: TransformFn,
    *,
    base: str | None = None,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream one row per new file under ``root``: ``origin``, the columns added by ``transform``, and ``is_decoded``.

    Files are validated after ``transform`` has run, so its results are valid only where ``is_decoded`` is true.
    Spark launches one listing task per file in each batch, so this caps the session's listing parallelism at its core
    count, unless a limit is already configured.
    """
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        spark.conf.get(_LISTING_PARALLELISM_KEY, None) or cores(spark),
    )
    folder = Folder.at(root)
    store, key = folder.top, F.col("object_key")
    files = _read_image_stream(spark, folder, files_per_batch).filter(
        ~_is_hidden(key, [folder.path.lstrip("/")])
    )
    fields = (F.col("image")[name].alias(name) for name in FIELDS)
    images = files.coalesce(cores(spark)).select(
        key, _origin_column(store, _resolve_base([folder], base)), *fields
    )

    def is_valid_file(keys: pa.Array) -> pa.Array:
        return pa.array(
            overlapped(
                lambda name: bool(name) and not detect_image_defect(store, name),
                keys.to_pylist(),
            )
        )

    is_decoded = batch_udf(is_valid_file, "boolean", rows=1024).asNondeterministic()(
        F.when(F.col("height") > 0, key)
    )
    return (
        transform(images)
        .drop("data")
        .withColumn("is_decoded", is_decoded)
        .drop("object_key", *FIELDS)
    )


def _read_image_stream(
    spark: SparkSession, folder: Folder, files_per_batch: int
) -> DataFrame:
    """Return a stream of ``(object_key, image)`` for the files under a folder.

    A file stream keeps its index on the driver, and rebuilds it when it is defined, when it starts and for each batch.
    Mounted disks are listed on the driver, because tasks would return about half a kilobyte per file on every rebuild;
    remote stores have high latency and are listed by tasks. The source keeps reading the listing threshold while it
    runs, so it is defined in a separate session to avoid affecting the caller's other scans.
    """
    session = spark.newSession()
    view = f"watched_{uuid.uuid4().hex}"
    settings = (
        {_LISTING_THRESHOLD_KEY: 2**31 - 1} if folder.is_mounted else {}
    ) | spark.conf.getAll
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    reader = session.readStream.format("image").options(
        **_READ_OPTIONS, **file_stream_options(files_per_batch)
    )
    schema = "image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"
    _with_object_key(
        reader.schema(schema).load(_literal_glob_pattern(folder))
    ).createGlobalTempView(view)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _inspect_files(entries: DataFrame, store: Folder, copies: Folder) -> DataFrame:
    def inspect_entry(entry: tuple) -> tuple:
        key, is_folder, n_bytes, is_selected, skip_reason, needs_copy = entry
        if not is_selected or skip_reason:
            return key, is_folder, n_bytes, is_selected, skip_reason, False
        if needs_copy:
            copies.write(hashlib.sha256(key.encode()).hexdigest(), store.chunks(key))
        return (
            key,
            is_folder,
            n_bytes,
            is_selected,
            detect_image_defect(store, key),
            needs_copy,
        )

    schema = "object_key string, is_folder boolean, n_bytes bigint, is_selected boolean, flaw string, is_copied boolean"
    entries = entries.toDF(*(field.split()[0] for field in schema.split(",")))
    return map_records(entries, lambda rows: overlapped(inspect_entry, rows), schema)


def _decode_images(spark: SparkSession, uris: Iterable[str]) -> DataFrame:
    with default_conf(spark, {_LISTING_PARALLELISM_KEY: get_max_tasks(spark)}):
        return _with_object_key(
            literal_reader(spark)
            .format("image")
            .options(**_READ_OPTIONS)
            .load(list(uris))
        )


def _with_object_key(files: DataFrame) -> DataFrame:
    """Add each file's unescaped key within the store. Filters on this key prune files before they are opened."""
    key = paths.percent_decode(
        F.regexp_replace("_metadata.file_path", r"\A[^/]*:(//[^/]*)?/", "")
    )
    return files.select(key.alias("object_key"), "image")


def _get_root_key(root: Folder) -> str:
    key = root.path.lstrip("/")
    if root.is_folder():
        return key and f"{key}/"
    if root.size("") is None:
        raise FileNotFoundError(f"Nothing is at {root.top.uri(key)}")
    return key


def _resolve_base(roots: Sequence[Folder], base: str | None) -> Folder | None:
    ancestor = roots[0].top if base is None else Folder.at(base)
    if not all(root.uri().startswith(ancestor.uri()) for root in roots):
        raise ValueError(f"All roots must lie below {ancestor.uri()}")
    return None if base is None else ancestor


def _origin_column(store: Folder, base: Folder | None) -> Column:
    key = F.col("object_key")
    return (
        F.concat(F.lit(store.uri()), key)
        if base is None
        else _relative_key(key, base.path)
    ).alias("origin")


def _relative_key(key: Column, ancestor: str) -> Column:
    return F.substr(key, F.lit(len(ancestor.rstrip("/")) + 1))


def _is_hidden(key: Column, roots: Sequence[str]) -> Column:
    """Check whether a key has a hidden path segment, ignoring the common path of the roots."""
    return paths.is_hidden(
        _relative_key(key, posixpath.commonpath([f"/{root}" for root in roots]))
    )


def _literal_glob_pattern(folder: Folder) -> str:
    """Escape glob characters in the folder's URI so that it matches only that location."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.uri())
