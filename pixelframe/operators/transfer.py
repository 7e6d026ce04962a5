"""Copy objects between stores on the executors.

Writes are atomic and idempotent, so task retries are safe. They run lazily, when the write results are evaluated: batch
jobs materialize the results, and streaming jobs pass them to a sink. Each task processes several objects concurrently.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import map_records, overlapped
from pixelframe.functions import paths
from pixelframe.operators.joins import join_with_prefilter
from pixelframe.runtime import broadcast_if_small, materialize
from pixelframe.sources.folders import Folder

WRITE_RESULT_SCHEMA = (
    "object_key string, outcome string, n_bytes bigint, content_md5 string"
)


def mark_conflicts(objects: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add ``is_conflict``: a bucket can hold both ``a`` and ``a/b``, but on a filesystem ``a`` must be a folder.

    Conflicts are detected from the keys alone, so content is shuffled only if there are too many conflicts to
    broadcast. ``among`` optionally provides a cheaper source of the same keys.
    """
    keys = (
        (objects if among is None else among)
        .select("object_key")
        .filter(paths.is_safe_key("object_key"))
    )
    # Position 0 is the key itself as a folder prefix; the remaining positions are its ancestor folders.
    prefixes = F.array_prepend(
        paths.enclosing_folders("object_key"), F.concat("object_key", F.lit("/"))
    )
    conflicts = (
        keys.select(F.posexplode(prefixes).alias("place", "name"))
        .groupBy("name")
        .agg(((F.min("place") == 0) & (F.max("place") > 0)).alias("is_conflict"))
        .filter("is_conflict")
        .select(F.left("name", F.length("name") - 1).alias("object_key"), "is_conflict")
    )
    return objects.join(broadcast_if_small(conflicts), "object_key", "left").fillna(
        {"is_conflict": False}
    )


def mark_stored(
    objects: DataFrame, destination: str, *, source: str | None = None, by_content: bool
) -> DataFrame:
    """Add ``is_stored``: null if the destination file is missing, otherwise whether its size or content matches.

    The comparison is materialized before any write. Otherwise, a retried task would see its own output and report it
    as pre-existing. Content is not materialized, and is joined back only for rows that need to be written.
    """
    target = Folder.at(destination)
    content_source = _ContentSource(source)

    def matches_target(key: str, size: int | None, md5: str | None) -> bool | None:
        stored_size = target.size(key)
        if stored_size is None:
            return None
        if stored_size != content_source.size(key, size):
            return False
        return not by_content or _compute_file_checksum(target, key)[1] == (
            md5 or _StreamingDigest(content_source.read(key, None) or ()).result()[1]
        )

    def compare_row(row: tuple) -> tuple:
        key, skip_reason, size, md5 = row
        return (
            key,
            skip_reason == "conflict",
            None if skip_reason else matches_target(key, size, md5),
            size is not None,
        )

    write_requests = _to_write_requests(objects)
    metadata = write_requests.select(
        "object_key",
        "refusal",
        F.length("content"),
        F.when(F.lit(by_content), F.md5("content")),
    )
    schema = (
        "object_key string, is_conflict boolean, is_stored boolean, has_content boolean"
    )
    statuses = materialize(
        map_records(metadata, partial(overlapped, compare_row), schema)
    )
    needs_content = (
        F.col("has_content")
        & F.col("object_key").isNotNull()
        & ~F.col("is_stored").eqNullSafe(True)
    )
    status_only, pending = (
        statuses.filter(condition).drop("has_content")
        for condition in (~needs_content, needs_content)
    )
    if "content" not in objects.columns:
        return status_only
    pending = join_with_prefilter(
        objects.select("object_key", "content"), pending, "object_key"
    )
    return pending.unionByName(status_only, allowMissingColumns=True)


def write_objects(
    objects: DataFrame,
    destination: str,
    *,
    source: str | None = None,
    verify: bool = True,
) -> DataFrame:
    """Write each row to its ``object_key`` under ``destination``, and return one write result per row.

    Data comes from the row's ``content`` or, if ``source`` is set, from the file with the same key in that folder.
    ``outcome`` is 'rejected' for a key that could escape the destination, 'conflict' for a file/folder name collision,
    'folder', 'unreadable', 'kept' or 'replaced' (after :func:`mark_stored`), or 'copied'. ``n_bytes`` and
    ``content_md5`` describe the data sent. With ``verify``, writes are read back and compared, and kept files are
    checksummed too.
    """
    target = Folder.at(destination)
    content_source = _ContentSource(source)

    def write_object(key: str, is_stored: bool | None, content: bytes | None) -> tuple:
        if key.endswith("/"):
            target.make_folder(key)
            return "folder", None, None
        if is_stored:
            return "kept", *(
                _compute_file_checksum(target, key) if verify else (None, None)
            )
        if (chunks := content_source.read(key, content)) is None:
            return "unreadable", None, None
        digest = _StreamingDigest(chunks)
        try:
            target.write(key, digest)
        except (FileExistsError, IsADirectoryError, NotADirectoryError):
            return "conflict", None, None
        if verify and _compute_file_checksum(target, key) != digest.result():
            raise OSError(f"The stored file {key!r} differs from what was sent")
        return "copied" if is_stored is None else "replaced", *digest.result()

    def write_row(row: tuple) -> tuple:
        key, skip_reason, is_stored, content = row
        return (
            (key, skip_reason, None, None)
            if skip_reason
            else (key, *write_object(key, is_stored, content))
        )

    return map_records(
        _to_write_requests(objects), partial(overlapped, write_row), WRITE_RESULT_SCHEMA
    )


def compute_file_checksums(manifest: DataFrame, root: str) -> DataFrame:
    """Read each file in the manifest from ``root`` and return ``(object_key, n_bytes, content_md5)``."""
    folder = Folder.at(root)

    def checksum_partition(keys: Iterable[tuple[str]]) -> Iterator[tuple]:
        return overlapped(
            lambda row: (*row, *_compute_file_checksum(folder, *row)), keys
        )

    return map_records(
        manifest.select("object_key"),
        checksum_partition,
        "object_key string, n_bytes bigint, content_md5 string",
    )


def _to_write_requests(objects: DataFrame) -> DataFrame:
    """Return ``(object_key, refusal, is_stored, content)``, filling missing optional columns with nulls."""

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in objects.columns else F.lit(None).cast(data_type)

    is_safe = F.coalesce(paths.is_safe_key("object_key"), F.lit(False))
    return objects.select(
        "object_key",
        F.when(~is_safe, "rejected")
        .when(column_or_null("is_conflict", "boolean"), "conflict")
        .alias("refusal"),
        column_or_null("is_stored", "boolean").alias("is_stored"),
        column_or_null("content", "binary").alias("content"),
    )


class _ContentSource:
    """Reads object content from the row or from a source folder. Methods return None if it is unavailable."""

    def __init__(self, location: str | None):
        self._folder = None if location is None else Folder.at(location)

    def size(self, key: str, inline_size: int | None) -> int | None:
        return inline_size if self._folder is None else self._folder.size(key)

    def read(self, key: str, content: bytes | None) -> Iterable[bytes] | None:
        if self._folder is None:
            return None if content is None else [content]
        chunks = self._folder.chunks(key)
        try:
            return chain([next(chunks, b"")], chunks)
        except (FileNotFoundError, PermissionError):
            return None


def _compute_file_checksum(folder: Folder, key: str) -> tuple[int, str]:
    return _StreamingDigest(folder.chunks(key)).result()


class _StreamingDigest:
    """Wraps a stream of chunks, computing its byte count and MD5 as it is consumed."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._n_bytes = 0
        self._md5 = hashlib.md5(usedforsecurity=False)

    def __iter__(self) -> Iterator[bytes]:
        for chunk in self._chunks:
            self._n_bytes += len(chunk)
            self._md5.update(chunk)
            yield chunk

    def result(self) -> tuple[int, str]:
        """Consume any remaining chunks and return the total byte count and MD5 hex digest."""
        deque(self, maxlen=0)
        return self._n_bytes, self._md5.hexdigest()
