"""Byte-level access to a folder on a mounted disk, HDFS or an object store, usable inside tasks.

Credentials are never passed in: each store's client reads them from the session config or from its environment.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import chain, islice

from pyarrow import fs
from pyspark.sql import SparkSession

from pixelframe.sources.store_settings import s3_options

CHUNK_BYTES = 8 << 20

# Maps Hadoop object store URI schemes to their Arrow equivalents.
_OBJECT_STORES = {"s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs"}
_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)


@cache
def _file_system(scheme: str, authority: str, options: tuple) -> fs.FileSystem:
    if scheme == "file":
        return fs.LocalFileSystem()
    if s3_kwargs := dict(options):
        if not s3_kwargs.keys() & {"region", "endpoint_override"}:
            s3_kwargs["region"] = fs.resolve_s3_region(authority)
        return fs.S3FileSystem(**s3_kwargs)
    return fs.FileSystem.from_uri(
        f"{_OBJECT_STORES.get(scheme, scheme)}://{authority}/"
    )[0]


@dataclass(frozen=True)
class Folder:
    """A root folder whose files are addressed by literal, '/'-separated keys. Folder keys end in '/'."""

    scheme: str
    authority: str
    path: str
    client_options: tuple = field(default=(), repr=False)

    @classmethod
    def at(cls, location: str | os.PathLike) -> Folder:
        """Resolve a path or an unescaped URI as Spark does, against the cluster's default file system."""
        match = _URI_PATTERN.fullmatch(str(location))
        if not match:
            spark = SparkSession.active()
            hadoop_fs = spark._jvm.org.apache.hadoop.fs
            default_fs = hadoop_fs.FileSystem.get(spark._jsc.hadoopConfiguration())
            match = _URI_PATTERN.fullmatch(
                default_fs.makeQualified(hadoop_fs.Path(str(location))).toString()
            )
        scheme, authority, path = match.groups("")
        options = s3_options(authority) if _OBJECT_STORES.get(scheme) == "s3" else {}
        return cls(
            scheme,
            authority,
            posixpath.normpath("/" + path.lstrip("/")).rstrip("/"),
            tuple(options.items()),
        )

    @classmethod
    def holding(cls, location: str | os.PathLike) -> tuple[Folder, str]:
        """Return a file's parent folder and its key relative to that folder."""
        file = cls.at(location)
        parent, _, name = file.path.rpartition("/")
        return replace(file, path=parent), name

    @property
    def top(self) -> Folder:
        """The root folder of the same file system or bucket."""
        return replace(self, path="")

    @property
    def file_system(self) -> fs.FileSystem:
        return _file_system(self.scheme, self.authority, self.client_options)

    @property
    def is_mounted(self) -> bool:
        return self.scheme == "file"

    def uri(self, key: str = "") -> str:
        """Return the URI of ``key`` in the format Spark uses."""
        return f"{self.scheme}://{self.authority}{self.path}/{key}"

    def locate(self, key: str = "") -> str:
        """Return the path of ``key`` in the format ``file_system`` uses."""
        bucket = self.authority if self.scheme in _OBJECT_STORES else ""
        return f"{bucket}{self.path}/{key}".rstrip("/") or "/"

    def is_folder(self, key: str = "") -> bool:
        return (
            self.file_system.get_file_info(self.locate(key)).type
            == fs.FileType.Directory
        )

    def size(self, key: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self.file_system.get_file_info(self.locate(key)).size

    def children(self, key: str = "") -> Iterator[tuple[str, int | None]]:
        """Yield ``(key, size)`` for each direct child of a folder. The size is None unless the listing includes it.

        Symlinks to folders are skipped because they can form cycles.
        """
        if self.is_mounted:
            with os.scandir(self.locate(key)) as entries:
                for entry in entries:
                    if entry.is_dir(follow_symlinks=False):
                        yield f"{key}{entry.name}/", None
                    elif entry.is_file():
                        yield key + entry.name, None
        else:
            for info in self.file_system.get_file_info(
                fs.FileSelector(self.locate(key))
            ):
                yield key + info.base_name + ("" if info.is_file else "/"), info.size

    def has_visible_entries(self) -> bool:
        """Return whether this folder exists and has any non-hidden entries. Hidden names start with '_' or '.'."""
        return self.is_folder() and any(
            not key.startswith(("_", ".")) for key, _ in self.children()
        )

    def move(self, key: str, new_key: str) -> None:
        self.file_system.move(self.locate(key), self.locate(new_key))

    def make_folder(self, key: str = "") -> None:
        self.file_system.create_dir(self.locate(key))

    def chunks(self, key: str) -> Iterator[bytes]:
        """Yield a file's bytes in chunks, keeping task memory bounded regardless of file size."""
        with self.file_system.open_input_file(self.locate(key)) as file:
            size = file.size()
            for offset in range(0, size, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, size - offset), offset)

    def read(self, key: str) -> bytes:
        return b"".join(self.chunks(key))

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Atomically create or overwrite a file, creating parent folders as needed.

        Closing an upload commits it, even after an error, so only content that is fully in memory is uploaded
        directly to its final key. All other writes go through a staging file.
        """
        chunks = iter(chunks)
        first_chunks = list(islice(chunks, 2))
        if self.scheme not in _OBJECT_STORES:
            if self.is_folder(key):
                raise IsADirectoryError(self.uri(key))
            self.file_system.create_dir(posixpath.dirname(self.locate(key)))
        elif len(first_chunks) < 2:
            self._send(self.locate(key), first_chunks)
            return
        self._send(self.draft(key), chain(first_chunks, chunks))
        self.publish(key)

    def draft(self, key: str) -> str:
        """Return the staging path that a file is written to before it is committed.

        The path depends only on the key, so a retry overwrites a killed task's staging file instead of orphaning it.
        """
        parent, name = posixpath.split(self.locate(key))
        return f"{parent}/.{hashlib.sha256(name.encode()).hexdigest()[:32]}.draft"

    def publish(self, key: str) -> None:
        """Move a completed staging file to its final path, unless a speculative task attempt has already done so."""
        try:
            self.file_system.move(self.draft(key), self.locate(key))
        except FileNotFoundError:
            if self.size(key) is None:
                raise

    def _send(self, path: str, chunks: Iterable[bytes]) -> None:
        if self.is_mounted:
            # Truncate after writing so the file stays intact when two task attempts write the same bytes concurrently.
            with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                file.writelines(chunks)
                file.truncate()
        else:
            with self.file_system.open_output_stream(path, compression=None) as stream:
                stream.writelines(chunks)
