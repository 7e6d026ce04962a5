"""Expressions on '/'-separated paths, object keys and URIs. Inputs are not trimmed, case-folded or normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SEGMENT_BYTES = 255
JPG_EXTENSION = ".jpg"
TRAINING_FOLDER = "/Training/"


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def folder_label(path: Column | str) -> Column:
    """Return the parent folder name as the file's class label, or null if the path has no slash."""
    return F.when(
        F.contains(path, F.lit("/")),
        F.substring_index(F.substring_index(path, "/", -2), "/", 1),
    )


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including its last slash, or an empty string for the root."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def enclosing_folders(path: Column | str) -> Column:
    """Return the root and every path prefix that ends in a slash, outermost first."""
    depths = F.sequence(F.lit(0), F.regexp_count(path, F.lit("/")))
    path_col = F.col(path) if isinstance(path, str) else path

    def get_folder_at_depth(depth: Column) -> Column:
        prefix = F.call_function("substring_index", path_col, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    return F.transform(depths, get_folder_at_depth)


def is_folder_key(key: Column | str) -> Column:
    return F.endswith(key, F.lit("/"))


def is_safe_key(key: Column | str) -> Column:
    """Check whether a key is a valid, unambiguous path under a root directory on a typical file system."""
    segments = F.split(F.regexp_replace(key, r"/\z", ""), "/")

    def is_valid(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (F.octet_length(segment) <= MAX_SEGMENT_BYTES)
        )

    return F.forall(segments, is_valid)


def is_hidden(key: Column | str) -> Column:
    """Check whether any segment starts with '_' or '.', the prefixes used for metadata and temporary files."""
    return F.regexp_like(key, F.lit(r"(\A|/)[_.]"))


def name_contains(path: Column | str, text: str = JPG_EXTENSION) -> Column:
    """Check whether the file name contains ``text``. Case-sensitive: '.jpg' matches ``a.jpg.bak``, not ``a.JPG``."""
    return file_name(path).contains(text)


def is_training(origin: Column | str = "origin") -> Column:
    return F.contains(origin, F.lit(TRAINING_FOLDER))


def percent_decode(text: Column | str) -> Column:
    """Decode each %XX escape once, as UTF-8. Plus signs are preserved; a malformed escape returns null."""
    is_malformed = F.regexp_like(text, F.lit("%(?![0-9A-Fa-f]{2})"))
    return F.when(
        ~is_malformed, F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    )
