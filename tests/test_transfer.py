"""Tests for listing and copying directory trees."""

import pickle
import threading
import time
import uuid

import pytest
from pyarrow import fs
from pyspark import TaskContext

from pixelframe.batches import overlapped, create_local_dataframe
from pixelframe.operators import transfer
from pixelframe.operators.transfer import mark_stored, write_objects
from pixelframe.plans.mirror import download_objects, download_tree, upload_tree
from pixelframe.queries.storage import upload_changed_files
from pixelframe.runtime import default_conf, materialize
from pixelframe.sources import folders
from pixelframe.sources.folders import Folder
from pixelframe.sources.listing import list_tree
from tests.support.builders import day, read_files, write_files, write_tables
from tests.support.compare import collect_rows

OBJECT_SCHEMA = "object_key string, content binary"
FILES = {
    "a/1.jpg": b"one",
    "a/_2.jpg": b"two",
    "a/empty.jpg": b"",
    "ab/.3.gz": b"three",
    "bare/": None,
    "é %20": b"4",
}


def collect_outcomes(results_df):
    return dict(
        collect_rows(
            results_df.select("object_key", "outcome").filter("outcome != 'folder'")
        )
    )


def snapshot_file_stats(root):
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in root.rglob("*")
        if path.is_file()
    }


def build_manifest(root, prefix=""):
    entries = read_files(root).items()
    return sorted(
        (k, v is None, None if v is None else len(v))
        for k, v in entries
        if k.startswith(prefix)
    )


@pytest.mark.parametrize("prefix", ["", "a", "a/", "a/_", "missing/x"])
def test_listing_returns_all_entries_matching_prefix(spark, tmp_path, prefix):
    root = write_files(tmp_path, FILES)
    assert sorted(collect_rows(list_tree(spark, root, prefix))) == build_manifest(
        tmp_path, prefix
    )


def test_listing_is_complete_with_small_per_task_limit(spark, tmp_path):
    files = {f"wide/{n}": b"x" * (n % 3) for n in range(1200)} | {
        "d/" * 60 + "deep": b"1"
    }
    root = write_files(tmp_path, files)
    assert sorted(
        collect_rows(list_tree(spark, root, entries_per_task=200))
    ) == build_manifest(tmp_path)


def test_empty_root_returns_no_rows_and_missing_root_raises(spark, tmp_path):
    assert (
        download_tree(
            spark, write_files(tmp_path / "source", {"": None}), f"{tmp_path}/copy"
        ).count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        list_tree(spark, f"{tmp_path}/missing")


def test_downloaded_tree_matches_source(spark, tmp_path):
    source = write_files(
        tmp_path / "source",
        {**FILES, "large": bytes(range(251)) * (folders.CHUNK_BYTES // 200)},
    )
    download_tree(spark, source, f"{tmp_path}/copy")
    assert read_files(tmp_path / "copy") == read_files(tmp_path / "source")


def test_resumed_download_skips_complete_files_and_leaves_no_temp_files(
    spark, tmp_path
):
    source = write_files(tmp_path / "source", FILES)
    dest = tmp_path / "copy"
    write_files(dest, {"a/1.jpg": b"one", "a/_2.jpg": b"t"})
    complete_file_stats = snapshot_file_stats(dest)[dest / "a/1.jpg"]
    with open(Folder.at(dest).draft("a/empty.jpg"), "wb") as temp_file:
        temp_file.write(b"left by a killed task")

    result = collect_outcomes(download_tree(spark, source, str(dest), resume=True))

    assert (result["a/1.jpg"], result["a/_2.jpg"], result["a/empty.jpg"]) == (
        "kept",
        "replaced",
        "copied",
    )
    assert read_files(dest) == read_files(tmp_path / "source")
    stats_after_resume = snapshot_file_stats(dest)
    assert stats_after_resume[dest / "a/1.jpg"] == complete_file_stats
    assert set(
        collect_outcomes(download_tree(spark, source, str(dest), resume=True)).values()
    ) == {"kept"}
    assert snapshot_file_stats(dest) == stats_after_resume


def test_nothing_is_written_outside_the_destination(spark, tmp_path):
    rows = [
        ("../escaped", b"x"),
        (f"{tmp_path}/absolute", b"x"),
        ("f", b"x"),
        ("f/g", b"y"),
        ("lost", None),
    ]
    result = collect_outcomes(
        download_objects(
            create_local_dataframe(spark, rows, OBJECT_SCHEMA), f"{tmp_path}/copy"
        )
    )
    assert [result[key] for key, _ in rows] == [
        "rejected",
        "rejected",
        "conflict",
        "copied",
        "unreadable",
    ]
    assert read_files(tmp_path) == {"copy/": None, "copy/f/": None, "copy/f/g": b"y"}


def test_download_reports_conflicts_with_existing_destination_paths(spark, tmp_path):
    existing = {"file": b"1", "folder/": None}
    objects_df = create_local_dataframe(
        spark, [("file/a", b"2"), ("file/b/c", b"2"), ("folder", b"2")], OBJECT_SCHEMA
    )
    assert set(
        collect_outcomes(
            download_objects(objects_df, write_files(tmp_path, existing))
        ).values()
    ) == {"conflict"}
    assert read_files(tmp_path) == existing


def test_upload_prefixes_keys_with_root_name_and_skips_unchanged_files(spark, tmp_path):
    root = write_files(tmp_path / "camera", FILES)
    bucket = tmp_path / "bucket"
    write_files(tmp_path / "camera-old", FILES)
    assert set(collect_outcomes(upload_tree(spark, root, str(bucket)))) == {
        f"camera/{key}" for key in FILES if ".jpg" in key
    }

    write_files(tmp_path / "camera", {"a/1.jpg": b"ONE", "new.jpg": b"new"})
    result = collect_outcomes(upload_tree(spark, root, str(bucket), only_changed=True))

    assert [result[f"camera/{key}"] for key in ("a/1.jpg", "a/_2.jpg", "new.jpg")] == [
        "replaced",
        "kept",
        "copied",
    ]
    assert read_files(bucket)["camera/a/1.jpg"] == b"ONE"
    stats_after_upload = snapshot_file_stats(bucket)
    upload_tree(spark, root, str(bucket), only_changed=True)
    assert snapshot_file_stats(bucket) == stats_after_upload


def test_file_deleted_after_listing_is_reported_unreadable(spark, tmp_path):
    manifest_df = create_local_dataframe(spark, [("gone",)], "object_key string")
    assert collect_outcomes(
        write_objects(manifest_df, f"{tmp_path}/copy", source=str(tmp_path))
    ) == {"gone": "unreadable"}


def test_transfer_outcomes_are_unchanged_by_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost after writing")

    dest = write_files(tmp_path, {"short": b"x"})
    objects_df = create_local_dataframe(
        spark, [("short", b"xy"), ("new", b"z")], OBJECT_SCHEMA
    ).coalesce(1)
    results_df = write_objects(mark_stored(objects_df, dest, by_content=False), dest)
    assert collect_outcomes(
        results_df.mapInArrow(fail_first_attempt, results_df.schema)
    ) == {"short": "replaced", "new": "copied"}
    assert read_files(tmp_path) == {"short": b"xy", "new": b"z"}


def test_mark_stored_does_not_materialize_binary_content(spark, tmp_path, monkeypatch):
    materialized_dtypes = []
    monkeypatch.setattr(
        transfer,
        "materialize",
        lambda df: materialized_dtypes.extend(df.dtypes) or materialize(df),
    )
    objects_df = create_local_dataframe(
        spark,
        [("whole", b"ab"), ("new", b"z"), ("lost", None), (None, b"x")],
        OBJECT_SCHEMA,
    )
    marked_df = mark_stored(
        objects_df, write_files(tmp_path, {"whole": b"ab"}), by_content=True
    )
    expected = {
        ("whole", True, None),
        ("new", None, b"z"),
        ("lost", None, None),
        (None, None, None),
    }
    assert (
        set(collect_rows(marked_df.select("object_key", "is_stored", "content")))
        == expected
    )
    assert materialized_dtypes and "binary" not in dict(materialized_dtypes).values()


def test_slow_requests_run_concurrently_with_ordered_results_and_bounded_prefetch():
    barrier = threading.Barrier(4, timeout=30)
    consumed = []

    def fake_request(index):
        if index == 0:
            time.sleep(0.2)
        else:
            barrier.wait()
        return index

    for index, result in enumerate(
        overlapped(
            fake_request, (consumed.append(n) or n for n in range(41)), n_threads=4
        )
    ):
        assert result == index and len(consumed) <= index + 8


def test_file_conflicting_with_bucket_folder_is_not_listed_as_object(spark, tmp_path):
    rows = {
        "bucket_objects": [("data_sample/a.jpg/b", 1, day(1), b"1")],
        "local_files": [
            ("data_sample/a.jpg", day(1), b"2"),
            ("data_sample/c.jpg", day(1), b"3"),
        ],
    }
    result = collect_outcomes(upload_changed_files(spark, write_tables(tmp_path, rows)))
    assert result == {
        "data_sample/a.jpg/b": "bucket_only",
        "data_sample/c.jpg": "inserted",
    }


@pytest.fixture
def stand_in_store(tmp_path, monkeypatch):
    """Mock an object store with a local directory whose top-level folders act as buckets."""
    monkeypatch.setattr(
        folders,
        "_file_system",
        lambda *_: fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
    )


@pytest.mark.parametrize("n_chunks", [1, 3])
@pytest.mark.parametrize("on_disk", [True, False])
def test_interrupted_write_preserves_existing_file(
    request, tmp_path, on_disk, n_chunks
):
    def failing_stream():
        yield from [b"half"] * n_chunks
        raise ConnectionError

    write_files(tmp_path, {"bucket.example/a": b"old"})
    if not on_disk:
        request.getfixturevalue("stand_in_store")
    folder = Folder.at(
        f"file://{tmp_path}/bucket.example" if on_disk else "s3a://bucket.example"
    )
    with pytest.raises(ConnectionError):
        folder.write("a", failing_stream())
    assert folder.read("a") == b"old"


def test_session_s3a_config_propagates_to_executor_client(spark):
    # The endpoint and credentials are fake. No request is sent.
    settings = {
        "fs.s3a.endpoint": "http://store.example:9000",
        "fs.s3a.endpoint.region": "region-1",
        "fs.s3a.bucket.photos.endpoint.region": "region-2",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": uuid.uuid4().hex,
        "fs.s3a.secret.key": uuid.uuid4().hex,
    }
    with default_conf(spark, settings):
        folder, _ = Folder.holding("s3a://photos/a/b.png")
    _, (options,) = pickle.loads(pickle.dumps(folder)).top.file_system.__reduce__()
    assert [options[name] for name in ("scheme", "endpoint_override")] == [
        "http",
        "store.example:9000",
    ]
    assert options["region"] == "region-2" and not options["force_virtual_addressing"]
    assert options["secret_key"] == settings["fs.s3a.secret.key"] and options[
        "secret_key"
    ] not in repr(folder)


def test_object_store_is_accessed_through_arrow_filesystem(stand_in_store, tmp_path):
    folder = Folder.at("s3a://bucket.example/a b/")
    folder.make_folder("c/")
    folder.write("c/d.gz", [b"not ", b"compressed"])

    assert folder.uri("c/d.gz") == "s3a://bucket.example/a b/c/d.gz"
    assert (
        (tmp_path / "bucket.example/a b/c/d.gz").read_bytes()
        == folder.read("c/d.gz")
        == b"not compressed"
    )
    assert [*folder.children(), *folder.children("c/")] == [
        ("c/", None),
        ("c/d.gz", 14),
    ]
