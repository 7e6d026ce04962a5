"""Tests for the image reader and the jobs that scan image directories. All corrupt files are synthetic."""

import csv

import numpy as np
import pytest

from pixelframe.functions.images import unpack_images
from pixelframe.operators import pca
from pixelframe.plans.audit import audit_store
from pixelframe.plans.projection import project_tree, reduce_tree_feature_maps
from pixelframe.plans.tree_scan import ingest_tree, scan_tree
from pixelframe.queries.sql_parts import DOWNLOAD_PLAN_SQL
from pixelframe.queries.trees import store_scan_audit
from pixelframe.sources.images import ImageTree, read_images
from tests.support.brute_force import decode_png, group_by_key
from tests.support.builders import (
    make_image_row,
    random_image,
    encode_png,
    encode_png_rows,
    read_files,
    make_tiny_backbone,
    write_files,
)
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
)


def encode_jpeg(spark, samples):
    """Encode an image as JPEG bytes using the JVM's ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java.io.ByteArrayInputStream(encode_png(samples))),
        "jpg",
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def collect_origins(images_df):
    return sorted(row.origin for row in images_df.select("origin").collect())


def read_csv_rows(path):
    with open(path, newline="") as file:
        return list(csv.reader(file))


def read_csv_part_rows(folder):
    return sorted(
        row
        for part_file in folder.glob("*.csv")
        for row in read_csv_rows(part_file)[1:]
    )


@pytest.fixture
def tree(tmp_path):
    files = {
        key: encode_png(random_image(n))
        for n, key in enumerate(["top.png", "a/1.jpg", "a/k=v/2.jpg", "b [1]/3:0.png"])
    }
    return write_files(tmp_path / "tree", {**files, "a/bad.jpg": b"not an image"})


def test_on_invalid_raises_drops_or_keeps_undecodable_files(spark, tree):
    with pytest.raises(Exception, match="Cannot decode image file a/bad.jpg"):
        read_images(spark, tree, base=tree).count()
    assert read_images(spark, tree, on_invalid="drop").count() == 4
    assert ("a/bad.jpg", -1, -1, -1, -1, b"") in collect_rows(
        read_images(spark, tree, base=tree, on_invalid="keep")
    )


def test_reads_single_file_with_uri_as_origin(spark, tree):
    path = f"{tree}/b [1]/3:0.png"
    assert collect_rows(read_images(spark, path)) == [
        make_image_row(f"file://{path}", random_image(3))
    ]


def test_depth_and_name_filter_select_files_before_decoding(spark, tree):
    folders = [f"{tree}/a", f"{tree}/b [1]"]
    assert collect_origins(
        read_images(spark, folders, base=tree, depth=0, on_invalid="drop")
    ) == ["a/1.jpg", "b [1]/3:0.png"]
    assert collect_origins(read_images(spark, tree, base=tree, depth=2)) == [
        "a/k=v/2.jpg"
    ]
    assert collect_origins(
        read_images(spark, tree, base=tree, name_contains=".png")
    ) == ["b [1]/3:0.png", "top.png"]


def test_root_outside_base_path_raises(spark, tree):
    with pytest.raises(ValueError, match="must lie below"):
        read_images(spark, tree, base=f"{tree}/a")


def test_rejects_truncated_jpeg_but_accepts_trailing_bytes(spark, tmp_path):
    jpeg_bytes = encode_jpeg(spark, random_image(1, 64, 64))
    thumbnail = b"\xff\xfe\x00\x06\xff\xda\xff\xd9"
    files = {
        "whole.jpg": jpeg_bytes,
        "trailer.jpg": jpeg_bytes + b"made-up camera notes",
        "cut.jpg": jpeg_bytes[:-200],
        "cut-with-thumbnail.jpg": jpeg_bytes[:20] + thumbnail + jpeg_bytes[20:-200],
    }
    root = write_files(tmp_path, files)
    assert collect_origins(read_images(spark, root, base=root, on_invalid="drop")) == [
        "trailer.jpg",
        "whole.jpg",
    ]


@pytest.mark.parametrize("colour", [(30, 120, 220), (77,)])
def test_jpeg_decodes_to_bgr_without_colour_correction(spark, tmp_path, colour):
    root = write_files(
        tmp_path,
        {"a.jpg": encode_jpeg(spark, np.full((16, 24, len(colour)), colour, np.uint8))},
    )
    (decoded,) = unpack_images(read_images(spark, root).toArrow().to_struct_array())
    np.testing.assert_allclose(decoded, np.full((16, 24, len(colour)), colour), atol=2)


@pytest.mark.parametrize("depth", [None, 1])
def test_sliced_scan_matches_single_read(spark, tmp_path, depth):
    keys = [f"hot/{n}.png" for n in range(9)] + [
        f"{name}/{n}.png" for name in ("a", "hot/b", "c/d") for n in range(2)
    ]
    files = {
        key: encode_png(random_image(n))
        for n, key in enumerate([*keys, "hot/_x/1.png", "[x].png", "hot/a:b.png"])
    }
    root = write_files(
        tmp_path, {**files, "hot/bad": b"text", "hot/empty": b"", "bare/": None}
    )
    slice_sizes = []
    options = dict(base=root, depth=depth, on_invalid="keep")

    def record_slice_size(images_df):
        slice_sizes.append(len(images_df.inputFiles()))
        return images_df

    sliced_df = scan_tree(spark, root, record_slice_size, max_files=6, **options)
    assert sorted(collect_rows(sliced_df)) == sorted(
        collect_rows(read_images(spark, root, **options))
    )
    assert len(slice_sizes) > 2 and max(slice_sizes) <= 6


def test_projection_writes_one_csv_row_per_image_and_overwrites_output(spark, tmp_path):
    files = {
        ' a,"b" /1.png': encode_png(random_image(1)),
        "c/2.png": encode_png(random_image(1)),
        "c/3.png": encode_png(random_image(2)),
        "c/bad": b"?",
    }
    root = write_files(tmp_path / "tree", files)
    output_dir = tmp_path / "out [2]"
    write_files(output_dir, {"result.csv": b"earlier output\n" * 99})

    result_rows = collect_rows(
        project_tree(spark, root, make_tiny_backbone(), str(output_dir), base=root)
    )

    header, *rows = read_csv_rows(output_dir / "result.csv")
    first, duplicate, other = sorted(rows)
    assert header == ["origin", "label", "pca_features"]
    assert (
        first[:2] == [' a,"b" /1.png', ' a,"b" ']
        and first[2] == duplicate[2] != other[2]
        and " " not in first[2]
    )
    assert result_rows == [
        (origin, label, [float(x) for x in text[1:-1].split(",")])
        for origin, label, text in rows
    ]
    assert read_csv_part_rows(output_dir / "undecodable/run=1") == [["c/bad"]]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "axes.npz",
        "result.csv",
        "undecodable",
    ]


def test_projection_of_single_image_is_empty(spark, tmp_path):
    root = write_files(tmp_path / "tree", {"a/1.png": encode_png(random_image(1))})
    assert (
        project_tree(spark, root, make_tiny_backbone(), f"{tmp_path}/out").count() == 0
    )
    assert read_csv_rows(tmp_path / "out/result.csv") == [
        ["origin", "label", "pca_features"]
    ]


def test_multi_file_output_is_partitioned_by_run(spark, tree, tmp_path):
    for run_no in (1, 2):
        assert (
            project_tree(
                spark, tree, make_tiny_backbone(), f"{tmp_path}/out", single_file=False
            ).count()
            == 4
        )
        assert len(read_csv_part_rows(tmp_path / f"out/result/run={run_no}")) == 4


def test_embedding_too_large_for_exact_pca_raises_before_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pca, "MAX_SIZE", 8)
    with pytest.raises(ValueError, match="too large"):
        project_tree(
            spark, f"{tmp_path}/never-listed", make_tiny_backbone(), f"{tmp_path}/out"
        )


def test_feature_map_reduction_does_not_overwrite_existing_output(
    spark, tree, tmp_path
):
    reduce_tree_feature_maps(spark, tree, make_tiny_backbone(), f"{tmp_path}/out", k=2)
    files_before = read_files(tmp_path / "out")
    with pytest.raises(FileExistsError):
        reduce_tree_feature_maps(
            spark, f"{tree}/a", make_tiny_backbone(), f"{tmp_path}/out", k=2
        )
    assert read_files(tmp_path / "out") == files_before


def test_scan_plan_has_no_python_operators(spark, tree):
    assert "Python" not in get_executed_plan(
        read_images(spark, tree)
    ) and "Arrow" not in get_executed_plan(read_images(spark, tree))


def test_non_recursive_scan_does_not_list_subfolders(spark, tree):
    image_tree = ImageTree.at(spark, f"{tree}/a", depth=0)
    assert not any(
        "2.jpg" in key
        for (key,) in collect_rows(image_tree.manifest.select("object_key"))
    )
    assert sorted(
        path[-5:] for path in read_images(spark, f"{tree}/a", depth=0).inputFiles()
    ) == ["1.jpg", "d.jpg"]
    assert read_images(spark, tree, depth=5).count() == 0


def test_audit_reports_reason_for_every_undecoded_file(spark, tmp_path):
    png_bytes = encode_png(random_image(1, 3, 5))
    files = {
        "a/x.png._COPYING_": png_bytes,
        "a/y._COPYING_/z.png": png_bytes,
        "a/plain.png": png_bytes,
        "a/grey16.png": encode_png_rows([b"\xff\x00\x01\xc8"], 2, 16, 0),
        "a/grey-alpha.png": encode_png_rows([b"\x10\x80\x20\xff"], 2, 8, 4),
        "a/cut.png": png_bytes[:-5],
        "_b/hidden.png": png_bytes,
        "empty": b"",
        "text": b"words",
    }
    root = write_files(tmp_path / "_store", files)

    folder_stats = sorted(
        collect_rows(audit_store(spark, root, f"{tmp_path}/out").drop("total_bytes"))
    )

    assert collect_origins(
        read_images(spark, root, base=root, on_invalid="drop")
    ) == sorted(list(files)[:3])
    assert folder_stats == [
        ("", 2, 0, 1, 1, 0, 0),
        ("_b/", 1, 1, 0, 0, 0, 0),
        ("a/", 5, 0, 0, 3, 2, 30),
        ("a/y._COPYING_/", 1, 0, 0, 0, 1, 15),
    ]
    reasons = [
        reason for _, reason in read_csv_part_rows(tmp_path / "out/not_decoded/run=1")
    ]
    assert reasons == [
        "hidden",
        "cut",
        "unsupported",
        "unsupported",
        "empty",
        "not_an_image",
    ]


def test_bucket_audit_counts_every_copied_object(spark, awkward_tables):
    _, files = run_sql(
        f"SELECT object_key, content FROM ({DOWNLOAD_PLAN_SQL}) WHERE status = 'copied'",
        awkward_tables,
    )
    counts = []
    for key, content in files:
        is_hidden = any(segment[0] in "_." for segment in key.split("/"))
        samples = decode_png(content) if content and not is_hidden else None
        status_index = [is_hidden, not content, samples is None, True].index(True)
        n_pixels = 0 if samples is None else samples[:, :, 0].size
        counts.append(
            (
                key[: key.rfind("/") + 1],
                [1, len(content), *np.eye(4, dtype=int)[status_index], n_pixels],
            )
        )
    expected = [
        (folder, *rows.sum(axis=0).astype(int))
        for folder, rows in group_by_key(counts).items()
    ]
    assert_same_rows(store_scan_audit(spark, awkward_tables), expected)


def test_interrupted_ingest_publishes_nothing_and_resumes_after_completed_slices(
    spark, tmp_path, monkeypatch
):
    keys = [f"{folder}/{n}.png" for folder in "abc" for n in range(4)]
    root = write_files(
        tmp_path / "tree", dict.fromkeys(keys, encode_png(random_image(1)))
    )
    table_path = tmp_path / "table"
    original_read = ImageTree.read
    attempted_slices = []

    def fail_on_second_slice(tree, folders, on_invalid):
        attempted_slices.append(folders[0][-2])
        if len(attempted_slices) == 2:
            raise ConnectionError
        return original_read(tree, folders, on_invalid)

    monkeypatch.setattr(ImageTree, "read", fail_on_second_slice)
    with pytest.raises(ConnectionError):
        ingest_tree(spark, root, str(table_path), max_files=5, base=root)
    assert [path.name for path in table_path.iterdir()] == ["_slices"]

    for _ in range(2):
        assert (
            collect_origins(
                ingest_tree(spark, root, str(table_path), max_files=5, base=root)
            )
            == keys
        )
    assert attempted_slices == list("abbc") and (table_path / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        ingest_tree(spark, f"{root}/a", str(table_path), base=root)
