"""Tests that each CLI command runs its job and writes the expected output."""

from pathlib import Path

import pytest

from pixelframe.cli import main
from tests.support.builders import (
    random_image,
    encode_png,
    read_files,
    make_tiny_backbone,
    write_files,
)
from tests.support.onnx_files import write_onnx


@pytest.fixture
def tree(spark, tmp_path):
    return write_files(
        tmp_path / "tree",
        {f"{'ab'[n % 2]}/{n}.jpg": encode_png(random_image(n)) for n in range(6)},
    )


@pytest.fixture
def model(spark, tmp_path):
    write_onnx(make_tiny_backbone(), f"{tmp_path}/model.onnx")
    return f"--model {tmp_path}/model.onnx --input-size 8 12 --channels-first"


@pytest.mark.parametrize(
    "command, table, n_rows",
    [
        ("reduce-maps {tree} {out} {model} --components 3", "coordinates", 6),
        ("grey-resize {tree}/a {tree}/b {out}", "images", 6),
        ("grey-classify {tree}/a {out} {model}", "probabilities", 3),
        ("ingest {tree} {out} --name-contains 1.", "", 1),
        ("watch {tree} {out} {model}", "table", 6),
        ("audit {tree} {out}", "folders", 2),
        ("manifest {tree} {out} --prefix a/", "", 4),
        ("embed {tables}/photos.parquet {out} {model}", "", 29),
        ("classify {tables}/photos.parquet {out} {model}", "", 29),
        ("learn-labels {tables}/photos.parquet {out} {model}", "predictions", 10),
    ],
)
def test_command_writes_expected_row_count(
    spark, tmp_path, tree, model, awkward_tables, command, table, n_rows
):
    main(
        command.format(
            tree=tree, out=tmp_path / "out", model=model, tables=awkward_tables
        ).split()
    )
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == n_rows


def test_upload_download_and_project(spark, tmp_path, tree, model):
    main(
        [
            "upload",
            tree,
            f"{tmp_path}/bucket",
            "--verify",
            "--receipts",
            f"{tmp_path}/receipts",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/receipts").filter("outcome = 'copied'").count()
        == 6
    )
    main(["download", f"{tmp_path}/bucket", f"{tmp_path}/copy", "--resume"])
    assert read_files(tmp_path / "copy/tree") == read_files(Path(tree))
    main(f"project {tmp_path}/copy {tmp_path}/out {model}".split())
    assert len((tmp_path / "out/result.csv").read_text().splitlines()) == 7


def test_inspect_prints_the_schema(tree, capsys):
    main(["inspect", f"{tree}/a/0.jpg"])
    assert "nchannels: integer" in capsys.readouterr().out


def test_learn_labels_uses_training_folder_as_origin_prefix(
    spark, tmp_path, tree, model
):
    main(f"ingest {tree} {tmp_path}/photos --base {tree}".split())
    with pytest.raises(ValueError, match="none to learn from"):
        main(f"learn-labels {tmp_path}/photos {tmp_path}/out {model}".split())
    main(
        f"learn-labels {tmp_path}/photos {tmp_path}/out {model} --training-folder a".split()
    )
    assert [
        row.predicted_label
        for row in spark.read.parquet(f"{tmp_path}/out/predictions").collect()
    ] == ["a"] * 3
