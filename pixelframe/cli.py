"""Run the end-to-end jobs from the command line or through ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.paths import JPG_EXTENSION
from pixelframe.kernels.backbones import Backbone
from pixelframe.kernels.pixels import RESNET50_INPUT, InputSpec
from pixelframe.operators.classifiers import STANDARDISED_SCHEDULE
from pixelframe.operators.image_stats import describe_table
from pixelframe.plans import (
    digits,
    feature_store,
    grey,
    mirror,
    projection,
    transfer_learning,
)
from pixelframe.plans.audit import audit_store
from pixelframe.plans.tree_scan import ingest_tree
from pixelframe.runtime import spread
from pixelframe.session import start_session
from pixelframe.sources.images import ON_INVALID_MODES, read_images
from pixelframe.sources.listing import list_tree
from pixelframe.sources.model_files import read_backbone
from pixelframe.streaming.files import classify_new_files
from pixelframe.streaming.output import Output


def project(spark: SparkSession, args: Namespace) -> None:
    """Turn a tree of labelled image files into one CSV file of principal coordinates."""
    options = {"k": args.components, "base": args.base, "single_file": not args.parts}
    projection.project_tree(
        spark, args.root, _load_model(args), args.output, **options
    ).show(5, False)


def reduce_maps(spark: SparkSession, args: Namespace) -> None:
    """Store the principal coordinates of each image file's whole feature map as a table."""
    projection.reduce_tree_feature_maps(
        spark, args.root, _load_model(args), args.output, args.components, args.base
    ).printSchema()


def grey_resize(spark: SparkSession, args: Namespace) -> None:
    """Store the image files directly in some folders as 224x224 grey images."""
    images = grey.grey_then_resize(spark, args.folders, args.output, base=args.base)
    images.drop("source").write.parquet(f"{args.output}/images")


def grey_classify(spark: SparkSession, args: Namespace) -> None:
    """Store the class probabilities of the image files directly in some folders, seen without colour."""
    classified = grey.classify_in_grey(
        spark, args.folders, _load_model(args), args.output, base=args.base
    )
    classified.select("origin", "label", "probabilities").write.parquet(
        f"{args.output}/probabilities"
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode a tree of image files into a Parquet image table; a stopped run carries on."""
    options = {
        "base": args.base,
        "name_contains": args.name_contains,
        "on_invalid": args.on_invalid,
    }
    describe_table(ingest_tree(spark, args.root, args.table, **options)).show(
        truncate=False
    )


def embed(spark: SparkSession, args: Namespace) -> None:
    """Add the embeddings that a feature table lacks, from a Parquet image table."""
    feature_store.backfill(
        spark.read.parquet(args.photos), _load_model(args), args.table
    ).groupBy("run_no").count().show()


def classify(spark: SparkSession, args: Namespace) -> None:
    """Store the embedding and the most probable class of each valid row of a Parquet image table."""
    feature_store.embed_and_classify(
        _read_photos(spark, args), _load_model(args)
    ).write.parquet(args.table)


def learn_labels(spark: SparkSession, args: Namespace) -> None:
    """Learn the folder labels of an image table's training rows, and store predictions for the other rows."""
    options = {
        "n_axes": args.components,
        "schedule": replace(STANDARDISED_SCHEDULE, workers=args.workers),
        "training": F.concat(F.lit("/"), "origin").contains(
            f"/{args.training_folder}/"
        ),
    }
    predictions = transfer_learning.learn_labels(
        _read_photos(spark, args), _load_model(args), args.output, **options
    )
    predictions.write.parquet(f"{args.output}/predictions")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Classify each image file of a tree once, as it appears."""
    classify_new_files(
        spark,
        args.root,
        _load_model(args),
        Output(args.output, args.interval),
        args.base,
    ).finish()


def train_digits(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate a digit classifier on a Parquet table of examples; a stopped run carries on."""
    schedule = replace(
        digits.SCHEDULE,
        epochs=args.epochs,
        batch_size=args.batch_size,
        optimizer=replace(digits.OPTIMIZER, rate=args.rate),
        workers=args.workers,
        merge_steps=args.merge_steps,
        seed=args.seed,
    )
    evaluation = digits.train_and_evaluate(
        spark.read.parquet(args.examples), schedule, f"{args.output}/state.npz"
    )
    evaluation.save(args.output)
    for name, report in evaluation.reports().items():
        print(name)
        report.show(digits.PREVIEW_ROWS, truncate=False)


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Check access to a store: read an image file or folder, and print the schema and the first rows."""
    images = read_images(spark, args.path, on_invalid="keep")
    images.printSchema()
    images.drop("data").show(truncate=False)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Store, per folder of a tree, how many files become images, and name the others with their reasons."""
    audit_store(spark, args.root, args.output).write.parquet(f"{args.output}/folders")


def manifest(spark: SparkSession, args: Namespace) -> None:
    """Store a table of every file and folder of a tree."""
    list_tree(spark, args.root, args.prefix).write.parquet(args.table)


def download(spark: SparkSession, args: Namespace) -> None:
    """Copy a bucket or folder tree, empty folders included."""
    _report_outcomes(
        args,
        mirror.download_tree(
            spark, args.source, args.destination, args.prefix, args.resume, args.verify
        ),
    )


def upload(spark: SparkSession, args: Namespace) -> None:
    """Copy the files of a tree that pass a name filter, under keys that start with the tree's own name."""
    _report_outcomes(
        args,
        mirror.upload_tree(
            spark,
            args.root,
            args.destination,
            args.name_contains,
            args.only_changed,
            args.verify,
        ),
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pixelframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *paths: str, options: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=options
        )
        added.set_defaults(job=job)
        for path in paths:
            added.add_argument(path, nargs="+" if path == "folders" else None)
        return added

    base, prefix, copying, model = (ArgumentParser(add_help=False) for _ in range(4))
    base.add_argument(
        "--base", help="name files relative to this folder instead of by their URI"
    )
    prefix.add_argument("--prefix", default="", help="only keys that start with this")
    copying.add_argument(
        "--verify", action="store_true", help="read each stored file back and check it"
    )
    copying.add_argument(
        "--receipts", help="store what became of each object as a table here"
    )
    model.add_argument(
        "--model", required=True, help="an .onnx file or a Parquet layer table"
    )
    model.add_argument(
        "--input-size",
        type=int,
        nargs=2,
        default=(RESNET50_INPUT.height, RESNET50_INPUT.width),
    )
    model.add_argument(
        "--channel-order", choices=("bgr", "rgb"), default=RESNET50_INPUT.channel_order
    )
    model.add_argument("--means", type=float, nargs=3, default=RESNET50_INPUT.means)
    model.add_argument("--scales", type=float, nargs=3, default=RESNET50_INPUT.scales)
    model.add_argument("--channels-first", action="store_true")
    model.add_argument(
        "--output-name",
        nargs=2,
        action="append",
        metavar=("ROLE", "NAME"),
        help="e.g. embedding pool5",
    )

    projecting = command(project, "root", "output", options=[model, base])
    projecting.add_argument("--components", type=int, default=2)
    projecting.add_argument(
        "--parts",
        action="store_true",
        help="write many CSV files in parallel instead of one",
    )
    command(reduce_maps, "root", "output", options=[model, base]).add_argument(
        "--components", type=int, default=50
    )
    command(grey_resize, "folders", "output", options=[base])
    command(grey_classify, "folders", "output", options=[model, base])
    ingesting = command(ingest, "root", "table", options=[base])
    ingesting.add_argument("--name-contains")
    ingesting.add_argument("--on-invalid", choices=ON_INVALID_MODES, default="keep")
    command(embed, "photos", "table", options=[model])
    command(classify, "photos", "table", options=[model])
    learning = command(learn_labels, "photos", "output", options=[model])
    learning.add_argument(
        "--training-folder",
        default="Training",
        help="learn from the photos below this folder",
    )
    learning.add_argument(
        "--components",
        type=int,
        help="reduce the embeddings to so many principal coordinates",
    )
    learning.add_argument("--workers", type=int, default=STANDARDISED_SCHEDULE.workers)
    command(watch, "root", "output", options=[model, base]).add_argument(
        "--interval", help="e.g. '1 minute'"
    )
    training = command(train_digits, "examples", "output")
    for setting in ("epochs", "batch_size", "workers", "merge_steps", "seed"):
        training.add_argument(
            f"--{setting.replace('_', '-')}",
            type=int,
            default=getattr(digits.SCHEDULE, setting),
        )
    training.add_argument("--rate", type=float, default=digits.OPTIMIZER.rate)
    command(inspect, "path")
    command(audit, "root", "output")
    command(manifest, "root", "table", options=[prefix])
    command(download, "source", "destination", options=[prefix, copying]).add_argument(
        "--resume", action="store_true"
    )
    uploading = command(upload, "root", "destination", options=[copying])
    uploading.add_argument("--name-contains", default=JPG_EXTENSION)
    uploading.add_argument("--only-changed", action="store_true")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pixelframe").setLevel(logging.INFO)
    args.job(start_session(args.master), args)


def _read_photos(spark: SparkSession, args: Namespace) -> DataFrame:
    return spread(spark.read.parquet(args.photos), "origin")


def _load_model(args: Namespace) -> Backbone:
    spec = InputSpec(
        *args.input_size,
        args.channel_order,
        tuple(args.means),
        tuple(args.scales),
        args.channels_first,
    )
    return read_backbone(args.model, spec, dict(args.output_name or ()))


def _report_outcomes(args: Namespace, receipts: DataFrame) -> None:
    if args.receipts:
        receipts.write.parquet(args.receipts)
    receipts.groupBy("outcome").agg(
        F.count("*").alias("n_objects"), F.sum("n_bytes").alias("n_bytes")
    ).show()
