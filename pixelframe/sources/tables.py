"""Read a photo collection's Parquet tables. Explicit schemas avoid a schema inference job, and streams require them."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

IMAGE_FIELDS = (
    "origin string, height int, width int, nchannels int, mode int, data binary"
)

# By default the Parquet writer buffers 100 rows before its first size check, which is too late for large images.
IMAGE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}

# Hadoop's default local file system keeps a checksum file next to each file, and fails on names containing a colon.
PLAIN_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

SCHEMAS = {
    "photos": f"{IMAGE_FIELDS}, modified_at timestamp_ntz",
    "photo_arrivals": (
        "arrival_id bigint, change_kind string, event_time timestamp_ntz, received_at timestamp_ntz, "
        f"image struct<{IMAGE_FIELDS}>"
    ),
    "bucket_objects": "object_key string, size_bytes bigint, last_modified timestamp_ntz, content binary",
    "local_files": "file_path string, modified_at timestamp_ntz, content binary",
    "stored_features": "origin string, computed_at timestamp_ntz, features array<float>",
    "model_files": "file_name string, content binary",
    "digits": "digit_id bigint, split string, pixels array<array<smallint>>, label int",
    "run_scores": (
        "score_id bigint, run_id bigint, phase string, epoch int, label int, prediction int, "
        "probability array<float>, scored_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def literal_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that treats paths literally, as writers do, instead of expanding them as glob patterns."""
    return spark.read.option("__globPaths__", "false")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's files as a stream, oldest first, including files added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # A plain path would have to be a folder; a glob pattern can also match a single-file table.
    return reader.parquet(table_path(folder, "{" + name + "}"))


def file_stream_options(files_per_batch: int) -> dict[str, object]:
    """Return file stream options that cap the batch size and lift Spark's default one-week limit on file age."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "365000d"}
