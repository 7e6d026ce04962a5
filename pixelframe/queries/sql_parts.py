"""Pieces of DuckDB SQL that the statements beside the queries share."""

LABEL_EXPR = "CASE WHEN contains(origin, '/') THEN string_split(origin, '/')[-2] END"

IS_VALID_IMAGE = """coalesce(
    height > 0 AND width > 0 AND nchannels IN (1, 3, 4) AND octet_length(data) = height::HUGEINT * width * nchannels,
    false)"""

IS_VALID_VECTOR = "coalesce(len(features) = 2048 AND len(list_filter(features, lambda v: isfinite(v))) = 2048, false)"

IS_WELL_FORMED_DIGIT = """coalesce(
    len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) = 28)) = 28
    AND len(list_filter(flatten(pixels), lambda v: v BETWEEN 0 AND 255)) = 784,
    false)"""

IS_USABLE_DIGIT = f"({IS_WELL_FORMED_DIGIT} AND label BETWEEN 0 AND 9)"

VALID_VECTORS_SQL = f"""
SELECT origin, {LABEL_EXPR} AS label, any_value(features)::DOUBLE[] AS features
FROM stored_features WHERE {IS_VALID_VECTOR} GROUP BY origin"""

# One row for each sample of each valid photo.
SAMPLES_SQL = f"""
SELECT origin, label, height, width, nchannels,
       i // (width * nchannels) AS y, i // nchannels % width AS x, i % nchannels AS c, ('0x' || code)::INT AS v
FROM (SELECT origin, {LABEL_EXPR} AS label, height, width, nchannels,
             unnest(range(octet_length(data))) AS i, unnest(regexp_extract_all(hex(data), '..')) AS code
      FROM photos WHERE {IS_VALID_IMAGE})"""

# One row for each pixel of each valid photo, with grey repeated in all three colours.
PIXELS_SQL = f"""
SELECT origin, label, height, width, y, x,
       max(v) FILTER (c = 0) AS blue,
       max(v) FILTER (c = least(1, nchannels - 1)) AS green,
       max(v) FILTER (c = least(2, nchannels - 1)) AS red
FROM ({SAMPLES_SQL}) GROUP BY ALL"""

# Every object of the bucket, with what a download does to it.
DOWNLOAD_PLAN_SQL = """
WITH keyed AS (
    SELECT *, string_split(CASE WHEN ends_with(object_key, '/') THEN object_key[:-2] ELSE object_key END, '/') AS parts
    FROM bucket_objects),
checked AS (
    SELECT *, len(list_filter(parts, lambda s: s IN ('', '.', '..') OR contains(s, chr(0)) OR strlen(s) > 255)) > 0
              AS rejected
    FROM keyed),
parents AS (
    SELECT unnest(list_transform(range(1, len(string_split(object_key, '/'))),
                                 lambda n: array_to_string(parts[:n], '/'))) AS parent
    FROM checked WHERE NOT rejected)
SELECT object_key, last_modified, content,
       CASE WHEN rejected THEN 'rejected'
            WHEN ends_with(object_key, '/') THEN 'folder'
            WHEN object_key IN (SELECT parent FROM parents) THEN 'conflict'
            WHEN content IS NULL THEN 'unreadable'
            ELSE 'copied' END AS status
FROM checked"""

# The disk's files that the upload's name filter selects.
JPG_FILES_SQL = """
SELECT file_path AS object_key, content FROM local_files
WHERE starts_with(file_path, 'data_sample/') AND contains(string_split(file_path, '/')[-1], '.jpg')"""


def md5_of_samples(value: str, order: str) -> str:
    """An aggregate that hashes values as single bytes in the given order."""
    return f"md5(unhex(string_agg(printf('%02x', {value}), '' ORDER BY {order})))"
