"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from pixelframe.queries import (
    catalogue,
    digits,
    features,
    pixels,
    scores,
    storage,
    streams,
)
from tests.support.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    storage.bucket_download: storage.BUCKET_DOWNLOAD_SQL,
    storage.list_object_tree: storage.OBJECT_TREE_SQL,
    storage.mirror_folder_tree: storage.MIRRORED_TREE_SQL,
    storage.folder_usage: storage.FOLDER_USAGE_SQL,
    storage.upload_dry_run: storage.UPLOAD_DRY_RUN_SQL,
    storage.jpg_tree_upload: storage.JPG_UPLOAD_SQL,
    storage.upload_changed_files: storage.CHANGED_UPLOAD_SQL,
    catalogue.flatten_image_struct: catalogue.FLAT_IMAGES_SQL,
    catalogue.label_from_path: catalogue.PATH_LABELS_SQL,
    catalogue.dataset_shape: catalogue.DATASET_SHAPE_SQL,
    catalogue.validate_photos: catalogue.PHOTO_VERDICTS_SQL,
    catalogue.class_inventory: catalogue.CLASS_INVENTORY_SQL,
    catalogue.label_index: catalogue.LABEL_INDEX_SQL,
    pixels.rgb_pixel_arrays: pixels.RGB_ARRAYS_SQL,
    pixels.pixels_to_image: pixels.PACKED_DIGITS_SQL,
    pixels.drop_alpha: pixels.WITHOUT_ALPHA_SQL,
    pixels.greyscale_images: pixels.GREYSCALE_SQL,
    pixels.reshape_channels_first: pixels.CHANNELS_FIRST_SQL,
    pixels.map_image_function: pixels.FOREGROUND_BOXES_SQL,
    pixels.channel_statistics: pixels.CHANNEL_STATISTICS_SQL,
    features.attach_features: features.ATTACHED_FEATURES_SQL,
    features.feature_coverage: features.FEATURE_COVERAGE_SQL,
    features.features_to_csv: features.EXPORTED_FEATURES_SQL,
    features.class_centroids: features.CLASS_CENTROIDS_SQL,
    digits.labelled_digit_vectors: digits.DIGIT_VECTORS_SQL,
    digits.one_hot_labels: digits.ONE_HOT_SQL,
    digits.first_n_examples: digits.FIRST_EXAMPLES_SQL,
    digits.validation_holdout: digits.HOLDOUT_SQL,
    scores.preview_scores: scores.SCORE_PREVIEW_SQL,
    scores.precision_recall_by_class: scores.CLASS_METRICS_SQL,
    scores.run_ranking: scores.RUN_RANKING_SQL,
    scores.confusion_matrix: scores.CONFUSION_MATRIX_SQL,
    scores.accuracy_and_loss: scores.LEARNING_CURVES_SQL,
    streams.stream_latest_catalogue: streams.CATALOGUE_SQL,
    streams.stream_daily_label_counts: streams.DAILY_CHANGES_SQL,
    streams.stream_auto_upload: streams.UPLOAD_LOG_SQL,
    streams.stream_running_accuracy: streams.DAILY_ACCURACY_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    columns, expected = run_sql(SQL_BY_QUERY[query], data_dir)
    result = query(spark, data_dir)
    assert result.columns == columns
    assert expected
    assert_same_rows(result, expected)
