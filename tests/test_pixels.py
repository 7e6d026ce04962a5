"""Tests for pixel kernels and the image functions and operators built on them."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.batches import create_local_dataframe
from pixelframe.functions import images
from pixelframe.functions.images import image_column
from pixelframe.kernels import pixels
from pixelframe.kernels.pixels import InputSpec
from pixelframe.operators.images import map_images, with_image, without_alpha
from pixelframe.plans.validation import validate_and_quarantine
from pixelframe.sources.tables import IMAGE_FIELDS
from tests.support import brute_force
from tests.support.builders import make_image_row, random_image
from tests.support.compare import collect_rows

SIDES = st.integers(1, 130)
CHANNELS = st.sampled_from([1, 3, 4])
BROKEN_IMAGE_ROW = ("dir/broken.png", 2, 2, 3, 16, b"short")


def table(spark, *rows):
    records = [
        row if isinstance(row, tuple) else make_image_row("dir/a", row) for row in rows
    ]
    return create_local_dataframe(spark, records, IMAGE_FIELDS)


def strip(*pixel_values):
    return np.array(pixel_values, np.uint8).reshape(1, len(pixel_values), -1)


@pytest.mark.parametrize(
    "given_row, wanted", [([0, 255], [0, 53, 202, 255]), ([0, 0, 255, 255], [21, 234])]
)
def test_resize_matches_known_values(given_row, wanted):
    assert pixels.resize(strip(*given_row), 1, len(wanted)).ravel().tolist() == wanted


@settings(deadline=None, database=None)
@given(SIDES, SIDES, CHANNELS, SIDES, SIDES)
def test_resize_matches_dense_integer_reference(
    height, width, channels, new_height, new_width
):
    samples = np.random.default_rng(height).choice(
        np.uint8([0, 255, 17, 128]), (height, width, channels)
    )
    expected = brute_force.resize(samples, new_height, new_width)
    np.testing.assert_array_equal(
        pixels.resize(samples, new_height, new_width), expected
    )


@settings(deadline=None, database=None, max_examples=30)
@given(SIDES, SIDES, st.integers(0, 255))
def test_resize_preserves_constant_image(height, width, intensity):
    assert (
        pixels.resize(np.full((height, width, 3), intensity, np.uint8), 224, 224)
        == intensity
    ).all()


def test_to_grey_rounds_down_without_overflow():
    assert pixels.to_grey(
        strip((255, 255, 255, 0), (1, 1, 0, 255))
    ).ravel().tolist() == [255, 0]


def test_to_rgb_samples_reverses_channel_order(spark):
    df = table(
        spark,
        strip((1, 2, 3), (4, 5, 6)),
        strip((3, 2, 1, 4)),
        strip(200),
        BROKEN_IMAGE_ROW,
    )
    assert collect_rows(df.select(images.to_rgb_samples(image_column()))) == [
        ([3, 2, 1, 6, 5, 4],),
        ([1, 2, 3],),
        ([200, 200, 200],),
        (None,),
    ]


def test_to_model_input_applies_input_spec(spark):
    df = table(spark, strip((10, 20, 30), (40, 50, 60)))
    spec = InputSpec(
        1, 2, "rgb", means=(1, 2, 3), scales=(1, 0.5, 2), channels_first=True
    )
    assert df.select(images.to_model_input(image_column(), spec)).first()[0] == [
        29,
        59,
        9,
        24,
        14,
        74,
    ]
    black_tensor = (
        table(spark, strip(0)).select(images.to_model_input(image_column())).first()[0]
    )
    assert black_tensor == pytest.approx([-103.939, -116.779, -123.68] * 224 * 224)


def test_with_image_keeps_dimensions_and_data_consistent(spark):
    samples = random_image(1, 5, 7, 4)
    result_df = with_image(
        table(spark, samples, BROKEN_IMAGE_ROW),
        images.resize(images.to_grey(image_column()), 3, 4),
    )
    expected = make_image_row(
        "dir/a", brute_force.resize(brute_force.to_grey(samples), 3, 4).astype(np.uint8)
    )
    assert collect_rows(result_df) == [
        expected,
        (BROKEN_IMAGE_ROW[0], None, None, None, None, None),
    ]


def test_planar_layout_round_trips(spark):
    df = table(spark, *(random_image(2, 3, 5, channels) for channels in (1, 3, 4)))
    assert collect_rows(
        with_image(df, images.from_planar(images.to_planar(image_column())))
    ) == collect_rows(df)


def test_without_alpha_preserves_byte_values_and_is_idempotent(spark):
    samples = (np.arange(257 * 4) % 257 % 256).astype(np.uint8).reshape(1, 257, 4)
    result_df = without_alpha(table(spark, samples))
    assert (
        collect_rows(result_df)
        == collect_rows(without_alpha(result_df))
        == [make_image_row("dir/a", samples[:, :, :3])]
    )


def test_image_functions_accept_from_pixel_grid_output(spark):
    grids_df = create_local_dataframe(
        spark, [([[0, 255]],), ([[0, 256]],)], "pixels array<array<int>>"
    )
    resized = images.resize(images.from_pixel_grid("pixels"), 1, 4)
    assert collect_rows(grids_df.select(resized["data"])) == [
        (bytes([0, 53, 202, 255]),),
        (None,),
    ]


def test_map_images_appends_column_of_declared_type(spark):
    df = table(spark, random_image(3, 2, 5), BROKEN_IMAGE_ROW)
    result_df = map_images(
        df, lambda samples: list(samples.shape), "shape", "array<int>"
    )
    assert collect_rows(result_df) == [
        (*row, shape) for row, shape in zip(collect_rows(df), ([2, 5, 3], None))
    ]


def test_validation_splits_rows_into_valid_and_quarantine_tables(spark, tmp_path):
    validate_and_quarantine(
        table(spark, random_image(4), BROKEN_IMAGE_ROW), f"{tmp_path}/out"
    )
    for name, expected in [
        ("valid", ("dir/a", "valid")),
        ("quarantine", (BROKEN_IMAGE_ROW[0], "bad_length")),
    ]:
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/out/table={name}").select(
                "origin", "verdict"
            )
        ) == [expected]


@pytest.mark.parametrize(
    "row", [BROKEN_IMAGE_ROW, ("dir/broken.png", None, 1, 1, 0, b"1")]
)
def test_strict_validation_raises_with_invalid_file_path(spark, tmp_path, row):
    with pytest.raises(Exception, match="Invalid image dir/broken.png"):
        validate_and_quarantine(
            table(spark, random_image(4), row), f"{tmp_path}/out", strict=True
        )
