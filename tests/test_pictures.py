"""Tests for image dimension parsing and validation. All corrupt files are synthetic."""

import random
from pathlib import Path

import pytest

from hearthset.operators.validation import (
    LOOSE_LIMITS,
    STRICT_LIMITS,
    ValidationLimits,
    validate_downloads,
    measure,
)
from hearthset.plans.folder import decode_image_folder
from hearthset.sources.folders import write_picture_files
from hearthset.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    evaluate,
    frame,
    get_test_data_dir,
    jpeg,
    jpeg_segment,
    png,
    png_chunk,
    collect_rows,
)


def measure_dimensions(spark, contents):
    files_df = frame(spark, "content binary", [(content,) for content in contents])
    return collect_rows(measure(files_df).select("width", "height"))


def encode_image(spark, width, height, image_format):
    """Encode a valid image with Java ImageIO and return its bytes."""
    jvm = spark._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(
        jvm.java.awt.image.BufferedImage(width, height, 1), image_format, output
    )
    return bytes(output.toByteArray())


@pytest.mark.parametrize("kind", ["jpeg", "png"])
def test_measures_complete_image_and_rejects_every_truncation(spark, kind):
    image = encode_image(spark, 41, 30, kind)
    *truncated_dimensions, complete_dimensions = measure_dimensions(
        spark, [image[:length] for length in range(len(image) + 1)]
    )
    assert complete_dimensions == (41, 30)
    assert set(truncated_dimensions) == {(None, None)}


def test_ignores_embedded_thumbnail_dimensions_and_end_marker(spark):
    images = [
        jpeg(
            900,
            700,
            800,
            before_frame=jpeg_segment(0xE1, b"Exif\0\0" + jpeg(160, 120, 200)),
        ),
        png(900, 700, 800, before_data=png_chunk(b"prVw", png(160, 120, 200))),
    ]
    assert measure_dimensions(spark, images) == [(900, 700)] * 2
    assert set(
        measure_dimensions(
            spark, [image[:length] for image in images for length in range(800)]
        )
    ) == {(None, None)}


def test_measures_unusual_but_valid_images(spark):
    images = [
        jpeg(640, 480, frame_marker=0xC2),
        jpeg(640, 480) + b"camera trailer",
        jpeg(
            640,
            480,
            before_frame=b"\xff\xff\xff\x01\xff\xd0" + jpeg_segment(0xC4, bytes(20)),
        ),
        jpeg(640, 480, 30_000, before_frame=jpeg_segment(0xFE, b"") * 5000),
        png(640, 480) + b"trailer",
        png(640, 480, 70_000, before_data=png_chunk(b"tEXt", b"") * 5000),
    ]
    assert measure_dimensions(spark, images) == [(640, 480)] * len(images)


def test_invalid_dimensions_return_null(spark):
    assert set(
        measure_dimensions(
            spark, [jpeg(0, 480), jpeg(640, 0), png(0, 1), png(2**31, 1), None]
        )
    ) == {(None, None)}


def test_corrupt_headers_do_not_raise(spark):
    rng = random.Random(1)
    corrupt_images = []
    for original in [jpeg(640, 480, 90), png(640, 480, 90)] * 1500:
        content = bytearray(original)
        for _ in range(3):
            content[rng.randrange(3, 90)] = rng.choice(
                [0, 0x7F, 0xFF, rng.randrange(256)]
            )
        corrupt_images.append(bytes(content))
    assert all(
        width is None or min(width, height) > 0
        for width, height in measure_dimensions(spark, corrupt_images)
    )


def test_complete_images_decode_to_measured_dimensions(spark, out):
    fetches_df = read_table(
        spark, get_test_data_dir("sf0.001"), "image_fetches"
    ).dropDuplicates(["fetch_id"])
    complete_df = (
        measure(fetches_df)
        .filter("width IS NOT NULL")
        .selectExpr("*", "concat(fetch_id, ' +é%.jpg') AS filename")
    )
    assert write_picture_files(complete_df, out) > 100
    Path(out, "filler.png").write_bytes(png(640, 480))
    expected = collect_rows(
        complete_df.selectExpr("filename", "true", "width", "height")
    ) + [("filler.png", False, None, None)]
    assert_same_rows(decode_image_folder(spark, out), expected)


def test_validation_limits_at_boundary_values(spark):
    cases = [
        (None, jpeg(800, 600), "Download failed", False),
        (400, jpeg(800, 600), "Download failed", False),
        (399, jpeg(800, 600, 5000), "Valid image: 800x600", True),
        (200, jpeg(800, 600, 4999), "File too small", True),
        (200, jpeg(800, 600, 1024), "File too small", True),
        (200, jpeg(800, 600, 1023), "File too small", False),
        (200, None, "File too small", False),
        (200, b"RIFF1234WEBP" * 500, "Unsupported format: webp", False),
        (200, b"x" * 6000, "Invalid image format", False),
        (200, png(400, 300), "Valid image: 400x300", True),
        (200, png(399, 300), "Image too small: 399x300", True),
        (200, png(400, 299), "Image too small: 400x299", False),
        (200, png(299, 300), "Image too small: 299x300", False),
        (200, png(1200, 400), "Valid image: 1200x400", True),
        (200, png(1201, 400), "Invalid aspect ratio: 3.00", True),
        (200, png(1250, 400), "Invalid aspect ratio: 3.12", True),
        (200, png(450, 1500), "Valid image: 450x1500", True),
        (200, png(400, 1334), "Invalid aspect ratio: 0.30", True),
    ]
    fetches_df = frame(spark, "status int, content binary", cases)
    strict_results = collect_rows(
        validate_downloads(fetches_df, STRICT_LIMITS).select("message", "is_valid")
    )
    assert strict_results == [(case[2], case[2].startswith("Valid")) for case in cases]
    assert collect_rows(
        validate_downloads(fetches_df, LOOSE_LIMITS).select("is_valid")
    ) == [case[3:] for case in cases]


def test_custom_validation_limits(spark):
    fetches_df = frame(
        spark,
        "status int, content binary",
        [(200, png(20, 10, 100)), (200, png(21, 10, 100))],
    )
    assert collect_rows(
        validate_downloads(fetches_df, ValidationLimits(100, 10, 10, (1, 2))).select(
            "is_valid"
        )
    ) == [(True,), (False,)]


def test_aspect_ratio_rounding_matches_python_formatting(spark):
    wide = [
        (width, height)
        for height in (300, 400, 1000)
        for width in [*range(3001, 6000), 500_002]
    ]
    tall = [
        (width, height)
        for width in range(400, 460)
        for height in (2000, 8000, 16_000, 80_000, 90_000)
    ]
    rows = [(200, 6000, "png", *dimensions) for dimensions in wide + tall]
    schema = "status int, size_bytes bigint, format string, width int, height int"
    expected = [
        f"Invalid aspect ratio: {width / height:.2f}" for width, height in wide + tall
    ]
    assert evaluate(spark, STRICT_LIMITS.message, schema, rows) == expected
