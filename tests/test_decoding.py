"""Tests for image decoding. All images here, including the corrupt ones, are synthetic."""

import random
import re
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from hearthset.functions.pictures import parse_exif_orientation, detect_image_format
from hearthset.functions.pixels import register_pixel_stats_udf
from hearthset.operators.decoding import DecodingLimits
from hearthset.plans.downloads import decode_downloaded_images, store_decoded_images
from hearthset.workspace import shared_folder
from tests.brute_force import BruteForce, md5
from tests.result_schemas import assert_schema
from tests.support import (
    assert_same_rows,
    at,
    evaluate,
    get_test_data_dir,
    jpeg_segment,
    append_table_file,
    png,
    png_chunk,
    collect_rows,
    webp,
)

NOISE = (
    np.random.default_rng(0).integers(0, 256, (300, 400, 4)) * [1, 0.5, 0.2, 0.9] // 1
)


def encode_png(samples, colour_type, bit_depth=8, extras=b"", n_rows=None):
    rows = samples.astype(">u2" if bit_depth == 16 else np.uint8).reshape(
        len(samples), -1
    )
    rows = np.packbits(rows, axis=1) if bit_depth == 1 else rows
    header = struct.pack(
        ">IIBBBBB", samples.shape[1], len(samples), bit_depth, colour_type, 0, 0, 0
    )
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in rows[:n_rows]), 0)
    chunks = (
        png_chunk(b"IHDR", header),
        extras,
        png_chunk(b"IDAT", data[:9]),
        png_chunk(b"IDAT", data[9:]),
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks) + png_chunk(b"IEND", b"")


def encode_jpeg(spark, samples, colour_type=2):
    io = spark._jvm.java.io
    imageio = spark._jvm.javax.imageio.ImageIO
    output = io.ByteArrayOutputStream()
    imageio.write(
        imageio.read(io.ByteArrayInputStream(encode_png(samples, colour_type))),
        "jpeg",
        output,
    )
    return bytes(output.toByteArray())


def encode_palette_png(indices, bit_depth, palette):
    """Encode a palette PNG using the Up filter, padding each row to a byte boundary with 1 bits."""
    bits = np.unpackbits(indices.astype(np.uint8)[..., None], axis=2)[
        ..., -bit_depth:
    ].reshape(len(indices), -1)
    rows = np.diff(~np.packbits(1 - bits, axis=1), axis=0, prepend=np.uint8(0))
    header = struct.pack(
        ">IIBBBBB", indices.shape[1], len(indices), bit_depth, 3, 0, 0, 0
    )
    data = zlib.compress(b"".join(b"\2" + row.tobytes() for row in rows))
    chunks = {
        b"IHDR": header,
        b"PLTE": palette.astype(np.uint8).tobytes(),
        b"IDAT": data,
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        png_chunk(*chunk) for chunk in chunks.items()
    )


def reencode_progressive(spark, content, image_format):
    """Re-encode an image as a progressive 'jpeg' or an interlaced 'png'."""
    io = spark._jvm.java.io
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(io.ByteArrayInputStream(content))
    output = io.ByteArrayOutputStream()
    writer = imageio.ImageIO.getImageWritersByFormatName(image_format).next()
    options = writer.getDefaultWriteParam()
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    options.setProgressiveMode(imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(output.toByteArray())


def tiff(orientation, byte_order=">"):
    """Build a TIFF header and image file directory (IFD) with width and orientation tags."""
    entries = struct.pack(
        f"{byte_order}HIHHHIIHHIHHI",
        42,
        8,
        2,
        0x0100,
        4,
        1,
        0x0112,
        0x0112,
        3,
        1,
        orientation,
        0,
        0,
    )
    return {">": b"MM", "<": b"II"}[byte_order] + entries


def insert_jpeg_segments(jpeg, *payloads, marker=0xE1):
    return (
        jpeg[:2]
        + b"".join(jpeg_segment(marker, payload) for payload in payloads)
        + jpeg[2:]
    )


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


@pytest.fixture
def decoded(spark, inbox, out):
    """Return a function that writes images to three table files and returns their decode results in order, without IDs."""

    def run(contents, **options):
        rows = [
            (n, "pexels", "u", 200, None, content, at(0), at(0))
            for n, content in enumerate(contents)
        ]
        for batch in (rows[::2], rows[1::2], rows[:3]):
            append_table_file(inbox, "image_fetches", batch)
        results_df = decode_downloaded_images(
            spark, inbox, output_dir=out, decoding=DecodingLimits(**options)
        )
        return [row[1:] for row in sorted(collect_rows(results_df))]

    return run


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def assert_images_stay_in_tables_and_jvm(plans):
    assert set(re.findall(r"FileScan (\w+)", "".join(plans))) == {"parquet"}
    assert not re.search("EvalPython|MapInArrow", "".join(plans))


def test_decoding_avoids_per_image_files_and_python_udfs(spark, decoded, written_plans):
    assert [
        row[0]
        for row in decoded([encode_png(NOISE, 6), encode_jpeg(spark, NOISE[..., :3])])
    ] == [True, True]
    assert_images_stay_in_tables_and_jvm(written_plans)


def test_channel_means_match_spark_image_source_for_mixed_images_in_one_task(
    spark, tmp_path
):
    palette = png_chunk(b"PLTE", NOISE[0, :256, :3].astype(np.uint8).tobytes())
    contents = []
    for crop in (NOISE[:9, :7], NOISE, NOISE[:1, :1], NOISE[50:83, 20:71]):
        contents += [
            encode_jpeg(spark, crop[..., :3]),
            encode_jpeg(spark, crop[..., 0], 0),
            encode_png(crop, 6),
        ]
        contents += [
            encode_png(crop[..., :3], 2),
            encode_png(crop[..., :3] * 250, 2, 16),
            encode_png(crop[..., :2], 4),
        ]
        contents += [
            encode_png(crop[..., 0] > 99, 0, 1),
            encode_png(crop[..., 0], 3, extras=palette),
        ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:02d}").write_bytes(content)
    images = (
        spark.read.load(str(tmp_path), "image")
        .select("image.*")
        .orderBy("origin")
        .collect()
    )
    expected = [
        np.frombuffer(image.data, np.uint8).reshape(-1, image.nChannels).mean(axis=0)
        for image in images
    ]
    files_df = (
        spark.read.load(str(tmp_path), "binaryFile")
        .coalesce(1)
        .sortWithinPartitions("path")
    )
    means = collect_rows(
        files_df.selectExpr(f"{register_pixel_stats_udf(spark)}(content).channel_means")
    )
    assert means == [(pytest.approx(list(bgr_means[2::-1])),) for bgr_means in expected]


def test_large_jpeg_decodes_without_allocating_full_pixel_buffer(spark):
    white = np.full((3000, 2003, 3), 255, np.uint8)
    query = f"SELECT {register_pixel_stats_udf(spark)}(content).channel_means FROM VALUES (?) AS photos(content)"
    thread_bean = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()

    def measure_allocated_bytes(samples):
        # Spark evaluates a query over literal rows in the thread that calls collect().
        means_df = spark.sql(query, [encode_jpeg(spark, samples)])
        before = thread_bean.getCurrentThreadAllocatedBytes()
        assert means_df.collect() == [([255, 255, 255],)]
        return thread_bean.getCurrentThreadAllocatedBytes() - before

    measure_allocated_bytes(white[:8])
    assert measure_allocated_bytes(white) < white.size / 4


def test_progressive_jpeg_stats_use_only_final_pass(spark, decoded):
    cases = [(NOISE[:, :397, :3], 2), (NOISE[:, :397, 0], 0)]
    progressive = [
        reencode_progressive(spark, encode_png(*case), "jpeg") for case in cases
    ]
    assert all(content.count(b"\xff\xda") > 1 for content in progressive)
    results = decoded([*progressive, *(encode_jpeg(spark, *case) for case in cases)])
    assert results[:2] == results[2:]
    assert all(row[0] for row in results)


def test_counts_packed_pixels_once_and_ignores_row_padding(spark, decoded):
    contents, expected = [], []
    for bit_depth in (1, 2, 4, 8):
        for width in (1, 7, 8, 13):
            indices = NOISE[:11, :width, 0].astype(int) % 2**bit_depth
            palette = NOISE[0, : 2**bit_depth, :3]
            content = encode_palette_png(indices, bit_depth, palette)
            contents += [content, reencode_progressive(spark, content, "png")]
            expected += [(True, width, 11, pytest.approx(palette[indices].mean()))] * 2
    assert [row[:4] for row in decoded(contents)] == expected


def test_brightness_is_mean_of_raw_colour_values(spark, decoded):
    rgb = NOISE[..., :3]
    grey = NOISE[..., 1]
    palette = NOISE[0, :256, :3]
    ignored_chunks = png_chunk(b"gAMA", (20_000).to_bytes(4)) + png_chunk(
        b"tRNS", bytes(2)
    )
    awt_color = spark._jvm.java.awt.color
    icc_profile = bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    exact = [
        (encode_png(rgb, 2), rgb),
        (encode_png(NOISE, 6), rgb),
        (encode_png(NOISE * 257, 6, 16), rgb),
        (encode_png(grey, 0, extras=ignored_chunks), grey),
        (encode_png(NOISE[..., 1:3], 4), grey),
        (encode_png(grey > 99, 0, 1, ignored_chunks), 255 * (grey > 99)),
        (encode_png(grey * 256, 0, 16, ignored_chunks), grey),
        (encode_png(NOISE[..., 1:3] * 256, 4, 16), grey),
        (
            encode_png(
                grey, 3, extras=png_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            palette[grey.astype(int)],
        ),
        (encode_jpeg(spark, np.full((40, 40, 3), 128)), np.array(128)),
    ]
    lossy = [(encode_jpeg(spark, rgb), rgb), (encode_jpeg(spark, grey, 0), grey)]
    lossy.append(
        (
            insert_jpeg_segments(
                lossy[0][0], b"ICC_PROFILE\0\1\1" + icc_profile, marker=0xE2
            ),
            rgb,
        )
    )
    brightness = [
        row[3]
        for row in decoded(
            [content for content, _ in exact + lossy], pictures_per_round=5
        )
    ]
    assert brightness[: len(exact)] == pytest.approx(
        [samples.mean() for _, samples in exact]
    )
    assert brightness[len(exact) :] == pytest.approx(
        [samples.mean() for _, samples in lossy], abs=3
    )
    assert brightness[-1] == brightness[-3]
    assert not [
        file
        for file in Path(shared_folder(spark).removeprefix("file:")).glob("*/*")
        if len(file.name) == 64
    ]


def test_rejects_internally_corrupt_images(spark, decoded, out):
    valid_png = encode_png(NOISE[..., :3], 2)
    valid_jpeg = encode_jpeg(spark, NOISE[..., :3])
    corrupt = [
        flip_byte(valid_png, 5000),
        flip_byte(valid_png, len(valid_png) - 13),
        encode_png(NOISE[..., :3], 2, n_rows=299),
        png(400, 300),
        png(60_000, 60_000),
        valid_jpeg.replace(b"\xff\xdb", b"\xff\xfe"),
        valid_jpeg[: len(valid_jpeg) // 2] + valid_jpeg[-2:],
        valid_jpeg[:-2],
    ]
    bad_comment = encode_png(
        NOISE[..., :3], 2, extras=flip_byte(png_chunk(b"tEXt", b"a\0b"), 10)
    )
    results = decoded(
        [
            *corrupt,
            webp(b"VP8L", 400, 300),
            None,
            valid_png,
            valid_jpeg + b"\xff\xd9 trailer",
            bad_comment,
        ]
    )
    assert set(results[: len(corrupt)]) == {
        (False, None, None, None, False, "Invalid image format")
    }
    messages = [
        "Unsupported format: webp",
        "File too small",
        *["Valid image: 400x300"] * 3,
    ]
    assert [row[-1] for row in results[len(corrupt) :]] == messages
    rejected_df = spark.read.parquet(f"{out}/decoded_verdicts/outcome=rejected").select(
        "message"
    )
    assert_same_rows(rejected_df, [row[-1:] for row in results[:-3]])


def test_applies_exif_orientation_before_validating_dimensions(spark, decoded):
    jpeg = encode_jpeg(spark, NOISE[..., :3])
    oriented = [
        insert_jpeg_segments(jpeg, b"other\0", b"Exif\0\0" + tiff(k, "<>"[k % 2]))
        for k in range(10)
    ]
    oriented.append(encode_png(NOISE, 6, extras=png_chunk(b"eXIf", tiff(6))))
    landscape = "Valid image: 400x300"
    portrait = "Image too small: 300x400"
    assert [row[-1] for row in decoded(oriented)] == [landscape] * 5 + [
        portrait
    ] * 4 + [landscape, portrait]


def test_decoder_and_exif_parser_do_not_raise_on_corrupt_input(spark, decoded):
    rng, crop = random.Random(0), NOISE[:20, :30, :3]
    jpeg = insert_jpeg_segments(encode_jpeg(spark, crop), b"Exif\0\0" + tiff(6, "<"))
    valid = [jpeg, encode_png(crop, 2, extras=png_chunk(b"eXIf", tiff(6)))]
    corrupt = [
        flip_byte(content, rng.randrange(len(content)))
        for content in valid
        for _ in range(150)
    ]
    assert all(
        row[0] == (row[3] is not None) for row in decoded(corrupt, max_pixels=10**6)
    )
    truncated = [jpeg[:length] for length in range(60)]
    mutated = [
        jpeg[:n] + byte + jpeg[n + 1 :]
        for n in range(60)
        for byte in (b"\0", b"\x7f", b"\xff")
    ]
    orientation_expr = parse_exif_orientation("content", detect_image_format("content"))
    assert {6, None} <= set(
        evaluate(spark, orientation_expr, "content binary", zip(truncated + mutated))
    )


def test_sample_images_decode_to_expected_dimensions(spark):
    reference = BruteForce(get_test_data_dir("sf0.001"))
    expected = [
        (f.fetch_id, f.width is not None, f.width, f.height, f.strict, f.message)
        for f in reference.fetches
    ]
    assert_same_rows(
        decode_downloaded_images(spark, reference.data_dir).drop("brightness"), expected
    )


def test_store_keeps_first_decodable_attempt(spark, inbox, out):
    valid = encode_png(NOISE, 6)
    rotated = encode_png(NOISE, 6, extras=png_chunk(b"eXIf", tiff(6)))
    attempts = [
        ("retried", flip_byte(valid, 5000)),
        ("retried", valid),
        ("retried", valid),
        ("turned", rotated),
    ]
    attempts += [("hollow", png(400, 300)), ("silent", None)]
    rows = [
        (n, "pexels", url, 200, None, content, at(n), at(n))
        for n, (url, content) in enumerate(attempts)
    ]
    for batch in (rows[::-1], rows[:2]):
        append_table_file(inbox, "image_fetches", batch)
    stored_df = assert_schema(
        "store_decoded_images", store_decoded_images(spark, inbox, output_dir=out)
    )
    assert collect_rows(stored_df.select("source_url", "fetch_id", "content_md5")) == [
        ("retried", 1, md5(valid))
    ]
    invalid = "Invalid image format"
    rejected_df = spark.read.parquet(f"{out}/rejected_downloads").select(
        "fetch_id", "message"
    )
    assert_same_rows(
        rejected_df,
        [
            (0, invalid),
            (3, "Image too small: 300x400"),
            (4, invalid),
            (5, "File too small"),
        ],
    )


def test_decoded_store_matches_accepted_store_without_internal_corruption(spark, empty):
    for reference in (BruteForce(get_test_data_dir("sf0.001")), empty):
        assert_same_rows(
            store_decoded_images(spark, reference.data_dir),
            reference.store_accepted_images(),
        )


def test_store_avoids_per_image_files_and_python_udfs(spark, inbox, written_plans):
    contents = [encode_png(NOISE, 6), encode_jpeg(spark, NOISE[..., :3])]
    rows = [
        (n, "pexels", f"u{n}", 200, None, content, at(n), at(n))
        for n, content in enumerate(contents)
    ]
    append_table_file(inbox, "image_fetches", rows)
    assert_same_rows(
        store_decoded_images(spark, inbox).select("content_md5"),
        zip(map(md5, contents)),
    )
    assert_images_stay_in_tables_and_jvm(written_plans)
