"""Fully decode the images in a table.

Structure, checksums and orientation are read in SQL without a shuffle. Each distinct image that passes
is then decoded once. Decoding takes far longer than reading, so the encoded images are first repartitioned
evenly across the cluster. Pixels are aggregated during decoding and never materialized as a column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.functions import pictures
from hearthset.functions.pixels import register_pixel_stats_udf
from hearthset.functions.sql import exprs, evaluate_once
from hearthset.operators.dedup import first_per_key
from hearthset.operators.joins import salted_join
from hearthset.operators.places import ROW_LOCATION, filter_by_locations
from hearthset.operators.ranking import with_row_number
from hearthset.operators.validation import measure
from hearthset.workspace import materialize, read_if_present, create_scratch_folder

_MEANS_SCHEMA = "digest string, channel_means array<double>"
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class DecodingLimits:
    """Resource limits for image decoding."""

    # A small file can declare any dimensions. Images that declare more pixels than this are treated as corrupt.
    max_pixels: int = 100_000_000
    # Maximum number of images repartitioned in one shuffle.
    pictures_per_round: int = 200_000


def decode(files: DataFrame, limits: DecodingLimits = DecodingLimits()) -> DataFrame:
    """Replace ``content`` with size_bytes, format, is_decoded, width, height and brightness.

    ``files`` must have row locations. ``is_decoded`` is true if ``content`` is a complete JPEG or PNG with valid
    checksums whose pixels all decode; invalid content never raises. Otherwise width, height and brightness are
    null. Width and height account for EXIF orientation. ``brightness`` is the mean of the red, green and blue
    values from 0 to 255, ignoring transparency, gamma and colour profiles.
    """
    is_intact = f"""bigint(width) * height <= {limits.max_pixels}
        AND (format != 'png' OR {pictures.has_valid_png_checksums('content')})"""
    metadata = measure(files).selectExpr(
        "* EXCEPT (content)",
        f"IF({is_intact}, sha2(content, 256), NULL) AS digest",
        f"{pictures.parse_exif_orientation('content', 'format')} BETWEEN 5 AND 8 AS is_turned",
        f"{pictures.is_16_bit_grey_alpha_png('content')} AS is_in_red",
    )
    metadata = materialize(metadata)
    intact = metadata.filter("digest IS NOT NULL").select("digest", *ROW_LOCATION)
    channel_means = _decode_in_batches(
        files, materialize(first_per_key(intact, ["digest"], ROW_LOCATION)), limits
    )
    brightness_expr = """CASE
        WHEN size(channel_means) = 1 OR is_in_red THEN channel_means[0]
        ELSE (channel_means[2] + channel_means[1] + channel_means[0]) / 3 END"""
    return (
        salted_join(metadata, channel_means, ["digest"], "left")
        .selectExpr("*", "channel_means IS NOT NULL AS is_decoded")
        .selectExpr(
            "* EXCEPT (digest, is_turned, is_in_red, channel_means, width, height)",
            "IF(is_decoded, IF(is_turned, height, width), NULL) AS width",
            "IF(is_decoded, IF(is_turned, width, height), NULL) AS height",
            f"{brightness_expr} AS brightness",
        )
    )


def _decode_in_batches(
    files: DataFrame, locations: DataFrame, limits: DecodingLimits
) -> DataFrame:
    """Decode the images at ``locations`` and return a materialized table with ``_MEANS_SCHEMA``.

    Batches are ordered by row location, so each one reads only its own range of the table's files.
    """
    spark = files.sparkSession
    path = f"{create_scratch_folder(files.sparkSession)}/means"
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    numbered = with_row_number(
        locations.select(*ROW_LOCATION),
        [],
        ROW_LOCATION,
        "shiftright(file_hash, 44)",
        "number",
    )
    batched = materialize(
        numbered.selectExpr(
            *ROW_LOCATION, f"(number - 1) div {limits.pictures_per_round} AS round"
        )
    )
    for batch_id, min_hash, max_hash in (
        batched.groupBy("round")
        .agg(*exprs("min(file_hash)", "max(file_hash)"))
        .collect()
    ):
        batch = filter_by_locations(
            files.filter(F.col("file_hash").between(min_hash, max_hash)),
            batched.filter(f"round = {batch_id}"),
        )
        _channel_means(batch.repartition(n_tasks, *ROW_LOCATION)).write.parquet(
            path, mode="append"
        )
    return read_if_present(spark, path, _MEANS_SCHEMA)


def _channel_means(files: DataFrame) -> DataFrame:
    """Return each image's digest and its greyscale or RGB channel means, which are null if it is truncated.

    The decoder silently fills the rest of a truncated JPEG with grey. A JPEG that ends in that grey
    is therefore decoded again with padding appended, which changes nothing if it was complete.
    """
    stats_udf = register_pixel_stats_udf(files.sparkSession)
    raw_content = pictures.prepare_for_raw_decoding("content")
    may_be_truncated = (
        f"figures.ends_in_grey AND {pictures.detect_image_format('content')} = 'jpeg'"
    )
    padded_checksum = f"IF({may_be_truncated}, {stats_udf}({pictures.pad_jpeg_scan_data(raw_content)}).checksum, NULL)"
    return files.selectExpr(
        "content", f"{evaluate_once(f'{stats_udf}({raw_content})')} AS figures"
    ).selectExpr(
        "sha2(content, 256) AS digest",
        f"IF(figures.checksum != {padded_checksum}, NULL, figures.channel_means) AS channel_means",
    )
