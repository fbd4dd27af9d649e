"""Read the format, dimensions, orientation and completeness of encoded images from their file structure.

No pixels are decoded. Scanning the headers reads a few dozen bytes per file, skips embedded
thumbnails and detects truncated files, which decoders often pad with grey.
"""

from hearthset.functions.sql import let

_ORIENTATION_TAG = 0x0112


def detect_image_format(content: str) -> str:
    """Detect the format from the magic bytes alone: 'jpeg', 'png', 'webp', 'gif' or 'other'."""
    return f"""CASE
        WHEN startswith({content}, X'FFD8FF') THEN 'jpeg'
        WHEN startswith({content}, X'89504E470D0A1A0A') THEN 'png'
        WHEN startswith({content}, binary('RIFF')) AND substring({content}, 9, 4) = binary('WEBP') THEN 'webp'
        WHEN startswith({content}, binary('GIF8')) THEN 'gif'
        ELSE 'other' END"""


def parse_image_dimensions(
    content: str, image_format: str, with_webp: bool = False
) -> str:
    """Return a struct of the stored ``width`` and ``height``, ignoring EXIF rotation. Never raises.

    Returns null unless ``content`` is a complete JPEG or PNG, or a complete WebP when ``with_webp``
    is set. ``image_format`` is the result of ``detect_image_format``.
    """
    cases = (
        f"WHEN 'jpeg' THEN {_parse_jpeg_dimensions()} WHEN 'png' THEN {_parse_png_dimensions()}"
        + f" WHEN 'webp' THEN {_parse_webp_dimensions()}" * with_webp
    )
    return let("bytes", content, f"CASE {image_format} {cases} END")


def has_valid_png_checksums(content: str) -> str:
    """Check the CRCs of a complete PNG's critical chunks. Ancillary chunks, such as comments, are ignored."""
    chunk_size = _read_big_endian_uint("at", 4)
    stored_crc = (
        f"bigint(conv(hex(substring(bytes, at + 8 + {chunk_size}, 4)), 16, 10))"
    )
    is_corrupt = f"substring(bytes, at + 4, 1) < X'61' AND crc32(substring(bytes, at + 4, {chunk_size} + 4)) != {stored_crc}"
    return let(
        "bytes",
        content,
        f"substring(bytes, {_find_png_chunk(is_corrupt)} + 4, 4) <=> binary('IEND')",
    )


def parse_exif_orientation(content: str, image_format: str) -> str:
    """Return the EXIF orientation of a JPEG or PNG, or null if it has none. Never raises.

    Orientations 5 to 8 swap width and height.
    """
    is_exif = "substring(bytes, at, 2) = X'FFE1' AND substring(bytes, at + 4, 6) = X'457869660000'"
    jpeg_exif = f"IF({is_exif}, substring(bytes, at + 10, {_read_big_endian_uint('at + 2', 2)} - 8), NULL)"
    png_exif = f"substring(bytes, at + 8, {_read_big_endian_uint('at', 4)})"
    tiff_block = f"""CASE {image_format}
        WHEN 'jpeg' THEN {let('at', _skip_jpeg_segments('3', is_exif), jpeg_exif)}
        WHEN 'png' THEN {let('at', _find_png_chunk(_is_chunk_type('eXIf')), png_exif)} END"""
    ifd_entries = f"transform(array_repeat(0, {_read_tiff_uint('offset + 1', 2)}), (unused, n) -> offset + 3 + 12 * n)"
    orientation_entry = f"get(filter({ifd_entries}, at -> {_read_tiff_uint('at', 2)} = {_ORIENTATION_TAG}), 0)"
    orientation = f"IF(offset < length(tiff), {let('entry', orientation_entry, _read_tiff_uint('entry + 8', 2))}, NULL)"
    return let(
        "tiff",
        let("bytes", content, tiff_block),
        let("offset", _read_tiff_uint("5", 4), orientation),
    )


def prepare_for_raw_decoding(content: str) -> str:
    """Patch the metadata of a complete JPEG or PNG so that Java's decoder returns the raw stored samples.

    The decoder would otherwise apply a JPEG's ICC profile and keep the wrong byte of 16-bit greyscale samples.
    Each such sample is redeclared as two 8-bit channels, so images matching ``is_16_bit_grey_alpha_png``
    have their grey value in the red channel.
    """
    trns_renamed = (
        f"IF({_is_chunk_type('tRNS')}, overlay(bytes, binary('r'), at + 5), bytes)"
    )
    opaque_png = let("at", _find_png_chunk(_is_chunk_type("tRNS")), trns_renamed)
    cases = f"""WHEN startswith(bytes, X'FFD8') THEN binary(replace(string(bytes), 'ICC_PROFILE', 'ICC_IGNORED'))
        WHEN substring(bytes, 25, 2) = X'1000' THEN overlay({opaque_png}, X'0804', 25)
        WHEN {is_16_bit_grey_alpha_png('bytes')} THEN overlay(bytes, X'0806', 25)"""
    return let("bytes", content, f"CASE {cases} ELSE {opaque_png} END")


def is_16_bit_grey_alpha_png(content: str) -> str:
    """Check whether ``content`` is a PNG with 16-bit greyscale and alpha channels."""
    return f"(substring({content}, 13, 4) = binary('IHDR') AND substring({content}, 25, 2) = X'1004')"


def pad_jpeg_scan_data(content: str) -> str:
    """Insert arbitrary padding after the last scan of a complete JPEG. Decoders ignore bytes they do not need."""
    scans = (
        "binary(substring_index(string(substring(bytes, scan)), string(X'FFD9'), 1))"
    )
    padded = f"concat(substring(bytes, 1, scan - 1), {scans}, X'{bytes(range(255)).hex()}FFD9')"
    return let("bytes", content, _with_frame_and_scan(padded))


def _parse_jpeg_dimensions() -> str:
    """Parse JPEG dimensions, requiring a frame header, a scan and an end-of-image marker, in that order."""
    scan_data_start = f"scan + 2 + {_read_big_endian_uint('scan + 2', 2)}"
    is_complete = f"""substring(bytes, frame, 2) BETWEEN X'FFC0' AND X'FFCF'
        AND substring(bytes, scan, 2) = X'FFDA'
        AND {scan_data_start} < length(bytes)
        AND (substring(bytes, -2) = X'FFD9' OR contains(substring(bytes, {scan_data_start}), X'FFD9'))"""
    return _with_frame_and_scan(
        _build_dimensions_struct(
            is_complete,
            _read_big_endian_uint("frame + 7", 2),
            _read_big_endian_uint("frame + 5", 2),
        )
    )


def _with_frame_and_scan(body: str) -> str:
    """Bind ``frame`` and ``scan`` in ``body`` to the expected positions of a JPEG's frame header and first scan."""
    after_frame = f"frame + 2 + {_read_big_endian_uint('frame + 2', 2)}"
    return let(
        "frame",
        _skip_jpeg_segments("3"),
        let("scan", _skip_jpeg_segments(after_frame), body),
    )


def _skip_jpeg_segments(start: str, stop_condition: str = "false") -> str:
    """Skip fill bytes, standalone markers, and table and metadata segments, stopping early on ``stop_condition``."""
    marker = "substring(bytes, at, 2)"
    step = f"""CASE
        WHEN {stop_condition} THEN -at
        WHEN {marker} = X'FFFF' THEN at + 1
        WHEN {marker} >= X'FFDB' OR {marker} = X'FFC4' OR {marker} = X'FFCC' THEN at + 2 + {_read_big_endian_uint('at + 2', 2)}
        WHEN {marker} BETWEEN X'FFD0' AND X'FFD7' OR {marker} = X'FF01' THEN at + 2
        ELSE -at END"""
    return _scan_bytes(start, step)


def _parse_png_dimensions() -> str:
    """Parse PNG dimensions, requiring a contiguous chunk sequence from IHDR to a complete IEND."""
    is_complete = (
        f"substring(bytes, 13, 4) = binary('IHDR') AND {_find_png_chunk()} > 0"
    )
    return _build_dimensions_struct(
        is_complete, _read_big_endian_uint("17", 4), _read_big_endian_uint("21", 4)
    )


def _find_png_chunk(predicate: str = "false") -> str:
    """Return the position of the first chunk matching ``predicate``, or else of IEND; null if the file ends first."""
    chunk_size = _read_big_endian_uint("at", 4)
    step = f"""CASE
        WHEN {chunk_size} > length(bytes) - at - 11 THEN NULL
        WHEN {_is_chunk_type('IEND')} OR {predicate} THEN -at
        ELSE at + 12 + {chunk_size} END"""
    return _scan_bytes("9", step)


def _is_chunk_type(chunk_type: str) -> str:
    return f"substring(bytes, at + 4, 4) = binary('{chunk_type}')"


def _parse_webp_dimensions() -> str:
    """Parse WebP dimensions, requiring the file to be at least as long as its RIFF header declares.

    The first chunk holds a lossy image, a lossless image or the extended format's canvas size.
    """
    riff_size = _read_little_endian_uint(5, 4)
    chunk_size = _read_little_endian_uint(17, 4)
    has_valid_size = f"{riff_size} + 8 BETWEEN {chunk_size} + 20 AND length(bytes)"
    lossy = _build_dimensions_struct(
        f"{has_valid_size} AND {chunk_size} >= 10 AND substring(bytes, 24, 3) = X'9D012A'",
        *(f"int({_read_little_endian_uint(pos, 2)} & 16383)" for pos in (27, 29)),
    )
    lossless = _build_dimensions_struct(
        f"{has_valid_size} AND {chunk_size} >= 5 AND substring(bytes, 21, 1) = X'2F'",
        *(
            f"int((shiftright({_read_little_endian_uint(22, 4)}, {shift}) & 16383) + 1)"
            for shift in (0, 14)
        ),
    )
    extended = _build_dimensions_struct(
        f"{has_valid_size} AND {riff_size} > 30",
        *(f"int({_read_little_endian_uint(pos, 3)} + 1)" for pos in (25, 28)),
    )
    return f"""CASE string(substring(bytes, 13, 4))
        WHEN 'VP8 ' THEN {lossy} WHEN 'VP8L' THEN {lossless} WHEN 'VP8X' THEN {extended} END"""


def _scan_bytes(start: str, step: str) -> str:
    """Apply ``step`` repeatedly from ``start`` and return the position where it stops.

    ``step`` evaluates to the next ``at``, to ``-at`` to stop, or to null on failure.
    ``aggregate`` cannot exit early, so steps run in batches of increasing size. Most files need only
    the first batch; the last suffices for any file, because each step advances by at least one byte.
    """
    return f"""-aggregate(array(5, 40, 1000, length(bytes)), {start}, (reached, n_steps) -> IF(
        reached > 0,
        aggregate(array_repeat(0, n_steps), reached, (at, unused) -> IF(at > 0, {step}, at)),
        reached))"""


def _build_dimensions_struct(is_complete: str, width: str, height: str) -> str:
    return f"IF({is_complete} AND {width} > 0 AND {height} > 0, named_struct('width', {width}, 'height', {height}), NULL)"


def _read_big_endian_uint(pos: str, n_bytes: int) -> str:
    """Read a big-endian unsigned integer at ``pos``; null if past the end of the file or wider than 31 bits."""
    return f"try_cast(conv(hex(substring(bytes, {pos}, {n_bytes})), 16, 10) AS int)"


def _read_little_endian_uint(pos: int, n_bytes: int) -> str:
    """Read a little-endian unsigned integer at ``pos``; null if past the end of the file."""
    return f"({' + '.join(f'{256**n}L * {_read_big_endian_uint(str(pos + n), 1)}' for n in range(n_bytes))})"


def _read_tiff_uint(pos: str, n_bytes: int) -> str:
    """Read an unsigned integer at ``pos`` in ``tiff``, using its declared byte order; null if wider than 31 bits."""
    reversed_bytes = ", ".join(
        f"substring(tiff, {pos} + {n}, 1)" for n in reversed(range(n_bytes))
    )
    big_endian = f"IF(startswith(tiff, binary('II')), concat({reversed_bytes}), substring(tiff, {pos}, {n_bytes}))"
    return f"try_cast(conv(hex({big_endian}), 16, 10) AS int)"
