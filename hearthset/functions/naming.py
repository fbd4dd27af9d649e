"""Deterministic file names: ``<prefix>_<first 8 hex digits of the URL's MD5>.<extension>``."""

from hearthset.functions.sql import quoted_list
from hearthset.functions.urls import extract_url_path

# Allowed extensions for stored images. Any other extension defaults to the first.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")


def extract_image_extension(text: str) -> str:
    """Return the lowercase suffix after the last dot if it is an allowed image extension, otherwise jpg."""
    suffix = f"lower(substring_index({text}, '.', -1))"
    return f"IF({suffix} IN ({quoted_list(IMAGE_EXTENSIONS)}), {suffix}, '{IMAGE_EXTENSIONS[0]}')"


def file_name_from_url_path(prefix: str, url: str) -> str:
    """Build a file name with the extension taken from the URL path: ``a.PNG?w=10`` gives png."""
    return _name(prefix, url, extract_image_extension(extract_url_path(url)))


def file_name_from_full_url(prefix: str, url: str) -> str:
    """Build a file name with the extension taken from the end of the full URL: ``a.PNG?w=10`` gives jpg."""
    return _name(prefix, url, extract_image_extension(url))


def _name(prefix: str, url: str, extension: str) -> str:
    return f"concat({prefix}, '_', left(md5({url}), 8), '.', {extension})"


def gallery_prefix(search_term: str) -> str:
    """Return the file name prefix for images from a gallery search."""
    return f"concat('pexels_', replace({search_term}, ' ', '_'))"


def sample_prefix(ordinal: str) -> str:
    """Return the file name prefix for the image at position ``ordinal`` in the sample list."""
    return f"concat('sample_', {zero_pad(ordinal, 3)})"


def zero_pad(number: str, width: int) -> str:
    """Zero-pad ``number`` to at least ``width`` digits; ``lpad`` would truncate longer values."""
    return f"format_string('%0{width}d', {number})"
