"""Time conversions that do not depend on the session's time zone."""


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to fractional Unix epoch seconds, the format used in metadata records."""
    return f"(unix_micros({timestamp}) / 1000000D)"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def utc_epoch_day(timestamp: str) -> str:
    """Return a timestamp's UTC date as days since the Unix epoch."""
    return f"int(floor(unix_seconds({timestamp}) / 86400))"


def utc_day(timestamp: str) -> str:
    """Return a timestamp's UTC date."""
    return f"date_from_unix_date({utc_epoch_day(timestamp)})"


def time_ordered_id(unix_seconds: str, key: str) -> str:
    """Build a deterministic, time-ordered id: the epoch seconds followed by a 31-bit hash of ``key``."""
    return f"(shiftleft({unix_seconds}, 31) + pmod(xxhash64({key}), {2**31}))"
