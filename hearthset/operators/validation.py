"""Validation of downloaded images."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthset.functions.pictures import parse_image_dimensions, detect_image_format
from hearthset.functions.sql import exprs
from hearthset.operators.joins import salted_join
from hearthset.workspace import materialize

FETCH_ORDER = ("fetched_at", "fetch_id")

_DIMENSIONS = "concat(width, 'x', height)"


@dataclass(frozen=True)
class ValidationLimits:
    """Thresholds a download must meet to be included in the dataset. All bounds are inclusive."""

    min_bytes: int
    min_width: int
    min_height: int
    aspect_range: tuple[float, float] | None = None
    accepts_webp: bool = False

    def _rules(self) -> list[tuple[str, str]]:
        """Return each rule's failure condition and message as SQL, in evaluation order."""
        too_small = f"width < {self.min_width} OR height < {self.min_height}"
        rules = [
            ("status IS NULL OR status >= 400", "'Download failed'"),
            (f"size_bytes < {self.min_bytes}", "'File too small'"),
            (
                f"format = 'webp' AND NOT {self.accepts_webp}",
                "'Unsupported format: webp'",
            ),
            ("width IS NULL", "'Invalid image format'"),
            (too_small, f"concat('Image too small: ', {_DIMENSIONS})"),
        ]
        if self.aspect_range:
            min_aspect, max_aspect = self.aspect_range
            # format_number rounds half to even, whereas '%.2f' would round half up.
            message = "concat('Invalid aspect ratio: ', format_number(width / height, '0.00'))"
            rules.append(
                (f"width / height NOT BETWEEN {min_aspect}D AND {max_aspect}D", message)
            )
        return rules

    @property
    def passed(self) -> str:
        """SQL predicate for whether a measured download passes validation; never null."""
        return f"CASE {' '.join(f'WHEN {condition} THEN false' for condition, _ in self._rules())} ELSE true END"

    @property
    def message(self) -> str:
        """SQL expression for the message of the first rule that a measured download fails."""
        cases = " ".join(
            f"WHEN {condition} THEN {message}" for condition, message in self._rules()
        )
        return f"CASE {cases} ELSE concat('Valid image: ', {_DIMENSIONS}) END"


# The list, gallery and catalog collectors use the strict limits; the API and listing collectors use the loose ones.
STRICT_LIMITS = ValidationLimits(
    min_bytes=5000, min_width=400, min_height=300, aspect_range=(0.3, 3)
)
LOOSE_LIMITS = ValidationLimits(min_bytes=1024, min_width=300, min_height=300)


def measure(files: DataFrame, with_webp: bool = False) -> DataFrame:
    """Add size_bytes, format, width and height from ``content``. WebP dimensions require ``with_webp``."""
    size_sql = "bigint(coalesce(length(content), 0)) AS size_bytes"
    with_format = files.selectExpr(
        "*", size_sql, f"{detect_image_format('content')} AS format"
    )
    return with_format.selectExpr(
        "*", f"inline(array({parse_image_dimensions('content', 'format', with_webp)}))"
    )


def validate_downloads(fetches: DataFrame, limits: ValidationLimits) -> DataFrame:
    """Measure downloads and add ``is_valid`` and ``message``. Also supports streaming DataFrames."""
    return with_validation_results(measure(fetches, limits.accepts_webp), limits)


def with_validation_results(measured: DataFrame, limits: ValidationLimits) -> DataFrame:
    """Add ``is_valid`` and ``message`` to downloads that have a status and the columns added by ``measure``."""
    return measured.selectExpr(
        "*", f"{limits.passed} AS is_valid", f"{limits.message} AS message"
    )


def summarise_url_outcomes(
    fetches: DataFrame, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return ``is_downloaded``, ``passes_strict`` and ``passes_loose`` per URL, each true if any attempt qualifies."""
    aggs = exprs(
        "bool_or(coalesce(status < 400, false)) AS is_downloaded",
        f"bool_or({STRICT_LIMITS.passed}) AS passes_strict",
        f"bool_or({LOOSE_LIMITS.passed}) AS passes_loose",
    )
    return measure(fetches).groupBy(*keys).agg(*aggs)


def get_first_valid_fetches(
    fetches: DataFrame, keys: Sequence[str], limits: ValidationLimits
) -> DataFrame:
    """Return each key's first valid fetch_id and fetched_at, with ``n_rejected_before`` and ``n_after``."""
    attempts = materialize(
        validate_downloads(fetches, limits)
        .select(*keys, *FETCH_ORDER, "is_valid")
        .distinct()
    )
    sort_key = f"struct({', '.join(FETCH_ORDER)})"
    first_valid = (
        attempts.filter("is_valid")
        .groupBy(*keys)
        .agg(*exprs(f"min({sort_key}) AS accepted"))
    )
    aggs = exprs(
        f"count_if({sort_key} < accepted) AS n_rejected_before",
        f"count_if({sort_key} > accepted) AS n_after",
    )
    return (
        salted_join(attempts, first_valid, keys)
        .groupBy(*keys, "accepted")
        .agg(*aggs)
        .select(
            *keys,
            "accepted.fetch_id",
            "accepted.fetched_at",
            "n_rejected_before",
            "n_after",
        )
    )
