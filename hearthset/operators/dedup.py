"""Deduplicate rows by key.

These use aggregations rather than windows to handle skew: each task aggregates its own rows first,
so even a key that holds a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.operators.joins import prefilter_by_keys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``agg_exprs`` computed over all of the key's rows."""
    return _select_per_key("min_by", df, keys, order, agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the last row per key by ``order``, plus any ``agg_exprs`` computed over all of the key's rows."""
    return _select_per_key("max_by", df, keys, order, agg_exprs)


def _select_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_exprs: Sequence[str],
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    row_expr = (
        f"{agg_function}(struct({value_columns}), struct({', '.join(order)})) AS picked"
    )
    return (
        df.groupBy(*keys)
        .agg(*exprs(row_expr, *agg_exprs))
        .selectExpr("* EXCEPT (picked)", "picked.*")
    )


def exclude_recorded(
    df: DataFrame, records: DataFrame, url_column: str = "source_url"
) -> DataFrame:
    """Drop rows whose collector has already recorded their URL. ``df`` must be cached or materialized.

    Seen URLs are tracked per collector. A small ``df`` is checked without shuffling the full history.
    """
    seen = prefilter_by_keys(
        records.selectExpr("source", f"source_url AS {url_column}"),
        df,
        ["source", url_column],
    )
    return df.join(seen.distinct(), ["source", url_column], "anti")


def exclude_downloaded(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Drop rows whose ``url`` any collector has already downloaded successfully."""
    return df.join(
        fetches.filter("status < 400").select("url").distinct().hint("merge"),
        "url",
        "anti",
    )
