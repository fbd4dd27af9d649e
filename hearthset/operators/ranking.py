"""Row numbers over groups of any size, and repeatable samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.workspace import materialize

# Samples up to this size are a top-k; larger ones are numbered across the cluster.
MAX_TOP_ROWS = 100_000


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, name: str
) -> DataFrame:
    """Add ``name``, the row's place from 1 among the rows of its keys, without gathering them.

    ``bucket`` is an expression that never falls along ``order`` and cuts a large group into
    many pieces. Rows are numbered within their piece; only the pieces' sizes meet in one task.
    """
    pieces = [*keys, "piece"]
    bucketed = rows.selectExpr("*", f"{bucket} AS piece")
    within_keys = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = (
        bucketed.groupBy(*pieces)
        .agg(*exprs("count(*) AS n"))
        .selectExpr(
            *pieces, f"sum(n) OVER ({within_keys} ORDER BY piece) - n AS n_before"
        )
    )
    place = f"row_number() OVER (PARTITION BY {', '.join(pieces)} ORDER BY {', '.join(order)})"
    # The offsets may sit in a single task, so the rows must not be broadcast to them.
    placed = bucketed.join(offsets.hint("shuffle_hash"), pieces)
    return placed.selectExpr(*rows.columns, f"n_before + {place} AS {name}")


def sample_rows(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """A sample without replacement, numbered by ``sample_rank``.

    The random order depends only on ``seed`` and the rows' unique ``key``.
    """
    if size > MAX_TOP_ROWS:
        return with_sample_rank(rows, key, seed).filter(f"sample_rank <= {size}")
    rank = f"bigint(row_number() OVER (ORDER BY lot, {key})) AS sample_rank"
    return (
        _with_random_key(rows, key, seed)
        .orderBy("lot", key)
        .limit(size)
        .selectExpr(*rows.columns, rank)
    )


def with_sample_rank(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """All rows with the ``sample_rank`` at which ``draw`` would take them."""
    return _rank_by_random_key(materialize(_with_random_key(rows, key, seed)), key)


def select_n_smallest(rows: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` rows with the lowest values in a column of distinct integers."""
    if n <= MAX_TOP_ROWS:
        return rows.orderBy(column).limit(n)
    placed = with_row_number(
        materialize(rows), [], [column], f"{column} div {MAX_TOP_ROWS}", "place"
    )
    return placed.filter(f"place <= {n}").drop("place")


def find_nth_smallest(rows: DataFrame, column: str, n: int) -> int | None:
    """The nth lowest value, from 1, of a column of distinct integers; None if there is none."""
    return (
        select_n_smallest(rows.select(column), column, n)
        .selectExpr(f"IF(count(*) = {n}, max({column}), NULL)")
        .first()[0]
    )


def sample_until_quota(
    rows: DataFrame, eligible: DataFrame, key: str, quota: int, seed: int
) -> DataFrame:
    """Draw ``rows`` until ``quota`` of the ``eligible`` among them are out; returns those with their ranks.

    The winners are found first, so that only the rows drawn before the last one need a rank.
    """
    winners = materialize(
        sample_rows(eligible.select(key), key, quota, seed).select(key)
    )
    last_lot = (
        _with_random_key(winners, key, seed)
        .selectExpr("coalesce(max(lot), '')")
        .first()[0]
    )
    drawn = _with_random_key(rows, key, seed).filter(f"lot <= '{last_lot}'")
    return _rank_by_random_key(drawn, key).join(winners, key, "semi")


def _with_random_key(rows: DataFrame, key: str, seed: int) -> DataFrame:
    return rows.selectExpr("*", f"md5(concat('{seed}:', {key})) AS lot")


def _rank_by_random_key(lots: DataFrame, key: str) -> DataFrame:
    return with_row_number(lots, [], ["lot", key], "left(lot, 4)", "sample_rank").drop(
        "lot"
    )
