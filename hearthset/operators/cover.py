"""Greedy maximum coverage: select a few terms that together cover the most distinct URLs."""

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs
from hearthset.operators.joins import salted_join
from hearthset.workspace import ScratchTables

# Number of terms compared per pass. Their overlaps produce fewer than 2 ** SHORTLIST_SIZE counts.
SHORTLIST_SIZE = 20


def greedy_cover(term_urls: DataFrame, n_picks: int) -> DataFrame:
    """Return pick, term_id, n_new and n_covered for each greedy pick over (term_id, url) pairs.

    A term's marginal gain never increases, so one pass over the data can determine several picks:
    the best shortlisted term is the next pick as long as it beats the last known gain of every other term.
    """
    scratch = ScratchTables()
    uncovered = scratch.store(term_urls.select("term_id", "url").distinct())
    picks: dict[int, int] = {}
    while new_picks := dict(
        islice(_iter_guaranteed_picks(uncovered), n_picks - len(picks))
    ):
        picks.update(new_picks)
        if len(picks) < n_picks:
            covered = (
                uncovered.filter(F.col("term_id").isin(list(new_picks)))
                .select("url")
                .distinct()
            )
            uncovered = scratch.store(salted_join(uncovered, covered, ["url"], "anti"))
            scratch.keep_only(uncovered)
    scratch.clear()
    columns = {
        "pick": pa.array(range(1, len(picks) + 1), pa.int32()),
        "term_id": pa.array(list(picks), pa.int64()),
        "n_new": pa.array(list(picks.values()), pa.int64()),
        "n_covered": pa.array(list(accumulate(picks.values())), pa.int64()),
    }
    return term_urls.sparkSession.createDataFrame(pa.table(columns))


def _iter_guaranteed_picks(uncovered: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the next picks and their gains until a term outside the shortlist could rank first."""
    ranking = uncovered.groupBy("term_id").count().orderBy(F.desc("count"), "term_id")
    top_terms = ranking.take(SHORTLIST_SIZE + 1)
    if not top_terms:
        return
    shortlist = [term for term, _ in top_terms[:SHORTLIST_SIZE]]
    excluded_scores = [(-gain, term) for term, gain in top_terms[SHORTLIST_SIZE:]]
    bitmasks, n_urls = _count_overlaps(uncovered, shortlist)
    while len(n_urls):
        term_masks = {
            term: (bitmasks >> bit) & 1 == 1 for bit, term in enumerate(shortlist)
        }
        neg_gain, term = min(
            [(-int(n_urls[mask].sum()), term) for term, mask in term_masks.items()]
            + excluded_scores
        )
        if term not in term_masks:
            return
        yield term, -neg_gain
        bitmasks, n_urls = bitmasks[~term_masks[term]], n_urls[~term_masks[term]]


def _count_overlaps(
    uncovered: DataFrame, shortlist: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Count the URLs for each combination of shortlisted terms, encoded as a bitmask."""
    terms_sql = ", ".join(f"{term}L" for term in shortlist)
    bitmask_expr = f"bit_or(shiftleft(1, int(array_position(array({terms_sql}), term_id)) - 1)) AS offered_by"
    bitmasks = (
        uncovered.filter(f"term_id IN ({terms_sql})")
        .groupBy("url")
        .agg(*exprs(bitmask_expr))
    )
    counts = bitmasks.groupBy("offered_by").count().toArrow()
    return counts["offered_by"].to_numpy(), counts["count"].to_numpy()
