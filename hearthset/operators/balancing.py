"""Balanced sampling of whole groups, so that every stratum is sampled at the target fraction.

A group's profile is its row count in each stratum, and groups with the same profile are interchangeable.
Each profile therefore gets the integer part of its quota deterministically, and only the fractional parts are
randomised. They are rounded jointly, preserving the expected row count of every stratum (the cube method:
Deville and Tillé, 2004). This leaves at most one fraction per stratum undecided, and can run block by block.
The arithmetic is exact, so the sample is reproducible across machines.
"""

import math
import random
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.operators.joins import find_hot_keys, salted_join
from hearthset.operators.ranking import with_row_number
from hearthset.workspace import materialize, materialize_with_count, ship_package

PROFILES_PER_BLOCK = 2000

_PROBABILITY_SCHEMA = "profile array<bigint>, chance string"
_IS_UNDECIDED = "chance NOT IN ('0', '1')"


class InclusionProbability(NamedTuple):
    """The probability of sampling one additional group with this profile."""

    profile: tuple[int, ...]
    value: Fraction


def sample_balanced(
    groups: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    preassigned_df: DataFrame | None = None,
) -> DataFrame:
    """Sample ``groups`` by their ``profile`` column, returning each ``key`` with an ``is_drawn`` flag.

    With k strata, a stratum's sampled row count deviates from its target by at most k/2 times its largest count
    in any group. If there are enough single-row groups to compensate, it deviates by at most half a row.
    The sample depends only on ``seed`` and on the keys and their profiles.

    ``preassigned_df`` may hold additional groups whose ``is_drawn`` is already set. They are returned unchanged,
    and the single-row groups in ``groups`` also compensate for their deviation from ``fraction`` where possible.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("a share lies between 0 and 1")
    exact_fraction = Fraction(fraction).limit_denominator(10**6)
    hashed_df = materialize(
        groups.selectExpr(key, "profile", f"xxhash64({seed}L, {key}) AS lot")
    )
    deficits = (
        []
        if preassigned_df is None
        else _compute_deficits(preassigned_df, exact_fraction)
    )
    quotas = _compute_quotas(
        hashed_df.groupBy("profile").count(), exact_fraction, seed, deficits
    )
    ranked_df = with_row_number(
        hashed_df, ["profile"], ["lot", key], "shiftright(lot, 48)", "place"
    )
    assigned_df = salted_join(
        ranked_df, quotas, ["profile"], hot=find_hot_keys(hashed_df, ["profile"])
    )
    assigned_df = assigned_df.selectExpr(key, "place <= quota AS is_drawn")
    return (
        assigned_df
        if preassigned_df is None
        else assigned_df.union(preassigned_df.select(key, "is_drawn"))
    )


def run_flight_phase(
    probabilities: Iterable[InclusionProbability], seed: int
) -> list[InclusionProbability]:
    """Randomly move probabilities to 0 or 1 until the undecided profiles are linearly independent.

    Each probability keeps its expected value, and the probability-weighted sum of the profiles is preserved exactly.
    """
    pending = sorted(probabilities)
    rng, decided, undecided = random.Random(f"{seed}:{pending[:1]}"), [], []
    for probability in pending:
        undecided.append(probability)
        while weights := _find_linear_dependency([profile for profile, _ in undecided]):
            pairs = list(zip(undecided, weights, strict=True))
            limits = [
                (bound - value) / weight
                for (_, value), weight in pairs
                if weight
                for bound in (0, 1)
            ]
            step_up = min(limit for limit in limits if limit > 0)
            step_down = max(limit for limit in limits if limit < 0)
            step = (
                step_up
                if rng.random() < step_down / (step_down - step_up)
                else step_down
            )
            updated = [
                InclusionProbability(profile, value + step * weight)
                for (profile, value), weight in pairs
            ]
            decided += [p for p in updated if p.value in (0, 1)]
            undecided = [p for p in updated if 0 < p.value < 1]
    return decided + undecided


def _find_linear_dependency(vectors: Sequence[Sequence[int]]) -> list[int] | None:
    """Return the weights of a non-trivial linear combination equal to zero, or None if the vectors are independent."""
    rows = [
        [*vector, *(int(i == j) for j in range(len(vectors)))]
        for i, vector in enumerate(vectors)
    ]
    while rows:
        row = rows.pop()
        entries, weights = row[: -len(vectors)], row[-len(vectors) :]
        if not any(entries):
            return weights
        pivot = next(i for i, entry in enumerate(entries) if entry)
        rows = [
            [x * row[pivot] - y * other[pivot] for x, y in zip(other, row, strict=True)]
            for other in rows
        ]
    return None


def _compute_deficits(preassigned_df: DataFrame, fraction: Fraction) -> list[Fraction]:
    """Return the target minus the sampled row count for each stratum, or an empty list if there are no groups."""
    by_stratum = preassigned_df.selectExpr(
        "is_drawn", "posexplode(profile) AS (stratum, n)"
    ).groupBy("stratum")
    totals = by_stratum.agg(*exprs("sum(n)", "sum(IF(is_drawn, n, 0))")).collect()
    return [fraction * n_rows - n_sampled for _, n_rows, n_sampled in sorted(totals)]


def _compute_quotas(
    profile_counts: DataFrame,
    fraction: Fraction,
    seed: int,
    deficits: Sequence[Fraction],
) -> DataFrame:
    """Compute the ``quota`` of groups to sample for each ``profile``, given its group ``count``."""
    spark = profile_counts.sparkSession
    remainder = f"count * {fraction.numerator} % {fraction.denominator}"
    allocations = profile_counts.selectExpr(
        "profile",
        f"count * {fraction.numerator} div {fraction.denominator} AS n",
        f"IF({remainder} = 0, '0', concat({remainder}, '/{fraction.denominator}')) AS chance",
    )
    probabilities, n_undecided = materialize_with_count(allocations, _IS_UNDECIDED)
    partial_quotas = probabilities.select("profile", "n")
    while n_undecided > PROFILES_PER_BLOCK:
        ship_package(spark)
        block_expr = f"pmod(xxhash64({seed}L, profile), {math.ceil(n_undecided / PROFILES_PER_BLOCK)}) AS block"
        blocks = (
            probabilities.filter(_IS_UNDECIDED)
            .selectExpr("profile", "chance", block_expr)
            .groupBy("block")
        )
        updated_df = blocks.applyInArrow(
            lambda table: _to_arrow_table(
                run_flight_phase(_from_arrow_table(table), seed)
            ),
            _PROBABILITY_SCHEMA,
        )
        probabilities, n_undecided = materialize_with_count(updated_df, _IS_UNDECIDED)
        partial_quotas = partial_quotas.union(
            probabilities.filter("chance = '1'").selectExpr("profile", "1L")
        )
    adjustments = _round_probabilities(
        run_flight_phase(
            _from_arrow_table(probabilities.filter(_IS_UNDECIDED).toArrow()), seed
        ),
        deficits,
    )
    partial_quotas = partial_quotas.union(spark.createDataFrame(adjustments))
    return partial_quotas.groupBy("profile").agg(*exprs("sum(n) AS quota"))


def _round_probabilities(
    probabilities: Sequence[InclusionProbability], deficits: Sequence[Fraction]
) -> pa.Table:
    """Round the probabilities to a quota adjustment ``n`` per ``profile``.

    Additional adjustments for single-row profiles offset the rounding error and ``deficits``.
    """
    profiles = [profile for profile, _ in probabilities]
    counts = [round(value) for _, value in probabilities]
    deficits = deficits or [0] * (len(profiles[0]) if profiles else 0)
    for stratum, deficit in enumerate(deficits):
        profiles.append(tuple(int(i == stratum) for i in range(len(deficits))))
        counts.append(
            round(
                deficit
                + sum(
                    (value - round(value)) * profile[stratum]
                    for profile, value in probabilities
                )
            )
        )
    return pa.table(
        {
            "profile": pa.array(profiles, pa.list_(pa.int64())),
            "n": pa.array(counts, pa.int64()),
        }
    )


def _from_arrow_table(table: pa.Table) -> list[InclusionProbability]:
    return [
        InclusionProbability(tuple(row["profile"]), Fraction(row["chance"]))
        for row in table.to_pylist()
    ]


def _to_arrow_table(probabilities: Sequence[InclusionProbability]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"profile": list(profile), "chance": str(value)}
            for profile, value in probabilities
        ]
    )
