"""Stratified train/validation splits of images, grouped so that no scene leaks across splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs, quoted
from hearthset.operators.annotations import get_collected_files
from hearthset.operators.balancing import sample_balanced
from hearthset.operators.graphs import connected_components
from hearthset.operators.joins import salted_join
from hearthset.workspace import materialize

SPLITS = ("train", "validation")
STRATA = ("both", "tv", "fireplace", "neither", "unlabelled")

# Files that share a value in any of these record columns show the same image or the same property.
LINK_COLUMNS = ("source_url", "property_url")

_STRATUM = """CASE
    WHEN row_id IS NULL THEN 'unlabelled'
    WHEN tv_present AND fireplace_present THEN 'both'
    WHEN tv_present THEN 'tv'
    WHEN fireplace_present THEN 'fireplace'
    ELSE 'neither' END"""


def assign_groups_and_strata(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each recorded ``filename`` with its ``group_name`` and the ``stratum`` derived from its label."""
    files = group_linked_files(records).join(labels, "filename", "left")
    return files.selectExpr("filename", "group_name", f"{_STRATUM} AS stratum")


def group_linked_files(
    records: DataFrame, link_columns: Sequence[str] = LINK_COLUMNS
) -> DataFrame:
    """Return each distinct ``filename`` with ``group_name``, the smallest filename in its connected component.

    Files are linked if any of their records share a non-empty value in one of ``link_columns``.
    Each file gets an edge only to the first file with that value, avoiding all-pairs edges for frequent URLs.
    """
    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(link_columns)
    )
    links = records.selectExpr(
        "filename AS node", f"stack({len(link_columns)}, {stack_args}) AS (tie, value)"
    )
    links = materialize(links.filter("value != ''").distinct())
    shared = (
        links.groupBy("tie", "value")
        .agg(*exprs("min(node) AS origin", "count(*) AS n"))
        .filter("n > 1")
    )
    groups = connected_components(
        salted_join(links, shared, ["tie", "value"])
    ).selectExpr("node AS filename", "least_node")
    files = get_collected_files(records).join(groups, "filename", "left")
    return files.selectExpr("filename", "coalesce(least_node, filename) AS group_name")


def split_groups(
    df: DataFrame, strata: Sequence[str], validation_fraction: float, seed: int
) -> DataFrame:
    """Add ``split`` to rows with a ``group_name`` and a ``stratum``, keeping each group in a single split.

    See ``sample_balanced`` for how closely each of ``strata`` matches ``validation_fraction``.
    """
    df = materialize(df)
    groups = df.groupBy("group_name").agg(*exprs(_profile_sql(strata)))
    return _with_split(
        df, sample_balanced(groups, "group_name", validation_fraction, seed)
    )


def extend_split(
    files: DataFrame,
    previous: DataFrame,
    strata: Sequence[str],
    validation_fraction: float,
    seed: int,
) -> DataFrame:
    """Split like ``split_groups``, but keep each file's ``split`` from ``previous`` and add ``earlier_split``.

    New files inherit their group's existing split. If new links connect both splits, the whole group moves to
    training, since a model has already seen that scene; files never move from training to validation. Entirely
    new groups are sampled to restore each stratum's target fraction, as far as its new unlinked files allow.
    """
    previous_splits = previous.groupBy("filename").agg(
        *exprs("min(split) AS earlier_split")
    )
    files = materialize(files.join(previous_splits.hint("merge"), "filename", "left"))
    aggs = exprs(
        _profile_sql(strata), "bool_and(earlier_split = 'validation') AS is_drawn"
    )
    groups = materialize(files.groupBy("group_name").agg(*aggs))
    new_groups = groups.filter("is_drawn IS NULL")
    assigned_groups = groups.filter("is_drawn IS NOT NULL")
    return _with_split(
        files,
        sample_balanced(
            new_groups, "group_name", validation_fraction, seed, assigned_groups
        ),
    )


def split_counts(files: DataFrame) -> DataFrame:
    """Count files and groups per ``split`` and ``stratum``, with each split's ``share`` of the stratum's files."""
    aggs = exprs("count(*) AS n_files", "count(DISTINCT group_name) AS n_groups")
    share_sql = "n_files / sum(n_files) OVER (PARTITION BY stratum) AS share"
    return files.groupBy("split", "stratum").agg(*aggs).selectExpr("*", share_sql)


def _profile_sql(strata: Sequence[str]) -> str:
    counts = ", ".join(f"count_if(stratum = {quoted(stratum)})" for stratum in strata)
    return f"array({counts}) AS profile"


def _with_split(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = salted_join(df, groups, ["group_name"])
    return joined.selectExpr(
        *df.columns, "IF(is_drawn, 'validation', 'train') AS split"
    )
