"""Exact Jaccard similarity self-join of shingle sets, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending frequency, and similar sets must share a shingle within their prefixes. Sets with
the same size and prefix form a group. Groups are joined on their prefix shingles, a positional filter prunes pairs
with too few shingles remaining in either set, and only the members of the surviving pairs are compared.

Identical sets are deduplicated. Shingles unique to one set are only counted, so near-duplicates that differ only in
those shingles fall into one group. Passages common to many texts sort last and stay out of the prefixes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs
from hearthset.llm.rows import assign_row_ids, deduplicate_by_keys
from hearthset.llm.shingles import (
    sort_shingles_by_frequency,
    prefilter_documents,
    build_shingle_set,
)
from hearthset.operators.graphs import connected_components
from hearthset.operators.joins import find_hot_keys, salted_join, prefilter_by_keys
from hearthset.workspace import materialize, materialize_with_count, temporary

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80


class SimilarPairs(NamedTuple):
    """``members`` holds each row's ``doc_id``, ``n_shingles`` and ``digest``; identical sets share a digest.

    ``links`` holds one row per pair of distinct, similar sets: ``digest``, ``other_digest``, ``n_common``, ``n_union``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, using the same criteria as ``find_similar_groups``.

    A cluster of n near-duplicates yields up to n * (n - 1) / 2 pairs; use ``find_similar_groups`` for membership only.
    """
    doc_stats, sets = _prepare_shingle_sets(docs, shingle_words, percent)
    members = sets.selectExpr("set_id", "size", "n_own", "prefix", "0L AS family")
    prefix_index = _build_prefix_index(members)
    pairs = _expand_to_member_pairs(
        _find_candidate_group_pairs(
            prefix_index, prefix_index.filter(_is_in_index_prefix(percent)), percent
        ),
        members,
    )
    links = _verified(pairs, sets, percent).select(
        "digest", "other_digest", "n_common", "n_union"
    )
    return SimilarPairs(doc_stats.select("doc_id", "n_shingles", "digest"), links)


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two rows match if the Jaccard similarity of their shingle sets is at least ``percent`` percent (inclusive).
    ``component_id`` is the minimum id in the row's connected component, including its own; it is null only if all
    those ids are null. Texts are not truncated. Null and empty texts match nothing, not even each other. Duplicate
    rows are preserved, extra columns are ignored, and empty input gives empty output.

    To avoid expanding a large cluster of near-duplicates into all its pairs, each set is first compared with two
    hub sets. The join then pairs only groups from different components, since any other edge would be redundant.
    """
    doc_stats, sets = _prepare_shingle_sets(docs, shingle_words, percent)
    members = sets.selectExpr(
        "set_id", "digest", "size", "n_own", "prefix", "set_id AS family"
    )
    members = _merged(members, _verified(_find_hub_pairs(members), sets, percent))
    members = _merged(
        members,
        _verified(find_cross_component_candidates(members, percent), sets, percent),
    )
    candidate_docs = doc_stats.filter("may_link")
    min_ids = candidate_docs.groupBy("digest").agg(F.min("doc_id").alias("least_id"))
    min_ids = materialize(
        min_ids.join(members.select("digest", "family"), "digest", "left")
    )
    clustered = min_ids.filter("family IS NOT NULL")
    component_min_ids = clustered.groupBy("family").agg(
        F.min("least_id").alias("least_id")
    )
    digest_labels = salted_join(
        clustered.drop("least_id"), component_min_ids, ["family"]
    ).unionByName(min_ids.filter("family IS NULL"))
    labeled_docs = salted_join(candidate_docs, digest_labels, ["digest"]).selectExpr(
        "doc_id", "n_shingles", "least_id AS component_id"
    )
    return labeled_docs.union(
        doc_stats.filter("NOT may_link").select("doc_id", "n_shingles", "doc_id")
    )


def find_cross_component_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Return the (``set_id``, ``other_id``) pairs from different components whose groups pass the filters.

    For each shingle, groups in the largest component are joined only with groups outside it, never with each other.
    """
    prefix_index = _build_prefix_index(members)
    hot_keys = find_hot_keys(prefix_index, ["shingle"])
    component_sizes = prefix_index.groupBy("shingle", "family").count()
    largest = component_sizes.groupBy("shingle").agg(
        *exprs("max((count, family)).family AS largest", "count(*) AS n")
    )
    prefix_index = materialize(
        salted_join(
            prefix_index, largest.filter("n > 1").drop("n"), ["shingle"], hot=hot_keys
        )
    )
    in_largest = prefix_index.filter("family = largest")
    outside_largest = prefix_index.filter("family != largest")
    group_pairs = _find_candidate_group_pairs(
        prefix_index, outside_largest.filter(_is_in_index_prefix(percent)), percent
    )
    group_pairs = group_pairs.union(
        _find_candidate_group_pairs(
            in_largest.filter(_is_in_index_prefix(percent)), outside_largest, percent
        )
    )
    return _expand_to_member_pairs(
        group_pairs.filter("family != other_family"), members
    )


def _prepare_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``prefilter_documents`` output, and one row per distinct set with a shared shingle in its prefix.

    Each set has a ``set_id``, ``digest`` and ``size``, the count ``n_own`` of shingles unique to it, its ``shared``
    shingles by ascending frequency, and the shared shingles that fall within its ``prefix``.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and the similarity is 1 to 100 percent"
        )
    doc_stats = prefilter_documents(docs, shingle_words, percent)
    min_row = F.expr("min((doc_id, text_hash, n_shingles)) AS row")
    representatives = materialize(
        doc_stats.filter("may_link").groupBy("digest").agg(min_row).select("row.*")
    )
    n_sets, n_hashes = representatives.selectExpr(
        "count(*)", "coalesce(sum(n_shingles), 0)"
    ).first()
    texts = deduplicate_by_keys(
        prefilter_by_keys(
            docs.select("doc_id", "text"), representatives, ["doc_id"], n_sets
        ),
        representatives,
        n_sets,
    )
    prefix_size = f"int(size(shared) - ({percent} * size + 99) div 100 + 1)"
    with temporary(
        texts.select(build_shingle_set("text", shingle_words).alias("set")).select(
            "set.*"
        )
    ) as sets:
        prefixed = (
            sort_shingles_by_frequency(sets, n_hashes)
            .filter(f"{prefix_size} > 0")
            .selectExpr(
                "*",
                "size - size(shared) AS n_own",
                f"slice(shared, 1, {prefix_size}) AS prefix",
            )
        )
        return doc_stats, assign_row_ids(prefixed)[0].withColumnRenamed(
            "row_id", "set_id"
        )


def _with_group_key(members: DataFrame) -> DataFrame:
    """Add a hashed ``group`` key. Colliding groups are expanded together, so no pair is lost."""
    return members.withColumn("group", F.xxhash64("family", "size", "prefix"))


def _build_prefix_index(members: DataFrame) -> DataFrame:
    """Return one row per group and prefix ``shingle``, with the number of shingles from that position onward."""
    groups = _with_group_key(
        members.select("family", "size", "n_own", "prefix").distinct()
    )
    entries = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return materialize(
        entries.selectExpr(
            "shingle", "group", "family", "size", "size - n_own - place AS n_left"
        )
    )


def _is_in_index_prefix(percent: int) -> str:
    """Return the predicate for the equal-size prefix, which holds the smaller similar set's first common shingle."""
    return f"{100 + percent} * n_left >= {2 * percent} * size"


def _find_candidate_group_pairs(
    prefix_index: DataFrame, others: DataFrame, percent: int
) -> DataFrame:
    """Join groups on a shared shingle and apply the positional filter, which also acts as a length filter."""
    renamed = others.selectExpr(
        "shingle",
        *(f"{name} AS other_{name}" for name in ("group", "family", "size", "n_left")),
    )
    positional_filter = f"{100 + percent} * least(n_left, other_n_left) >= {percent} * (size + other_size)"
    group_pairs = salted_join(prefix_index, renamed, ["shingle"]).filter(
        positional_filter
    )
    return group_pairs.select("group", "family", "other_group", "other_family")


def _expand_to_member_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into distinct pairs of their members."""
    pairs = group_pairs.selectExpr(
        "least(group, other_group) AS group",
        "greatest(group, other_group) AS other_group",
    )
    grouped = materialize(_with_group_key(members).select("group", "set_id"))
    hot_keys = find_hot_keys(grouped, ["group"])
    left_expanded = salted_join(grouped, pairs.distinct(), ["group"], hot=hot_keys)
    member_pairs = salted_join(
        grouped.toDF("other_group", "other_id"),
        left_expanded,
        ["other_group"],
        hot=hot_keys,
    )
    return member_pairs.filter("group != other_group OR set_id < other_id").select(
        "set_id", "other_id"
    )


def _find_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each set with its hubs: the sets in which its first and last prefix shingles appear earliest.

    Hubs have the fewest rare shingles, so they tend to be the originals from which the other texts were derived.
    """
    entries = members.select(
        "set_id", "n_own", F.posexplode("prefix").alias("place", "shingle")
    )
    hubs = entries.groupBy("shingle").agg(
        F.expr("min((n_own + place AS place, set_id)).set_id AS other_id")
    )
    prefix_ends = members.selectExpr(
        "set_id", "explode(array(prefix[0], element_at(prefix, -1))) AS shingle"
    )
    pairs = salted_join(prefix_ends, hubs, ["shingle"]).filter("set_id != other_id")
    return pairs.selectExpr(
        "least(set_id, other_id) AS set_id", "greatest(set_id, other_id) AS other_id"
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold, with their intersection and union sizes."""
    pairs, n_pairs = materialize_with_count(pairs)
    columns = ["digest", "size", "shared"]
    left_sets = sets.select("set_id", *columns)
    right_sets = left_sets.toDF("other_id", *(f"other_{name}" for name in columns))
    enriched = pairs
    for side, join_key in ((left_sets, ["set_id"]), (right_sets, ["other_id"])):
        enriched = salted_join(
            enriched,
            prefilter_by_keys(side, pairs, join_key, n_pairs).hint("merge"),
            join_key,
            hot=find_hot_keys(pairs, join_key),
        )
    # Exploding a single-element array stops the optimizer from recomputing the intersection in the filter below.
    n_common = F.expr(
        "explode(array(bigint(size(array_intersect(shared, other_shared))))) AS n_common"
    )
    overlaps = enriched.select("*", n_common).selectExpr(
        "*", "size + other_size - n_common AS n_union"
    )
    return overlaps.filter(f"100 * n_common >= {percent} * n_union").drop(
        "shared", "other_shared"
    )


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``members`` with the components connected by ``links`` merged under one ``family`` label."""
    links, n_links = materialize_with_count(links.select("set_id", "other_id"))
    if n_links == 0:
        return members
    components = members.select("set_id", "family")
    edges = salted_join(links, components.toDF("set_id", "origin"), ["set_id"])
    edges = salted_join(
        edges,
        components.toDF("other_id", "node"),
        ["other_id"],
        hot=find_hot_keys(links, ["other_id"]),
    )
    joined = salted_join(
        members,
        connected_components(edges).selectExpr("node AS family", "least_node"),
        ["family"],
        "left",
    )
    return materialize(
        joined.withColumn("family", F.coalesce("least_node", "family")).drop(
            "least_node"
        )
    )
