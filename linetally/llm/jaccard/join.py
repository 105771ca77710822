"""Cluster near-duplicate documents as connected components of the similarity graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.graph.links import to_undirected
from linetally.llm.jaccard.components import find_connected_components
from linetally.llm.jaccard.sets import build_indexed_sets
from linetally.llm.jaccard.signatures import PrefixScheme
from linetally.llm.support.columns import sanitize_text, unique_column_name
from linetally.llm.support.tasks import settle
from linetally.operators.skew import (
    SALT,
    find_hot_keys,
    replicate_hot_keys,
    salt_hot_keys,
    salted_join,
)
from linetally.session import get_hot_key_threshold

# A pair carries both token sets during verification, so it counts as this many ordinary rows for skew detection.
_ROWS_PER_PAIR = 50


def cluster_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Return ``[doc_id, digest, n_shingles, component_id, representative]`` for each row of ``docs``.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and converted to a set of shingles of ``shingle_size``
    words; a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``scheme.percent`` percent. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is the cluster's ``representative``. ``digest`` is the SHA-256 of the text.

    A null or blank text has an empty set and forms a singleton cluster. Rows with duplicate ``doc_id`` values are
    compared by text like any others, and a cluster's ID is null only if all its ``doc_id`` values are null. Other
    columns are ignored. Identical texts are deduplicated before the join, so the number of copies does not affect it.
    """
    hashed_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        _text_digest().alias("digest"),
        sanitize_text("text").alias("text"),
    )
    unique_texts = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.any_value("text").alias("text")
    )
    sets = build_indexed_sets(unique_texts, shingle_size, scheme)
    nodes = sets.select("node", "digest", "first_id", "size")

    matched = settle(
        _find_similarity_components(
            sets.filter(F.isnotnull("largest_partner")), scheme.percent
        ).join(nodes, "node")
    )
    leader = F.min_by("node", F.struct(F.isnull("first_id"), "first_id", "digest"))
    clusters = matched.groupBy("component").agg(
        F.min("first_id").alias("class_id"), leader.alias("leader")
    )
    labels = nodes.join(
        salted_join(matched.select("node", "component"), clusters, ["component"]),
        "node",
        "left",
    )

    is_empty = F.col("size") == 0
    is_leader = (F.coalesce("leader", "node") == F.col("node")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("first_id"))
    return salted_join(settle(hashed_docs.drop("text")), labels, ["digest"]).select(
        "doc_id",
        "digest",
        F.col("size").alias("n_shingles"),
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.coalesce("class_id", "first_id"))
        .alias("component_id"),
        (is_empty | is_leader).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Keep each cluster's representative with all its columns, deduplicating rows with the same ID and text."""

    def build_join_key(digest: Column) -> Column:
        return F.concat_ws(":", F.hex(digest), "doc_id")

    key = unique_column_name(docs, "identity")
    representatives = (
        cluster_near_duplicates(docs, shingle_size, scheme)
        .filter("representative")
        .select(build_join_key(F.col("digest")).alias(key))
    )
    return (
        docs.withColumn(key, build_join_key(_text_digest()))
        .join(representatives, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256))


def _find_similarity_components(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``[node, component]`` for sets with at least one match.

    Pairing all sets that share a signature would be quadratic for a large group of near duplicates. Instead, each set
    is first compared with one centre set per signature, which connects most of such a group. Every remaining candidate
    pair is then verified unless its sets are already connected, so no edge that affects the clustering is missed.
    """
    prefixes = sets.drop("tokens")
    edges = _verify_pairs(_generate_centre_pairs(prefixes), sets, threshold_pct)
    components = find_connected_components(edges)
    cross_edges = _verify_pairs(
        _generate_cross_component_pairs(prefixes, components), sets, threshold_pct
    )
    return (
        find_connected_components(edges.union(cross_edges))
        if cross_edges.count()
        else components
    )


def _explode_signatures(prefixes: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Explode each set into one row per signature."""
    return prefixes.select(
        "node",
        "size",
        *extra_cols,
        F.inline(F.arrays_zip("signature", "largest_partner")),
    )


def _generate_centre_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair sets with each signature's centre: the set with the lowest fraction of unmatched tokens before it."""
    entries = _explode_signatures(prefixes)
    centre = F.max_by(
        F.struct(*_alias_as_other("node", "size", "largest_partner")),
        F.struct(_max_partner_size_ratio(), "node"),
    )
    buckets = entries.groupBy("signature").agg(
        centre.alias("centre"), F.count("*").alias("sets")
    )
    centres = buckets.filter(F.col("sets") > 1).select("signature", "centre.*")
    return settle(
        _filter_candidate_pairs(
            salted_join(entries, centres, ["signature"]), "node"
        ).distinct()
    )


def _generate_cross_component_pairs(
    prefixes: DataFrame, components: DataFrame
) -> DataFrame:
    """Generate candidate pairs that share a signature but belong to different components.

    At least one set in each such pair is outside the signature's largest component. A set is pruned from a signature
    bucket if no set size in that bucket is compatible with it. This avoids comparing texts that only share a frequent
    passage.
    """
    labelled = _explode_signatures(
        prefixes.join(components, "node", "left"),
        F.coalesce("component", "node").alias("component"),
    )
    component_stats = labelled.groupBy("signature", "component").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_size"),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.max_by("component", F.struct("sets", "component")).alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_size").alias("most_size"),
        F.count("*").alias("components"),
    )
    multi_component_entries = salted_join(
        labelled, buckets.filter(F.col("components") > 1), ["signature"]
    )
    size_filter = (F.col("least_size") <= F.col("largest_partner")) & (
        F.col("size") <= F.col("most_size")
    )
    candidates = settle(
        multi_component_entries.filter(size_filter).select(*labelled.columns, "largest")
    )
    outside_largest = candidates.filter(F.col("component") != F.col("largest"))
    right_side = outside_largest.select(
        "signature", *_alias_as_other("node", "size", "largest_partner", "component")
    )
    return settle(
        to_undirected(
            _filter_candidate_pairs(
                salted_join(candidates, right_side, ["signature"]), "component"
            )
        )
    )


def _filter_candidate_pairs(joined: DataFrame, id_col: str) -> DataFrame:
    """Return the ``[src, dst]`` pairs that differ in ``id_col`` and pass the size and prefix position filters."""
    candidates = joined.filter(
        (F.col(id_col) != F.col(f"other_{id_col}"))
        & (F.col("other_size") <= F.col("largest_partner"))
        & (F.col("size") <= F.col("other_largest_partner"))
    )
    return candidates.select(
        F.col("other_node").alias("src"), F.col("node").alias("dst")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs
    limit = get_hot_key_threshold(pairs.sparkSession) // _ROWS_PER_PAIR + 1
    for key in ("src", "dst"):
        hot_keys = find_hot_keys(pairs, [key], limit=limit)
        endpoint_sets = sets.select("node", "size", "tokens").toDF(
            key, f"{key}_size", f"{key}_tokens"
        )
        joined = (
            salt_hot_keys(joined, hot_keys, [key])
            .join(replicate_hot_keys(endpoint_sets, hot_keys, [key]), [key, SALT])
            .drop(SALT)
        )
    overlap = F.size(F.array_intersect("src_tokens", "dst_tokens")).cast("bigint")
    is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
        F.col("src_size") + F.col("dst_size")
    )
    return settle(joined.filter(is_similar).select("src", "dst"))


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _max_partner_size_ratio() -> Column:
    return F.col("largest_partner") / F.col("size")
