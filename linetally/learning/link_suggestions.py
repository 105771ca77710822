"""Link prediction: suggest new values that each key is likely to link to.

Three rates are estimated from existing links, and a suggestion's score is the highest applicable rate:

* ``community``: the fraction of keys in this key's community that link to the value;
* ``mutual``: the graph's reciprocity rate, if the value links to this key;
* ``popular``: the fraction of all keys that link to the value.

Each community's values are ranked once. For a key with out-degree d, the top k new values are within the first
k + d + 1 ranks, so the top-k result is exact while the cost scales only with the number of links.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.graph.communities import propagate_labels
from linetally.graph.links import NumberedGraph, reverse_links
from linetally.operators.counting import count_by_key
from linetally.operators.ordering import add_row_numbers
from linetally.operators.skew import lookup_join
from linetally.session import shuffles_sized_for
from linetally.storage.scratch import Measured, checkpoint, measure

_REASONS = ["community", "mutual", "popular"]
_COMMUNITY, _MUTUAL, _POPULAR = range(len(_REASONS))

# Sentinel ID of the global group that every key belongs to besides its community. Node IDs are never negative.
_EVERYONE = -1
# Added to a group's key count so that a single link in a tiny community does not get an inflated score.
_SMOOTHING = 20
_PLACES_PER_RUN = 10_000


def suggest_links(
    links: DataFrame, per_key: int = 10, iterations: int = 5
) -> DataFrame:
    """Return the most likely new links for each key, as ``[key, place, value, score, reason]``."""
    graph = NumberedGraph.of(links)
    out_degrees = count_by_key(graph.links, "src").withColumnRenamed(
        "cnt", "out_degree"
    )
    with shuffles_sized_for(links.sparkSession, 2 * graph.link_count):
        members = measure(
            out_degrees.join(
                propagate_labels(graph, iterations).withColumnRenamed("node", "src"),
                "src",
            ).select(
                "src",
                "out_degree",
                F.explode(F.array("community", F.lit(_EVERYONE))).alias("group"),
            )
        )
        candidates = _get_popular_group_candidates(
            graph.links, members, per_key
        ).unionByName(_get_reciprocal_candidates(graph.links, members))
    # Each link adds up to four rows: two group candidates, one reciprocal candidate and one to exclude the link itself.
    with shuffles_sized_for(
        links.sparkSession, members.rows * (per_key + 1) + 4 * graph.link_count
    ):
        suggestions = checkpoint(
            _select_top_suggestions(_new_links(candidates, graph.links), per_key)
        )
    return graph.named(suggestions, "value", "key").withColumn(
        "reason", F.lit(_REASONS)[F.col("reason")]
    )


def _select_top_suggestions(new_links: DataFrame, per_key: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("score"), "value")
    )
    return new_links.select(
        "key", rank.alias("place"), "value", "score", "reason"
    ).filter(F.col("place") <= per_key)


def _new_links(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Deduplicate candidates by highest score and exclude existing links, which are unioned in with a null score."""
    return (
        candidates.filter(F.col("src") != F.col("dst"))
        .unionByName(links, allowMissingColumns=True)
        .groupBy(F.col("src").alias("key"), F.col("dst").alias("value"))
        .agg(
            F.max("score").alias("score"),
            F.max_by("reason", "score").alias("reason"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )


def _get_popular_group_candidates(
    links: DataFrame, members: Measured, per_key: int
) -> DataFrame:
    """Return enough top-ranked values from each key's groups to cover its best ``per_key`` new links."""
    link_counts = count_by_key(lookup_join(links, members, ["src"]), "group", "dst")
    ranking = measure(
        add_row_numbers(link_counts, "rank", "group", F.desc("cnt"), "dst")
    )
    group_stats = measure(
        ranking.df.groupBy("group")
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .join(
            count_by_key(members.df, "group").withColumnRenamed("cnt", "size"), "group"
        )
    )
    first_rank = F.col("first")
    last_rank = F.col("last")
    # Explode the rank range in two steps, repartitioning in between to spread high-degree keys across tasks.
    candidate_ranks = (
        lookup_join(members.df, group_stats, ["group"])
        .withColumn(
            "last", F.least(last_rank, first_rank + per_key + F.col("out_degree"))
        )
        .withColumn(
            "first",
            F.explode(F.sequence(first_rank, last_rank, F.lit(_PLACES_PER_RUN))),
        )
        .repartition("src", "first")
        .select(
            "src",
            "size",
            F.explode(
                F.sequence(
                    first_rank, F.least(last_rank, first_rank + _PLACES_PER_RUN - 1)
                )
            ).alias("rank"),
        )
    )
    reason = F.when(F.col("group") == _EVERYONE, _POPULAR).otherwise(_COMMUNITY)
    return lookup_join(candidate_ranks, ranking, ["rank"]).select(
        "src",
        "dst",
        (F.col("cnt") / (F.col("size") + _SMOOTHING)).alias("score"),
        reason.alias("reason"),
    )


def _get_reciprocal_candidates(links: DataFrame, members: Measured) -> DataFrame:
    """Return the nodes that link to each key as candidates, scored by the graph's reciprocity rate."""
    reversed_links = reverse_links(links)
    flagged_links = links.join(
        reversed_links.withColumn("returned", F.lit(True)), ["src", "dst"], "left"
    )
    reciprocity_rate = flagged_links.agg(
        F.try_divide(F.count("returned"), F.count("*"))
    ).first()[0]
    keys = measure(members.df.filter(F.col("group") == _EVERYONE).select("src"))
    return lookup_join(reversed_links, keys, ["src"], "left_semi").withColumns(
        {"score": F.lit(reciprocity_rate).cast("double"), "reason": F.lit(_MUTUAL)}
    )
