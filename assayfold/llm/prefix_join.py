"""Exact Jaccard self-join with grouped prefix filtering, using built-in DataFrame operations.

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes.
Sets with the same size and prefix form a group. Candidate group pairs are generated from prefix
tokens and filtered by size and position before being expanded into member pairs for verification
(Bouros, Ge and Mamoulis, 2012).

A cluster of n near-duplicates has O(n^2) similar pairs, but only O(n) are needed to connect it.
Each group is therefore first compared with its most representative candidate (its leader), and the
full join covers only the pairs still unconnected. Sets just outside a cluster pass the positional
filter against many of its members, so a parity bitmap filter (Sandes, Teodoro and Melo, 2020)
prunes those pairs in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.union_find import find_component_roots, map_to_roots

# A token that occurs in n sets adds _UNIQUE / n to each set's rarity score.
_UNIQUE = 2**32

_BITMAP_WORDS = 32


def is_similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Check whether ``overlap`` shared tokens meet the Jaccard threshold, in integer arithmetic."""
    if not 0 < percent <= 100:
        raise ValueError(f"the similarity must be 1 to 100 percent, not {percent}")
    return (
        overlap.cast("long") * (100 + percent)
        >= (size_a.cast("long") + size_b) * percent
    )


def find_similarity_edges(
    token_sets: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return similar pairs ``(a, b)`` with the same connected components as all similar pairs.

    ``token_sets`` has a unique ``id`` and an array of distinct ``tokens``. Empty sets never match.
    """
    members = scratch.table(_build_prefixes(token_sets, percent, scratch))
    if members.isEmpty():
        return members.select("id", "id").toDF("a", "b")
    leader_pairs = _pair_with_leaders(members, percent, scratch)
    leader_edges = scratch.table(_verified(leader_pairs, members, percent))
    components = members.drop("shared").withColumn("component", F.col("id"))
    components = scratch.table(
        map_to_roots(
            components, "component", find_component_roots(leader_edges, scratch)
        )
    )
    group_pairs = scratch.table(
        _find_unconnected_group_pairs(components, percent, scratch)
    )
    return leader_edges.unionByName(
        _verified(
            _expand_group_pairs(group_pairs, components, percent), members, percent
        )
    )


def _build_prefixes(
    token_sets: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Sort each set's tokens by frequency, and compute its prefix and group key.

    A token unique to one set cannot match. It counts towards the set size and prefix length but is
    not stored, and sets whose prefix contains only such tokens are dropped.
    """
    tokens = token_sets.select("id", F.size("tokens").alias("size"), "tokens")
    tokens = tokens.select("id", "size", F.explode_outer("tokens").alias("token"))
    counts = scratch.table(tokens.groupBy("token").count().filter(F.col("count") > 1))
    # Re-encode tokens to sort by frequency: log frequency in the high bits, then 54 hash bits.
    frequency = F.shiftleft(F.floor(F.log2("count") * 8), 54)
    rank = frequency + F.shiftrightunsigned(F.xxhash64("token"), 10)
    bit_columns = {
        "word": F.expr(f"token div 64 % {_BITMAP_WORDS}"),
        "bit": F.expr("1L << token % 64"),
    }
    parities = [
        F.expr(f"bit_xor(if(word = {word}, bit, 0))") for word in range(_BITMAP_WORDS)
    ]
    # The least rare set is the most representative. Squaring the size favours a set over its subsets.
    rarity = (F.col("rarity") + (F.col("size") - F.col("n_shared")) * _UNIQUE) / F.col(
        "size"
    ) ** 2
    sorted_sets = (
        tokens.join(counts.hint("shuffle_hash"), "token")
        .select("id", "size", "count", rank.alias("token"))
        .repartition("id")
        .withColumns(bit_columns)
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list("token")).alias("shared"),
            F.count("*").alias("n_shared"),
            F.sum(F.floor(_UNIQUE / F.col("count"))).alias("rarity"),
            F.array(*parities).alias("bitmap"),
        )
        .withColumn("rarity", rarity)
    )
    prefix_length = (
        F.col("n_shared") - F.ceil(F.col("size").cast("long") * percent / 100) + 1
    )
    return (
        sorted_sets.filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
        .withColumn("group", F.xxhash64("size", "prefix"))
    )


def _aggregate_groups(members: DataFrame, *summary: Column) -> DataFrame:
    return members.groupBy("group", "size", "n_shared", "prefix").agg(*summary)


def _postings(groups: DataFrame) -> DataFrame:
    """Build an inverted index on prefix tokens; ``rest`` counts tokens from that position on."""
    exploded = groups.select("*", F.posexplode("prefix").alias("position", "token"))
    n_remaining = F.col("n_shared") - F.col("position")
    return exploded.withColumn("rest", n_remaining).drop("prefix", "position")


def _passes_positional_filter(other: Column, percent: int) -> Column:
    """Check whether two postings can meet the threshold if this is their first shared token."""
    return is_similar(
        F.least("rest", other["rest"]), F.col("size"), other["size"], percent
    )


def _passes_bitmap_filter(other: Column, percent: int) -> Column:
    """Check the bitmap overlap bound: each differing bit implies a token in only one of the sets."""
    popcounts = F.zip_with(
        "bitmap", other["bitmap"], lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(
        popcounts, F.lit(0), lambda total, count: total + count
    )
    max_overlap = (F.col("n_shared") + other["n_shared"] - hamming_distance) / 2
    return F.coalesce(
        is_similar(max_overlap, F.col("size"), other["size"], percent), F.lit(True)
    )


def _pair_with_leaders(
    members: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Pair each set with its group's most representative candidates, overall and of equal size."""
    groups = scratch.table(
        _aggregate_groups(members, F.min(F.struct("rarity", "id")).alias("typical"))
    )
    postings = _postings(groups).withColumn(
        "scope", F.explode(F.array(F.lit(0), F.col("size")))
    )
    leader = F.min(F.struct("typical", "size", "rest")).alias("leader")
    token_leaders = scratch.table(postings.groupBy("token", "scope").agg(leader))
    group_leaders = scratch.table(
        postings.join(token_leaders, ["token", "scope"])
        .filter(_passes_positional_filter(F.col("leader"), percent))
        .groupBy("group", "scope")
        .agg(F.min("leader.typical")["id"].alias("b"))
    )
    pairs = members.join(group_leaders, "group").select(F.col("id").alias("a"), "b")
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def _find_unconnected_group_pairs(
    components: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the group pairs that pass the filters and are not yet in the same component.

    For each token, groups in its largest component are never joined with each other.
    """
    # A group's component or bitmap is null unless all its members have the same value.
    aggregates = [
        F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in ("component", "bitmap")
    ]
    groups = scratch.table(_aggregate_groups(components, *aggregates))
    postings = _postings(groups)
    unresolved_tokens = scratch.table(
        postings.groupBy("token", "component")
        .agg(F.count("component").alias("n"), F.min("size").alias("size"))
        .groupBy("token")
        .agg(
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
            ((F.count("*") > 1) | (F.min("n") == 0)).alias("open"),
        )
        .filter("open")
    )
    is_outside_largest = F.coalesce(F.col("component") != F.col("largest"), F.lit(True))
    postings = scratch.table(
        postings.join(unresolved_tokens, "token")
        .filter(is_similar(F.col("rest"), F.col("size"), F.col("least_size"), percent))
        .select("token", "group", "rest", is_outside_largest.alias("outside"))
    ).join(groups.drop("prefix"), "group")
    right = postings.select(
        "token", F.struct(*postings.drop("token").columns).alias("other")
    )
    is_canonical_pair = ~F.col("other.outside") | (
        F.col("group") <= F.col("other.group")
    )
    is_unconnected = F.coalesce(
        F.col("component") != F.col("other.component"), F.lit(True)
    )
    return (
        postings.filter("outside")
        .join(right, "token")
        .filter(
            _passes_positional_filter(F.col("other"), percent)
            & is_canonical_pair
            & is_unconnected
        )
        .filter(_passes_bitmap_filter(F.col("other"), percent))
        .select("group", F.col("other.group").alias("group_b"))
        .distinct()
    )


def _expand_group_pairs(
    group_pairs: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Expand group pairs into member pairs, joining per component to skip connected pairs."""
    member_columns = ["id", "size", "n_shared", "bitmap"]
    join_keys = ["group_b", "component_b"]
    right = components.select("group", "component", F.struct(*member_columns)).toDF(
        *join_keys, "other"
    )
    is_canonical_pair = (F.col("group") != F.col("group_b")) | (
        F.col("id") < F.col("other.id")
    )
    return (
        group_pairs.join(right.select(join_keys).distinct(), "group_b")
        .join(components, "group")
        .filter(F.col("component") != F.col("component_b"))
        .join(right, join_keys)
        .filter(is_canonical_pair & _passes_bitmap_filter(F.col("other"), percent))
        .select(F.col("id").alias("a"), F.col("other.id").alias("b"))
    )


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    for side in "ab":
        token_sets = members.select("id", "size", "shared").toDF(
            side, f"size_{side}", f"shared_{side}"
        )
        pairs = pairs.join(token_sets.hint("merge"), side)
    overlap = F.size(F.array_intersect("shared_a", "shared_b"))
    meets_threshold = is_similar(overlap, F.col("size_a"), F.col("size_b"), percent)
    return pairs.filter(meets_threshold).select("a", "b")
