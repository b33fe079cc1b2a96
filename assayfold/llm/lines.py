"""Corpus-wide removal of exact and near-duplicate lines using built-in DataFrame operations.

Each line gets a MinHash signature of its character shingles. Distinct lines that share an LSH band
become candidate pairs, which are verified by exact Jaccard similarity. Union-find groups verified
pairs into connected components, and only the first line of each component is kept.

Connecting a cluster of n variants takes O(n) edges, not O(n^2). Each line is therefore compared
first with a single leader, the most frequent line in its buckets. Later stages handle only the
candidates that remain unconnected.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayfold.llm.documents import (
    hint_shuffle_hash,
    unique_column_name,
    join_document_results,
)
from assayfold.llm.prefix_join import find_similarity_edges, is_similar
from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.union_find import find_component_roots, compress_paths, map_to_roots
from assayfold.runtime import filter_without_pushdown, materialize, get_parallelism

# Shingles are sliced from UTF-32, whose fixed width allows constant-time character access.
_CHAR_BYTES = 4

# Hash several shingles per row to avoid an aggregation lookup for each shingle.
_SHINGLES_PER_ROW = 16

# A band is skewed if it repeats in a 1-in-N sample of lines. The most skewed bands are broadcast.
_LINE_SAMPLING_INTERVAL = 128
_MAX_SKEWED_BANDS = 2**16

BITMAP_COLUMNS = [f"word_{i}" for i in range(32)]

_SPACES = " \t\v\f\r"

_ANSI_ENABLED_CONF = "spark.sql.ansi.enabled"


@dataclass(frozen=True)
class LineMatching:
    """Similarity threshold and MinHash LSH settings for line deduplication.

    The signature has ``groups`` groups of ``band_rows + 1`` MinHash values. Each band is a group
    with one value left out, which needs far fewer hashes than disjoint bands. Candidates must share
    a band and at least ``agreement`` values overall. With the defaults, the false negative rate is
    0.11% at the threshold and below 0.001% at a similarity of 0.9 or more.

    ``block_lines`` limits both sides of a block of signature or bitmap comparisons. It never drops
    candidates: lines that don't fit these blocks fall back to an exact prefix join.
    """

    shingle_chars: int = 9
    percent: int = 80
    groups: int = 4
    band_rows: int = 3
    seed: int = 0
    agreement: int = 6
    block_lines: int = 2048

    def __post_init__(self) -> None:
        if self.agreement > len(self.factors()):
            raise ValueError(
                f"a signature has fewer than {self.agreement} minima to agree in"
            )

    def factors(self) -> list[int]:
        """Return one odd multiplier per MinHash value, each permuting hashes modulo 2**32."""
        rng = random.Random(self.seed)
        n_hashes = self.groups * (self.band_rows + 1)
        return [rng.randrange(2**30 + 1, 2**31, 2) for _ in range(n_hashes)]

    def minima(self) -> list[str]:
        """Return the names of the MinHash signature columns."""
        return [f"minimum_{i}" for i in range(len(self.factors()))]

    def bands(self, minhashes: list[Column]) -> list[tuple[Column, ...]]:
        """Return the MinHash columns that make up each LSH band."""
        groups = itertools.batched(minhashes, self.band_rows + 1)
        return [
            band
            for group in groups
            for band in itertools.combinations(group, self.band_rows)
        ]

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Replace each ``line`` with its MinHash signature and a 96-bit hash (``high``, ``low``).

        Identical lines within a document are deduplicated, keeping the lowest ``number``.
        """
        return _compute_minhash_signatures(lines, self)

    def shared_postings(
        self, signatures: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Pair each ``key`` with the ``leader`` (lowest key) of every LSH bucket it shares."""
        return _find_shared_postings(signatures, self, scratch)

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose ``line_a`` and ``line_b`` meet the Jaccard similarity threshold.

        ``total_size`` is the sum of the two lines' distinct shingle counts.
        """
        shingle_arrays = (
            _hash_line_shingles(F.col(f"line_{side}"), self.shingle_chars)
            for side in "ab"
        )
        meets_threshold = is_similar(
            F.col("common"), F.col("total_size"), F.lit(0), self.percent
        )
        return filter_without_pushdown(
            pairs.withColumn("common", F.size(F.array_intersect(*shingle_arrays))),
            meets_threshold,
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Return each ``key`` with its distinct shingle count (``size``) and parity bitmap."""
        shingles = F.array_distinct(
            _hash_line_shingles(F.col("line"), self.shingle_chars)
        )
        bit_exprs = (
            f"(shingle >>> 6) & {len(BITMAP_COLUMNS) - 1} word",
            "1L << int(shingle & 63) bit",
        )
        word_aggs = [
            f"bit_xor(if(word = {i}, bit, 0)) {name}"
            for i, name in enumerate(BITMAP_COLUMNS)
        ]
        # Aggregate by bitmap word first so each shingle updates one word instead of all of them.
        # An inner explode would recompute the shingles just to check that the array is non-empty.
        return (
            lines.select("key", shingles.alias("shingles"))
            .select("key", F.explode_outer("shingles").alias("shingle"))
            .selectExpr("key", *bit_exprs)
            .groupBy("key", "word")
            .agg(F.count("*").alias("size"), F.bit_xor("bit").alias("bit"))
            .groupBy("key")
            .agg(F.sum("size").alias("size"), *map(F.expr, word_aggs))
        )


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching(), counts: bool = False
) -> DataFrame:
    """Remove duplicate lines from ``text``; with ``counts``, add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are lowercased and trimmed for comparison. Each connected
    component of similar lines keeps the one with the smallest ``doc_id`` and line number. Lines
    shorter than a shingle match only exact duplicates, and blank lines are always kept.

    A null text stays null and has zero lines; a text with all lines removed becomes empty.
    Duplicate rows are treated as one document and produce identical output. Rows with a null id
    are excluded from deduplication and returned unchanged.
    """
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    with ScratchDirectory(docs.sparkSession, "lines") as scratch:
        signatures = scratch.table(
            _deduplicate_signatures(
                matching.signatures(_explode_lines(texts)), matching
            )
        )
        postings = scratch.table(matching.shared_postings(signatures, scratch))
        postings = scratch.table(
            _prune_postings(postings, signatures, matching, scratch)
        )
        locations = signatures.select("key", "doc_id", "number")
        candidates = locations.join(
            hint_shuffle_hash(postings.select("key").distinct()), "key"
        )
        lines = scratch.table(_fetch_line_text(texts, candidates))
        roots = find_component_roots(
            _find_similar_lines(lines, postings, matching, scratch), scratch
        )
        retained_lines = materialize(
            locations.join(
                hint_shuffle_hash(_find_duplicate_keys(lines, roots)),
                "key",
                "left_anti",
            )
            .groupBy("doc_id")
            .agg(F.collect_list("number").alias("numbers")),
            "kept-lines",
        )
    return _rebuild_documents(docs, retained_lines, counts)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_SPACES)) == ""


def _normalize_line(line: Column) -> Column:
    # Right-trimming indexes every character of the line, so only do it when needed.
    has_trailing_space = F.greatest(*(line.endswith(space) for space in _SPACES))
    spaces = F.lit(_SPACES)
    return F.lower(
        F.when(has_trailing_space, F.btrim(line, spaces)).otherwise(
            F.ltrim(line, spaces)
        )
    )


def _last_shingle_start(utf32_line: Column, shingle_chars: int) -> Column:
    return F.greatest(
        F.octet_length(utf32_line) - (_CHAR_BYTES * shingle_chars - 1), F.lit(1)
    )


def _shingle_hash(utf32_line: Column, start: Column, shingle_chars: int) -> Column:
    return F.xxhash64(F.substring(utf32_line, start, _CHAR_BYTES * shingle_chars))


def _hash_line_shingles(line: Column, shingle_chars: int) -> Column:
    """Return the 64-bit hashes of a line's shingles, including duplicates.

    Binding the line to a lambda argument encodes it once; a column would be copied per shingle.
    """

    def hash_shingles(utf32_line: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(utf32_line, shingle_chars), F.lit(_CHAR_BYTES)
        )
        return F.transform(
            starts, lambda start: _shingle_hash(utf32_line, start, shingle_chars)
        )

    return F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, normalised for comparison."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(~_is_blank(F.col("line"))).withColumn(
        "line", _normalize_line(F.col("line"))
    )


@contextmanager
def _allow_integer_overflow(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode so that integer arithmetic wraps on overflow.

    Only columns added to a DataFrame inside the block are affected, and they keep this behaviour
    regardless of when they are evaluated.
    """
    previous_value = spark.conf.get(_ANSI_ENABLED_CONF)
    spark.conf.set(_ANSI_ENABLED_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_ENABLED_CONF, previous_value)


def _compute_minhash_signatures(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Compute MinHash signatures map-side so that neither text nor shingles are shuffled."""
    line = F.col("line")
    utf32_line = F.col("wide")
    shingle_chars = matching.shingle_chars
    # A generator evaluates these once per line; plain columns would move into the explode loop.
    line_fields = F.array(
        F.struct(F.xxhash64(line), F.hash(line), F.encode(line, "UTF-32"))
    )
    stride = _CHAR_BYTES * _SHINGLES_PER_ROW
    shingle_batches = (
        lines.select(
            "doc_id", "number", F.inline(line_fields).alias("high", "low", "wide")
        )
        .withColumn("last", _last_shingle_start(utf32_line, shingle_chars))
        .withColumn("start", F.explode(F.sequence(F.lit(1), "last", F.lit(stride))))
    )
    # Pad a line's final batch by repeating its last shingle, which leaves the signature unchanged.
    starts = [
        F.least(F.col("start") + offset, "last")
        for offset in range(0, stride, _CHAR_BYTES)
    ]
    hashes = (
        F.shiftright(_shingle_hash(utf32_line, start, shingle_chars), 32).cast("int")
        for start in starts
    )
    # Flip the sign bit so that the signed products sort in unsigned order.
    shingle_cols = {
        f"shingle_{i}": hash_col.bitwiseXOR(-(2**31))
        for i, hash_col in enumerate(hashes)
    }
    minhash_aggs = [
        F.expr(
            f"min(least({', '.join(f'{shingle} * {factor}' for shingle in shingle_cols)})) {name}"
        )
        for name, factor in zip(matching.minima(), matching.factors())
    ]
    # An overflow check costs several times as much as the multiplication itself.
    with _allow_integer_overflow(lines.sparkSession):
        by_line = shingle_batches.withColumns(shingle_cols).groupBy(
            "doc_id", "high", "low"
        )
        return by_line.agg(F.min("number").alias("number"), *minhash_aggs)


def _deduplicate_signatures(signatures: DataFrame, matching: LineMatching) -> DataFrame:
    """Keep each line's first occurrence and assign a unique ``key``, lower for frequent lines."""
    # Aggregating a struct or array here would make Spark sort on both sides of the shuffle.
    min_aggs = [F.min(name).alias(name) for name in ("doc_id", *matching.minima())]
    key = F.monotonically_increasing_id() - F.shiftleft(F.floor(F.log2("copies")), 57)
    return (
        signatures.groupBy("high", "low")
        .agg(
            *min_aggs,
            F.min_by("number", "doc_id").alias("number"),
            F.count("*").alias("copies"),
        )
        .sortWithinPartitions("high", "low")
        .select(key.alias("key"), "doc_id", "number", *matching.minima())
    )


def _find_shared_postings(
    signatures: DataFrame, matching: LineMatching, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(key, leader)`` postings for LSH buckets that contain more than one line.

    Each posting is shuffled once by band, except in skewed buckets, which are too large for one
    task and find their leaders by aggregation. Skew is detected from a sample, which only affects
    the execution path; both paths produce the same rows.
    """
    minhashes = [F.col(name) for name in matching.minima()]
    band = F.explode(
        F.array(*(F.xxhash64(*band_cols) for band_cols in matching.bands(minhashes)))
    ).alias("band")
    sample = signatures.filter(F.xxhash64("key") % _LINE_SAMPLING_INTERVAL == 0).select(
        band
    )
    repeated_bands = sample.groupBy("band").count().filter(F.col("count") > 1)
    skewed_bands = F.broadcast(
        scratch.table(repeated_bands.orderBy(F.desc("count")).limit(_MAX_SKEWED_BANDS))
    )

    postings = signatures.select("key", band)
    band_window = Window.partitionBy("band")
    key_bounds = {
        "leader": F.min("key").over(band_window),
        "last": F.max("key").over(band_window),
    }
    regular_postings = (
        postings.join(skewed_bands, "band", "anti")
        .withColumns(key_bounds)
        .filter("leader != last")
    )
    skewed_postings = scratch.table(postings.join(skewed_bands, "band", "semi"))
    leaders = F.broadcast(
        skewed_postings.groupBy("band").agg(F.min("key").alias("leader"))
    )
    skewed_postings = skewed_postings.join(leaders, "band")
    return (
        regular_postings.select("key", "leader")
        .union(skewed_postings.select("key", "leader"))
        .distinct()
    )


def _prune_postings(
    postings: DataFrame,
    signatures: DataFrame,
    matching: LineMatching,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Keep lines sharing enough MinHash values with another under their leader; reassign leaders.

    Common shingles cause band collisions between unrelated lines, increasingly so in larger
    corpora, and pruning avoids fetching their text. Groups over ``block_lines`` are not pruned.
    """
    members = scratch.table(
        postings.join(scratch.table(postings.groupBy("leader").count()), "leader")
        .hint("shuffle_hash")
        .join(signatures.select("key", *matching.minima()), "key")
    )
    members = _mark_non_nullable(members, matching.minima())
    fits_in_block = F.col("count") <= matching.block_lines
    match_exprs = (f"int(a.{name} = b.{name})" for name in matching.minima())
    has_enough_matches = F.expr(" + ".join(match_exprs)) >= matching.agreement
    a, b = (members.filter(fits_in_block).alias(side) for side in "ab")
    matched = a.join(
        b, F.expr("a.leader = b.leader and a.key != b.key") & has_enough_matches, "semi"
    )
    pruned_postings = matched.select(
        "key", F.min("key").over(Window.partitionBy("leader")).alias("leader")
    )
    return pruned_postings.union(members.filter(~fits_in_block).select("key", "leader"))


def _mark_non_nullable(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mark stored columns as non-nullable to avoid null checks in a join's inner loop."""
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def _fetch_line_text(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the normalised ``line`` text to each row of ``locations(key, doc_id, number)``."""
    locations_by_doc = locations.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "number")).alias("places")
    )
    location_cols = ["key", "doc_id", "number"]
    # The last explode extracts the line first, so the aggregation doesn't sort whole documents.
    return (
        texts.join(hint_shuffle_hash(locations_by_doc), "doc_id")
        .select(
            "doc_id", "places", F.explode(F.array(F.split("text", "\n"))).alias("lines")
        )
        .select("doc_id", "lines", F.inline("places"))
        .select(
            *location_cols, F.explode(F.array(F.get("lines", "number"))).alias("line")
        )
        .groupBy(*location_cols)
        .agg(_normalize_line(F.max("line")).alias("line"))
    )


def _find_similar_lines(
    lines: DataFrame,
    postings: DataFrame,
    matching: LineMatching,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return verified edges ``(a, b)`` connecting the keys of all similar lines sharing a band."""
    lines = lines.select("key", "line")
    repartitioned = lines.repartition(get_parallelism(lines.sparkSession), "key")
    bitmaps = scratch.table(matching.bitmaps(repartitioned))
    leader_pairs = (
        postings.filter("key != leader")
        .groupBy("key")
        .agg(F.min("leader").alias("leader"))
    )
    leader_pairs = (
        bitmaps.join(leader_pairs, "key")
        .alias("a")
        .join(bitmaps.alias("b"), F.expr("a.leader = b.key"))
    )
    leader_pairs = _filter_pairs_by_bitmap(leader_pairs, matching)
    parent_edges = scratch.table(
        _verified(leader_pairs, lines, matching).toDF("child", "root")
    )
    clusters = compress_paths(parent_edges, scratch)
    edges = clusters.toDF("a", "b")

    unresolved = scratch.table(_find_unresolved_hubs(postings, clusters, scratch))
    fits_in_block = F.col("n_outside") <= matching.block_lines
    if not (block_candidates := unresolved.filter(fits_in_block)).isEmpty():
        pairs = _join_hub_nonmembers(
            scratch.table(block_candidates.join(bitmaps, "key")), matching
        )
        pairs = scratch.table(_filter_pairs_by_bitmap(pairs, matching).distinct())
        edges = edges.union(_verified(pairs, lines, matching))
    if not (prefix_candidates := unresolved.filter(~fits_in_block)).isEmpty():
        tokens = F.array_distinct(
            _hash_line_shingles(F.col("line"), matching.shingle_chars)
        )
        token_sets = (
            lines.join(prefix_candidates, "key", "semi")
            .select("key", tokens)
            .toDF("id", "tokens")
        )
        edges = edges.union(
            find_similarity_edges(token_sets, matching.percent, scratch)
        )
    return edges


def _verified(pairs: DataFrame, lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Keep the ``pairs(a, b, total_size)`` whose exact Jaccard similarity meets the threshold."""
    for side in "ba":
        pairs = pairs.join(lines.toDF(side, f"line_{side}"), side)
    repartitioned = pairs.repartition(get_parallelism(pairs.sparkSession), "a", "b")
    return matching.similar(repartitioned).select("a", "b")


def _find_unresolved_hubs(
    postings: DataFrame, clusters: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Merge buckets by their leader's cluster (``hub``) and return hubs that span several clusters.

    Each row is a line with its cluster root (``family``), the hub's size (``n_lines``) and the
    number of the hub's lines that belong to other clusters (``n_outside``).
    """
    members = postings.select(
        "key", F.col("key").alias("family"), F.col("leader").alias("hub")
    )
    members = map_to_roots(map_to_roots(members, "family", clusters), "hub", clusters)
    members = scratch.table(members.distinct())
    hub_sizes = members.groupBy("hub").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.expr("family != hub")).alias("n_outside"),
    )
    return members.join(scratch.table(hub_sizes.filter("n_outside > 0")), "hub")


def _join_hub_nonmembers(hub_lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Join a hub's few lines from other clusters (``a``) to each block of its lines (``b``)."""
    hub_lines = _mark_non_nullable(hub_lines, ["size", *BITMAP_COLUMNS])
    n_blocks = F.ceil(F.col("n_lines") / matching.block_lines)
    blocks = hub_lines.withColumn("block", F.pmod(F.xxhash64("key"), n_blocks))
    nonmembers = hub_lines.filter("family != hub").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return (
        nonmembers.alias("a")
        .join(blocks.alias("b"), ["hub", "block"])
        .filter("a.family != b.family and (b.family = hub or a.key < b.key)")
    )


def _filter_pairs_by_bitmap(pairs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``(a, b, total_size)``, higher key first, for pairs that pass the bitmap filter.

    Each differing bit implies at least one shingle found in only one of the two lines, so the
    filter has no false negatives.
    """
    hamming_terms = (f"bit_count(a.{word} ^ b.{word})" for word in BITMAP_COLUMNS)
    max_overlap = F.expr(f"(a.size + b.size - ({' + '.join(hamming_terms)})) div 2")
    may_match = is_similar(
        max_overlap, F.col("a.size"), F.col("b.size"), matching.percent
    )
    # Skip overflow checks: sums of bit counts cannot overflow, and this runs for every block pair.
    with _allow_integer_overflow(pairs.sparkSession):
        candidates = pairs.filter(may_match)
    return candidates.selectExpr(
        "greatest(a.key, b.key) a",
        "least(a.key, b.key) b",
        "a.size + b.size total_size",
    )


def _find_duplicate_keys(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``key`` of every line except the first in each connected component."""
    location = F.struct("doc_id", "number").alias("place")
    members = map_to_roots(
        lines.select("key", location, F.col("key").alias("root")), "root", roots
    )
    canonical_keys = members.groupBy("root").agg(F.min_by("key", "place").alias("key"))
    return lines.select("key").join(canonical_keys, "key", "left_anti")


def _rebuild_documents(
    docs: DataFrame, retained_lines: DataFrame, counts: bool
) -> DataFrame:
    temp_cols = unique_column_name(docs, "lines"), unique_column_name(docs, "numbers")
    lines, line_numbers = map(F.col, temp_cols)
    split_docs = join_document_results(
        docs,
        retained_lines,
        lambda result: dict(zip(temp_cols, [F.split("text", "\n"), result["numbers"]])),
    )
    exempt_numbers = F.transform(
        lines, lambda line, i: F.when(_is_blank(line) | F.col("doc_id").isNull(), i)
    )
    valid_numbers = F.filter(
        F.coalesce(line_numbers, F.array()), lambda i: i < F.array_size(lines)
    )
    retained_numbers = F.sort_array(
        F.array_union(valid_numbers, F.array_compact(exempt_numbers))
    )
    columns = {
        "text": F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")
    }
    if counts:
        columns["n_lines"] = F.zeroifnull(F.array_size(lines)).cast("long")
        columns["n_removed"] = columns["n_lines"] - F.zeroifnull(
            F.array_size(line_numbers)
        )
    return (
        split_docs.withColumn(temp_cols[1], retained_numbers)
        .withColumns(columns)
        .drop(*temp_cols)
    )
