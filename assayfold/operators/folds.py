"""Stratified group k-fold assignment: all rows of a group share the same fold.

Greedily assigning groups to balance the label bins is sequential, so it runs on a summary of
bounded size. A group is assigned individually if it holds a significant share of the rows or is
needed to initialize a fold. All other groups are small enough to be safely hashed into buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.operators.bins import LabelBins, labelled
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.structures import (
    scaffold_key,
    extract_valid_structures,
    with_structure,
)
from assayfold.runtime import constant, materialize
from assayfold.sources.tables import require_columns

# Groups with at least 1/N of the rows are assigned individually, so at most N can qualify by size.
MAX_INDIVIDUAL_GROUPS = 1024
N_BUCKETS = 1024

# To balance its label bins, a fold may exceed the mean fold size by this fraction plus one group.
_SIZE_TOLERANCE = 0.05


def filter_assigned(molecules: DataFrame) -> DataFrame:
    """Keep the molecules with a finite label and an assigned fold."""
    return labelled(molecules).filter(F.isnotnull("fold"))


def assign_group_folds(
    groups: DataFrame, key: str, n_folds: int, seeds: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``seed``, with a ``fold`` from 1 to ``n_folds``.

    ``groups`` has one row per non-null string ``key``, with ``n_molecules`` and ``bin_counts``.
    The folds depend only on these values and the seed, not on row order or partitioning.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    groups = materialize(groups, "groups")
    seeded = groups.withColumn("seed", F.explode(constant(list(seeds), "array<int>")))
    bucket = F.pmod(F.xxhash64("seed", key), F.lit(N_BUCKETS)).cast("int")

    # Without the coalesce, each task's top groups would be collected and merged on the driver.
    by_size = groups.orderBy(F.desc("n_molecules"), key).limit(
        max(MAX_INDIVIDUAL_GROUPS, n_folds)
    )
    largest_groups = by_size.coalesce(1).select(key, "bin_counts").collect()
    n_rows = groups.agg(F.sum("n_molecules")).first()[0]
    individual_groups = {
        name: counts
        for rank, (name, counts) in enumerate(largest_groups)
        if rank < n_folds or sum(counts) * MAX_INDIVIDUAL_GROUPS >= n_rows
    }
    if not individual_groups:
        return seeded.withColumn("fold", F.lit(None).cast("int"))
    group_counts = np.array(list(individual_groups.values()), dtype=float)
    bucket_counts = {
        seed: np.zeros((N_BUCKETS, group_counts.shape[1])) for seed in seeds
    }
    if group_counts.sum() < n_rows:
        bin_sums = [
            F.sum(F.col("bin_counts")[index]) for index in range(group_counts.shape[1])
        ]
        bucketed = seeded.filter(
            ~_is_assigned_individually(key, individual_groups)
        ).groupBy("seed", bucket)
        for seed, index, counts in bucketed.agg(F.array(*bin_sums)).collect():
            bucket_counts[seed][index] = counts

    fold = F.lit(None)
    for seed in seeds:
        assignments = _balance_folds(
            np.vstack([group_counts, bucket_counts[seed]]), n_folds, seed
        )
        group_fold = constant(
            dict(zip(individual_groups, assignments)), "map<string, int>"
        )[F.col(key)]
        bucket_fold = F.get(
            constant(assignments[len(individual_groups) :], "array<int>"), bucket
        )
        seed_fold = F.when(
            _is_assigned_individually(key, individual_groups), group_fold
        ).otherwise(bucket_fold)
        fold = F.when(F.col("seed") == seed, seed_fold).otherwise(fold)
    return seeded.withColumn("fold", fold)


def assign_scaffold_folds(
    molecules: DataFrame, id_column: str, n_folds: int, seed: int
) -> DataFrame:
    """Add ``bin``, ``group_id`` and ``fold`` to labelled rows, keeping each scaffold in one fold.

    ``group_id`` is the minimum ``id_column`` of the scaffold. Rows without a valid structure form
    one additional group.
    """
    require_columns(molecules, "smiles", "pic50")
    keyed = with_structure(labelled(molecules)).withColumn(
        "scaffold", scaffold_key("structure")
    )
    keyed = materialize(keyed.drop("structure"), "scaffolds")
    assigned = _with_folds(
        keyed, LabelBins.fit(keyed), "scaffold", id_column, n_folds, seed
    )
    return assigned.drop("scaffold")


def build_alternative_splits(
    molecules: DataFrame, n_folds: int, seed: int
) -> dict[str, DataFrame]:
    """Build ``random``, ``series`` and ``scaffold`` splits of the labelled valid structures.

    The random split treats each molecule as its own group. Each split is materialized and matches
    the output of :func:`assign_scaffold_folds`, plus the ``structure`` column.
    """
    group_keys = {
        "random": F.col("mol_id").cast("string"),
        "series": fill_null_group("series"),
        "scaffold": scaffold_key("structure"),
    }
    valid = extract_valid_structures(
        labelled(molecules.select("mol_id", "smiles", "pic50", "series"))
    )
    keyed = materialize(valid.withColumns(group_keys), "group-keys")
    bins = LabelBins.fit(keyed)
    return {
        key: materialize(
            _with_folds(keyed, bins, key, "mol_id", n_folds, seed).drop(*group_keys),
            key,
        )
        for key in group_keys
    }


def _with_folds(
    df: DataFrame, bins: LabelBins, key: str, id_column: str, n_folds: int, seed: int
) -> DataFrame:
    binned = bins.assign(df)
    groups = bins.count_groups(binned, key, F.min(id_column).alias("group_id"))
    folds = assign_group_folds(groups, key, n_folds, [seed]).select(
        key, "group_id", "fold"
    )
    return skew_safe_join(binned.drop("fold"), folds, [key])


def assign_series_folds(
    molecules: DataFrame, n_folds: int, seeds: Sequence[int]
) -> DataFrame:
    """Build one stratified split per seed, keeping each series in one fold."""
    bins = LabelBins.fit(molecules)
    series = bins.count_groups(bins.assign(molecules), fill_null_group("series"))
    folds = assign_group_folds(series, "series", n_folds, seeds)
    return folds.select("seed", "series", "n_molecules", "fold")


def assign_incremental_folds(
    existing: DataFrame, additions: DataFrame, n_folds: int, seed: int
) -> DataFrame:
    """Add ``origin`` and ``fold`` to molecules being added to an existing split.

    A molecule inherits the most frequent fold of its ``series`` in ``existing``, with ties going to
    the lowest fold. New series are balanced across folds, keeping each series in one fold.
    """
    combined = existing.select("series", "fold").unionByName(
        additions.select("series"), allowMissingColumns=True
    )
    fold_priority = F.when(F.isnotnull("fold"), F.struct("count", -F.col("fold")))
    series = materialize(
        combined.groupBy("series", "fold")
        .count()
        .groupBy("series")
        .agg(
            F.max_by("fold", fold_priority).alias("fold"),
            F.sum(F.when(F.isnull("fold"), F.col("count"))).alias("n_molecules"),
        )
        .filter(F.col("n_molecules") > 0),
        "growing-series",
    )
    inherited = series.filter(F.isnotnull("fold")).withColumn(
        "origin", F.lit("inherited")
    )
    unassigned = series.filter(F.isnull("fold")).withColumn(
        "bin_counts", F.array("n_molecules")
    )
    new_series = assign_group_folds(unassigned, "series", n_folds, [seed]).withColumn(
        "origin", F.lit("new")
    )
    columns = ["series", "origin", "fold"]
    return skew_safe_join(
        additions,
        inherited.select(columns).union(new_series.select(columns)),
        ["series"],
    )


def _is_assigned_individually(
    key: str, individual_groups: dict[str, list[int]]
) -> Column:
    """Return whether a group sorts at or before the last individually assigned group."""
    last_key, last_counts = next(reversed(individual_groups.items()))
    size = F.col("n_molecules")
    last_size = sum(last_counts)
    return (size > last_size) | ((size == last_size) & (F.col(key) <= last_key))


def _balance_folds(counts: np.ndarray, n_folds: int, seed: int) -> list[int]:
    """Greedily assign a fold to each row of a (group or bucket) by (label bin) count matrix.

    The largest rows initialize one fold each. The rest follow by descending size with seeded
    jitter, each going to the fold with enough capacity where its bins are least represented.
    """
    rng = np.random.default_rng(seed)
    sizes = counts.sum(axis=1)
    bin_shares = counts / np.maximum(counts.sum(axis=0), 1)
    by_size = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    initial = by_size[:n_folds]
    remaining = by_size[n_folds:]
    capacity = sizes.sum() / n_folds * (1 + _SIZE_TOLERANCE) + sizes[remaining].max(
        initial=0
    )

    folds = np.zeros(len(counts), dtype=int)
    folds[initial] = rng.permutation(len(initial))
    fold_sizes = np.zeros(n_folds)
    fold_shares = np.zeros((n_folds, counts.shape[1]))
    fold_sizes[folds[initial]], fold_shares[folds[initial]] = (
        sizes[initial],
        bin_shares[initial],
    )
    for row in remaining[
        np.argsort(-sizes[remaining] * rng.uniform(0.5, 1.5, len(remaining)))
    ]:
        fold = np.where(
            fold_sizes + sizes[row] <= capacity, fold_shares @ bin_shares[row], np.inf
        ).argmin()
        folds[row] = fold
        fold_sizes[fold] += sizes[row]
        fold_shares[fold] += bin_shares[row]
    return (folds + 1).tolist()
