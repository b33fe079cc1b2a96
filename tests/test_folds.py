"""Tests for label binning, stratified group folds and leakage audits."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayfold.jobs.stored_tables import FoldTable
from assayfold.operators.bins import LabelBins
from assayfold.operators.folds import assign_scaffold_folds, assign_series_folds
from assayfold.plans import splits
from assayfold.runtime import create_small_dataframe
from assayfold.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_folds_balanced,
    assert_rows_equal,
    records,
    read_table_records,
)

MOLECULES_SCHEMA = "mol_id bigint, pic50 double, series string, fold int"


def create_labelled_df(spark, labels, series=None):
    rows = [
        {"mol_id": index, "pic50": label, "series": series and series[index]}
        for index, label in enumerate(labels)
    ]
    return create_small_dataframe(spark, rows, MOLECULES_SCHEMA)


def assign_label_bins(spark, labels) -> list[int]:
    df = create_labelled_df(spark, labels)
    return [row.bin for row in LabelBins.fit(df).assign(df).orderBy("mol_id").collect()]


def group_series_members_by_seed(molecules, folds) -> dict[int, list[tuple]]:
    binned = (
        LabelBins.fit(molecules)
        .assign(molecules)
        .fillna({"series": "NONE"})
        .drop("fold")
    )
    members_by_seed = defaultdict(list)
    for row in binned.join(folds, "series").collect():
        members_by_seed[row.seed].append((row.series, row.bin, row.fold))
    return members_by_seed


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([6, 6, 6, 6, 7, 7.5, 8, 8, 9, 10], [0, 0, 0, 0, 1, 2, 3, 3, 5, 6]),
        ([7, 7, 7], [0, 0, 0]),
        ([6, 7, 9], [0, 1, 2]),
        ([8], [0]),
        ([None], []),
    ],
)
def test_label_bins_for_small_inputs(spark, labels, expected):
    assert assign_label_bins(spark, labels) == expected


@pytest.mark.parametrize("seed", range(4))
def test_label_bins_match_pandas_qcut(spark, seed):
    rng = Random(seed)
    labels = [
        max(6, round(rng.gauss(7, 1) * 8) / 8) for _ in range(rng.randint(2, 20) * 10)
    ]
    assert assign_label_bins(spark, labels) == list(
        pd.qcut(labels, 10, labels=False, duplicates="drop")
    )


def test_scaffold_folds_are_grouped_balanced_and_deterministic(spark, data_dir):
    split = splits.scaffold_cv_splits(spark, data_dir)
    assert_rows_equal(
        split.select("mol_id", "bin"),
        records(splits.label_quantile_bins(spark, data_dir).drop("pic50")),
    )
    scaffolds = splits.scaffold_groups(spark, data_dir).select(
        "mol_id", F.col("group_id").alias("scaffold")
    )
    by_scaffold = split.join(scaffolds, "mol_id").groupBy("scaffold")
    groups = by_scaffold.agg(F.collect_set("group_id"), F.min("mol_id"))
    assert all(
        group_ids == [min_mol_id] for _, group_ids, min_mol_id in groups.collect()
    )
    assert_folds_balanced(split.select("group_id", "bin", "fold").collect())
    shuffled = (
        read_table(spark, data_dir, "molecules").drop("fold").repartition(11, "pic50")
    )
    assert_rows_equal(
        assign_scaffold_folds(shuffled, "mol_id", 5, 42).select(split.columns),
        records(split),
    )


def test_fold_assignment_rejects_missing_columns_and_single_fold(spark, small_dir):
    molecules = read_table(spark, small_dir, "molecules")
    for column in ("smiles", "pic50"):
        with pytest.raises(ValueError, match=column):
            assign_scaffold_folds(molecules.drop(column), "mol_id", 5, 42)
    with pytest.raises(ValueError, match="two folds"):
        assign_series_folds(molecules, 1, [42])


def test_seeds_give_different_balanced_splits(spark, medium_dir):
    folds = splits.repeated_series_folds(spark, medium_dir)
    members_by_seed = group_series_members_by_seed(
        read_table(spark, medium_dir, "molecules"), folds
    )
    assert set(members_by_seed) == {42, 43, 44}
    for members in members_by_seed.values():
        assert_folds_balanced(members)
    folds_by_seed = {
        seed: {series: fold for series, _, fold in members}
        for seed, members in members_by_seed.items()
    }
    assert (
        len(
            {
                (fold, folds_by_seed[43][series])
                for series, fold in folds_by_seed[42].items()
            }
        )
        > 20
    )


@pytest.mark.parametrize(
    "weights",
    [
        [1] * 5,
        [9, 7, 5, 3, 2, 1, 1],
        [1] * 6000,
        [3000] + [1] * 6000,
        [1 / n for n in range(1, 4000)],
    ],
    ids=["five", "few", "many", "one-dominant", "long-tail"],
)
def test_folds_are_balanced_for_uniform_and_skewed_group_sizes(spark, weights):
    rng = Random(len(weights))
    series_ids = rng.choices(range(len(weights)), weights, k=12_000)
    labels = [rng.gauss(7 + (number + 1) % 3 / 2, 0.6) for number in series_ids]
    molecules = create_labelled_df(
        spark, labels, [f"sé{number}" for number in series_ids]
    )
    for members in group_series_members_by_seed(
        molecules, assign_series_folds(molecules, 5, [1, 2])
    ).values():
        assert len(members) == len(labels)
        assert_folds_balanced(members)


def test_leak_audit_matches_brute_force(spark, data_dir):
    molecules = read_table_records(data_dir, "molecules")
    cv_rows = [
        row
        for row in molecules
        if brute_force.finite(row["pic50"]) and row["fold"] is not None
    ]
    structures = [brute_force.valid_structure(row["smiles"]) for row in cv_rows]
    keys_by_kind = {
        "compound": list(
            map(brute_force.canonicalize_by_isomorphism(structures).get, structures)
        ),
        "scaffold": list(
            map(
                brute_force.canonicalize_by_isomorphism(
                    structures, brute_force.scaffold
                ).get,
                structures,
            )
        ),
        "series": [row["series"] for row in cv_rows],
    }
    expected = []
    for fold, n_val in Counter(row["fold"] for row in cv_rows).items():
        leaks = {}
        for kind, keys in keys_by_kind.items():
            train_keys = {
                key for key, row in zip(keys, cv_rows) if row["fold"] != fold
            } - {None}
            leaks[f"n_{kind}_leaks"] = sum(
                key in train_keys
                for key, row in zip(keys, cv_rows)
                if row["fold"] == fold
            )
        expected.append(
            {
                "fold": fold,
                "n_val": n_val,
                **leaks,
                "leak_free": not leaks["n_scaffold_leaks"],
            }
        )
    assert_rows_equal(splits.fold_leak_audit(spark, data_dir), expected)


def test_fold_extend_keeps_inherits_or_assigns_folds_and_is_idempotent(
    spark, data_dir, tmp_path
):
    molecules = read_table_records(data_dir, "molecules")
    fold_counts_by_series = defaultdict(Counter)
    for row in molecules:
        row["series"] = "NONE" if row["series"] is None else row["series"]
        if row["fold"] is not None:
            fold_counts_by_series[row["series"]][row["fold"]] += 1
    actual_by_id = {
        row["mol_id"]: row
        for row in records(splits.fold_extend(spark, data_dir, str(tmp_path)))
    }
    assert len(actual_by_id) == len(molecules)
    for row in molecules:
        _, origin, known_fold, fold = actual_by_id[row["mol_id"]].values()
        fold_counts = fold_counts_by_series[row["series"]]
        if row["fold"] is not None:
            assert (origin, known_fold, fold) == ("kept", row["fold"], row["fold"])
        elif fold_counts:
            most_frequent = max(sorted(fold_counts), key=fold_counts.get)
            assert (origin, known_fold, fold) == (
                "inherited",
                most_frequent,
                most_frequent,
            )
        else:
            assert (origin, known_fold) == ("new", None) and 1 <= fold <= 5
    files_before_rerun = set(tmp_path.rglob("*"))
    assert_rows_equal(
        splits.fold_extend(spark, data_dir, str(tmp_path)), actual_by_id.values()
    )
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_merge_balances_new_series_and_later_members_inherit_their_fold(
    spark, tmp_path
):
    table = FoldTable(spark, str(tmp_path))
    series = [f"s{i % 1500}" for i in range(4000)]
    table.merge(create_labelled_df(spark, [None] * 3000, series))
    assert set(Counter(row.fold for row in table.read().collect()).values()) <= set(
        range(590, 611)
    )
    table.merge(create_labelled_df(spark, [None] * 4000, series))
    rows = table.read().collect()
    assert Counter(row.origin for row in rows) == {"new": 3000, "inherited": 1000}
    assert len({(row.series, row.fold) for row in rows}) == 1500


@pytest.mark.parametrize("n_groups", [5, 50, 50_000])
def test_folds_are_balanced_at_low_and_high_group_cardinality(spark, n_groups):
    rng = Random(n_groups)
    series = [
        str(group)
        for group in range(n_groups)
        for _ in range(1 + 9000 // (group + 1) ** 5)
    ]
    labels = [rng.uniform(6, 10) for _ in series]
    assignments = assign_series_folds(
        create_labelled_df(spark, labels, series), 5, [42]
    ).select("series", "fold")
    fold_by_series = dict(assignments.collect())
    bins = pd.qcut(labels, 10, labels=False)
    assert_folds_balanced(
        [
            (name, label_bin, fold_by_series[name])
            for name, label_bin in zip(series, bins)
        ]
    )
