"""Tests for the valence audit and candidate novelty reports against a brute-force reference."""

from __future__ import annotations

from collections import Counter, defaultdict

from assayfold.operators.structure_reports import (
    count_bonding_patterns,
    summarize_novelty,
)
from assayfold.plans import curation, curation_sql, scoring
from tests import brute_force
from tests.support import assert_rows_equal, run_reference_sql, read_table_records

BOND_ORDERS = {"=": 2, "#": 3}


def cells(spark, *smiles: str | None):
    return spark.createDataFrame(
        [(value, None) for value in smiles], "smiles string, deck string"
    )


def test_valence_audit(spark, data_dir):
    assays = read_table_records(data_dir, "assays")
    row_counts = Counter(brute_force.valid_structure(row["smiles"]) for row in assays)
    structures_by_pattern = defaultdict(set)
    for structure in filter(None, row_counts):
        atoms, bonds = brute_force.graph(structure)
        for atom, token in atoms.items():
            valence = sum(BOND_ORDERS.get(bond, 1) for bond in bonds[atom].values())
            structures_by_pattern[token, valence, len(bonds[atom])].add(structure)
    expected = [
        {
            "atom": token,
            "valence": valence,
            "degree": degree,
            "n_structures": len(structures),
            "n_rows": sum(row_counts[structure] for structure in structures),
            "example": min(structures),
        }
        for (token, valence, degree), structures in structures_by_pattern.items()
    ]
    assert_rows_equal(
        curation.valence_audit(spark, data_dir).drop("over_bonded"), expected
    )


def test_flags_atoms_exceeding_charge_adjusted_valence(spark):
    violations = {
        ("C", 5, "C=C(C)=C"),
        ("Cl", 2, "CClC"),
        ("o", 3, "c1cco(C)c1"),
        ("c", 4, "Cc1(C)ccccc1"),
        ("[C@@H]", 4, "C[C@@H](C)(C)C"),
        ("[C]", 5, "C[C](C)(C)(C)C"),
        ("[15NH3+]", 2, "C[15NH3+]C"),
        ("[O-]", 2, "C[O-]C"),
    }
    valid_smiles = [
        "C[O+](C)C",
        "CS(=O)(=O)C",
        "C[N+](C)(C)C",
        "O=c1cccc[nH]1",
        "C[C@H](N)O",
        "C[Hg]C",
    ]
    input_df = cells(
        spark, *(example for *_, example in violations), *valid_smiles, "C(", None
    )
    flagged_df = (
        count_bonding_patterns(input_df)
        .filter("over_bonded")
        .select("atom", "valence", "example")
    )
    assert set(map(tuple, flagged_df.collect())) == violations


def test_candidate_novelty(spark, data_dir):
    curated_rows = run_reference_sql(
        data_dir, f"SELECT structure FROM {curation_sql.PARSED_ASSAYS} WHERE kept"
    )
    train_structures = {row["structure"] for row in curated_rows}
    candidates_by_deck = defaultdict(list)
    for row in read_table_records(data_dir, "candidates"):
        if structure := brute_force.valid_structure(row["smiles"]):
            candidates_by_deck["NONE" if row["deck"] is None else row["deck"]].append(
                structure
            )
    structures = train_structures.union(*candidates_by_deck.values())
    compound_keys = brute_force.canonicalize_by_isomorphism(structures)
    scaffold_keys = brute_force.canonicalize_by_isomorphism(
        structures, brute_force.scaffold
    )
    known_compounds = set(map(compound_keys.get, train_structures))
    known_scaffolds = set(map(scaffold_keys.get, train_structures))
    expected = [
        {
            "deck": deck,
            "n_candidates": len(candidates),
            "n_known_compound": sum(
                compound_keys[candidate] in known_compounds for candidate in candidates
            ),
            "n_known_scaffold": sum(
                scaffold_keys[candidate] in known_scaffolds for candidate in candidates
            ),
            "n_new_scaffolds": len(
                set(map(scaffold_keys.get, candidates)) - known_scaffolds
            ),
        }
        for deck, candidates in candidates_by_deck.items()
    ]
    assert_rows_equal(scoring.candidate_novelty(spark, data_dir), expected)


def test_novelty_recognizes_equivalent_smiles_and_shared_scaffolds(spark):
    candidates_df = cells(
        spark, "c1ccccc1C", "Oc1ccccc1", "C1CC1", "CC1CC1", "C1CC", None
    )
    (actual,) = summarize_novelty(
        candidates_df, cells(spark, "Cc1ccccc1", None)
    ).collect()
    assert tuple(actual) == ("NONE", 4, 1, 2, 1)
