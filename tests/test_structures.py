"""Tests for SMILES validation, tokenization, compound keys and scaffolds against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayfold.functions.graphs import MolecularGraphs
from assayfold.functions.smiles import atom_count, token_count, tokens_of
from assayfold.models.inputs import SPECIAL_TOKENS, Tokenizer
from assayfold.operators.structures import map_distinct, with_structure
from assayfold.plans.curation import canonical_compounds
from assayfold.plans.splits import scaffold_groups
from assayfold.runtime import create_small_dataframe
from tests import brute_force
from tests.awkward_tables import SMILES_CELLS
from tests.support import assert_rows_equal, records, read_table_records

# Fragments for generating synthetic SMILES, both valid and deliberately malformed.
SMILES_FRAGMENTS = [
    *"CCCCcnB(())112.=-\\lr%[] ",
    "Cl",
    "Br",
    "%10",
    "%01",
    "[nH]",
    "[13C-]",
    "[Cl]",
]


def compound(structure: str) -> str:
    return MolecularGraphs.read(pa.array([structure])).keys()[0].as_py()


def scaffold(structure: str) -> tuple[str, int]:
    scaffolds = MolecularGraphs.read(pa.array([structure])).scaffolds()
    return scaffolds.keys()[0].as_py(), scaffolds.sizes()[0]


def random_cells(count: int) -> list[str]:
    rng = Random(1)
    return [
        "C" + "".join(rng.choices(SMILES_FRAGMENTS, k=rng.randint(0, 8)))
        for _ in range(count)
    ]


def filter_valid_structures(raw_smiles: list[str | None]) -> list[str]:
    return list(filter(None, map(brute_force.valid_structure, raw_smiles)))


def build_carbon_graph(edges) -> brute_force.Graph:
    bonds = defaultdict(dict)
    for a, b in edges:
        bonds[a][b] = bonds[b][a] = ""
    return dict.fromkeys(bonds, "C"), bonds


@st.composite
def graphs(draw) -> brute_force.Graph:
    n_atoms = draw(st.integers(1, 8))
    atoms = {atom: draw(st.sampled_from("CCCN")) for atom in range(n_atoms)}
    bonds = {atom: {} for atom in atoms}
    for a, b in combinations(atoms, 2):
        bond = draw(st.sampled_from([None, None, None, "", "", "="]))
        if bond is not None:
            bonds[a][b] = bonds[b][a] = bond
    return atoms, bonds


def test_validity_and_token_counts(spark):
    raw_smiles = [
        *SMILES_CELLS,
        *random_cells(30_000),
        "C(O)" * 50_000,
        "C(" * 3000 + "C" + ")" * 3000,
    ]
    structures_df = with_structure(
        create_small_dataframe(
            spark, [{"smiles": smiles} for smiles in raw_smiles], "smiles string"
        )
    )
    tokenized_df = structures_df.select(
        "*",
        *(column_fn("structure") for column_fn in (tokens_of, token_count, atom_count)),
    )
    for smiles, structure, tokens, n_tokens, n_atoms in tokenized_df.collect():
        assert structure == brute_force.valid_structure(smiles), smiles
        if structure:
            assert tokens == brute_force.tokens(structure)
            assert (n_tokens, n_atoms) == (
                len(tokens),
                len(brute_force.graph(structure)[0]),
            )


def test_vectorized_tokenizer_matches_reference():
    structures = filter_valid_structures(SMILES_CELLS + random_cells(5000))
    tokenizer = Tokenizer(
        (*SPECIAL_TOKENS, "C", "Cl", "%10", "1", "(", "[nH]"), max_len=7
    )
    sequences = tokenizer.sequences(pa.array(structures)[3:])
    for structure, token_ids in zip(structures[3:], sequences, strict=True):
        expected_tokens = [
            t if t in tokenizer.tokens else "[UNK]"
            for t in brute_force.tokens(structure)[:5]
        ]
        decoded_tokens = [
            tokenizer.tokens[token_id] for token_id in token_ids if token_id >= 0
        ]
        assert decoded_tokens == ["[CLS]", *expected_tokens, "[SEP]"]


@pytest.mark.parametrize(
    "spellings",
    [
        ("OCC", "C(C)O", "C-C:O", "C1O.C1"),
        ("C=1CC1", "C1CC=1", "C1=CC1", "C=1CC#1"),
        ("C-1CC=1", "C%12CC%12", "C(C1)C1"),
        ("CC.Cl", "Cl.CC", "C(C.Cl)"),
        ("C1C1N", "NC2C2"),
    ],
)
def test_equivalent_smiles_share_canonical_key(spellings):
    assert len(set(map(compound, spellings))) == 1


def test_different_compounds_have_different_keys():
    structures = [
        "CC",
        "C.C",
        "C=C",
        "cc",
        "C[13C]",
        "C[C]",
        "C/C",
        "C\\C",
        "C1C1",
        "C11C",
        "CC.C",
        "CC.CC",
        "C[C@H](N)O",
        "C[C@@H](N)O",
        "C1CCC2CCCCC2C1",
        "C1CCCC1C1CCCC1",
        "C1CCCCC1",
        "C1CC1.C1CC1",
    ]
    assert len(set(map(compound, structures))) == len(structures)


@settings(max_examples=400, deadline=None, database=None)
@given(graphs(), graphs(), st.integers())
def test_keys_match_iff_graphs_are_isomorphic(left, right, seed):
    rng = Random(seed)
    left_smiles, left_variant, right_smiles = (
        brute_force.generate_random_smiles(graph, rng) for graph in (left, left, right)
    )
    assert compound(left_smiles) == compound(left_variant)
    assert (
        compound(left_smiles) == compound(right_smiles)
    ) == brute_force.is_isomorphic(left, right)
    assert scaffold(left_smiles) == scaffold(left_variant)
    assert scaffold(left_smiles)[1] == len(brute_force.scaffold(left_smiles)[0])
    same_scaffold = brute_force.is_isomorphic(
        brute_force.scaffold(left_smiles), brute_force.scaffold(right_smiles)
    )
    assert (scaffold(left_smiles) == scaffold(right_smiles)) == same_scaffold


def test_keys_are_independent_of_batching():
    structures = filter_valid_structures(SMILES_CELLS + random_cells(3000))
    batch = MolecularGraphs.read(pa.array(structures))
    assert batch.keys().to_pylist() == list(map(compound, structures))
    assert batch.scaffolds().keys().to_pylist() == [
        scaffold(structure)[0] for structure in structures
    ]
    assert len(MolecularGraphs.read(pa.array([], pa.string())).scaffolds().keys()) == 0


def test_map_distinct_deduplicates_and_chunks_large_input():
    values = [None, *("C" * length for length in range(2500))] * 2
    chunk_sizes = []

    def compute_lengths(chunk: pa.Array) -> pa.Array:
        chunk_sizes.append(len(chunk))
        return pc.utf8_length(chunk)

    assert map_distinct(pa.array(values), compute_lengths) == pc.utf8_length(
        pa.array(values)
    )
    assert len(chunk_sizes) > 1 and sum(chunk_sizes) == 2500


def test_keys_distinguish_non_isomorphic_strongly_regular_graphs():
    vertices = list(product(range(4), repeat=2))
    offsets = {(0, 1), (0, 3), (1, 0), (3, 0), (1, 1), (3, 3)}
    pairs = list(combinations(vertices, 2))
    rook_graph = build_carbon_graph(
        (a, b) for a, b in pairs if a[0] == b[0] or a[1] == b[1]
    )
    shrikhande_graph = build_carbon_graph(
        (a, b) for a, b in pairs if ((a[0] - b[0]) % 4, (a[1] - b[1]) % 4) in offsets
    )
    rng = Random(0)
    key_sets = [
        {compound(brute_force.generate_random_smiles(g, rng)) for _ in range(5)}
        for g in (rook_graph, shrikhande_graph)
    ]
    assert len(key_sets[0]) == len(key_sets[1]) == 1 and key_sets[0] != key_sets[1]


@pytest.mark.parametrize(
    "structure",
    [
        "c1ccc(cc1)" * 40,
        "C2" + "c1ccc(cc1)" * 16 + "C2",
        "C1" + "C" * 150 + "C1",
        "C1CC1." * 30 + "O",
    ],
)
def test_highly_symmetric_structures_stay_tractable(structure):
    randomized_smiles = brute_force.generate_random_smiles(
        brute_force.graph(structure), Random(0)
    )
    assert compound(structure) == compound(randomized_smiles)


def test_canonical_compounds(spark, data_dir):
    row_counts = Counter(
        brute_force.valid_structure(row["smiles"])
        for row in read_table_records(data_dir, "assays")
    )
    del row_counts[None]
    canonical_smiles = brute_force.canonicalize_by_isomorphism(row_counts)
    variant_counts = Counter(canonical_smiles.values())
    actual = records(canonical_compounds(spark, data_dir))
    pairs = {(row["least_spelling"], row.pop("canonical_key")) for row in actual}
    assert (
        len(pairs)
        == len({key for _, key in pairs})
        == len({smiles for smiles, _ in pairs})
    )
    expected = [
        {
            "structure": s,
            "n_rows": n,
            "least_spelling": canonical_smiles[s],
            "n_spellings": variant_counts[canonical_smiles[s]],
        }
        for s, n in row_counts.items()
    ]
    assert_rows_equal(actual, expected)


def test_scaffold_groups(spark, data_dir):
    molecules = read_table_records(data_dir, "molecules")
    structures = {
        row["mol_id"]: brute_force.valid_structure(row["smiles"]) for row in molecules
    }
    scaffold_keys = brute_force.canonicalize_by_isomorphism(
        structures.values(), brute_force.scaffold
    )
    groups = defaultdict(list)
    for mol_id, structure in structures.items():
        groups[scaffold_keys[structure]].append(mol_id)
    expected = []
    for structure, mol_ids in groups.items():
        n_atoms = len(brute_force.scaffold(structure)[0]) if structure else 0
        kind = "ring" if n_atoms else "acyclic" if structure else "NONE"
        group = {
            "kind": kind,
            "scaffold_atoms": n_atoms,
            "group_id": min(mol_ids),
            "group_size": len(mol_ids),
        }
        expected += [{"mol_id": mol_id, **group} for mol_id in mol_ids]
    assert_rows_equal(scaffold_groups(spark, data_dir), expected)
