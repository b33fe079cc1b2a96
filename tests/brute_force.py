"""Brute-force reference implementations, independent of the library code."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from random import Random

import numpy as np

from tests.support import read_table_records

Graph = tuple[dict[int, str], dict[int, dict[int, str]]]

_ATOM_PATTERN = re.compile(r"Cl|Br|[BCNOPSFIbcnops]|\[[A-Za-z0-9@+-]+\]")
_TOKEN_PATTERN = re.compile(rf"{_ATOM_PATTERN.pattern}|%[0-9][0-9]|[-=#:/\\0-9().]")
_BONDS = set("-=#:/\\")


def tokens(structure: str) -> list[str]:
    return _TOKEN_PATTERN.findall(structure)


def valid_structure(cell: str | None) -> str | None:
    structure = re.split("[ \t]", (cell or "").lstrip(" \t"))[0]
    smiles_tokens = tokens(structure)
    if not smiles_tokens or "".join(smiles_tokens) != structure:
        return None
    token_types = "".join(_token_type(token) for token in smiles_tokens)
    depths = np.cumsum(
        [(token_type == "(") - (token_type == ")") for token_type in token_types]
    )
    ring_label_counts = Counter(
        token for token in smiles_tokens if _token_type(token) == "r"
    )
    is_valid = (
        token_types[0] == "a"
        and depths.min() >= 0 == depths[-1]
        and all(count % 2 == 0 for count in ring_label_counts.values())
        and not re.search(r"b(?![ar])|\((?!b?a)|\.(?!a)", token_types)
    )
    return structure if is_valid else None


def graph(structure: str) -> Graph:
    atoms = {}
    bonds = defaultdict(dict)
    stack = []
    open_rings = {}
    current = None
    bond = ""

    def add_bond(a: int, b: int, symbol: str) -> None:
        bonds[a][b] = bonds[b][a] = symbol.strip("-:")

    for token in tokens(structure):
        token_type = _token_type(token)
        if token_type == "a":
            atoms[len(atoms)] = token
            if current is not None:
                add_bond(current, len(atoms) - 1, bond)
            current = len(atoms) - 1
        elif token_type == "r" and token in open_rings:
            other, opening_bond = open_rings.pop(token)
            add_bond(current, other, opening_bond or bond)
        elif token_type == "r":
            open_rings[token] = current, bond
        elif token_type == "(":
            stack.append(current)
        elif token_type in ").":
            current = stack.pop() if token_type == ")" else None
        bond = token if token_type == "b" else ""
    return atoms, {atom: bonds[atom] for atom in atoms}


def scaffold(structure: str) -> Graph:
    atoms, bonds = graph(structure)
    core = set(atoms)
    while leaves := {atom for atom in core if len(core.intersection(bonds[atom])) < 2}:
        core -= leaves
    core |= {
        other for atom in core for other, bond in bonds[atom].items() if bond == "="
    }
    core_bonds = {
        a: {b: bond for b, bond in bonds[a].items() if b in core} for a in sorted(core)
    }
    return {atom: atoms[atom] for atom in core_bonds}, core_bonds


def is_isomorphic(left: Graph, right: Graph) -> bool:
    """Use backtracking to check for an atom mapping that preserves atom labels and bonds."""
    (atoms, bonds), (other_atoms, other_bonds) = left, right
    order, stack = list(atoms), [{}]
    while stack and len(atoms) == len(other_atoms):
        mapping = stack.pop()
        if len(mapping) == len(order):
            return True
        atom = order[len(mapping)]
        mapped_bonds = {
            mapping[nbr]: bond for nbr, bond in bonds[atom].items() if nbr in mapping
        }
        candidates = set(
            other_bonds[next(iter(mapped_bonds))] if mapped_bonds else other_atoms
        )
        stack += [
            {**mapping, atom: target}
            for target in candidates - set(mapping.values())
            if (other_atoms[target], len(other_bonds[target]))
            == (atoms[atom], len(bonds[atom]))
            and mapped_bonds.items() <= other_bonds[target].items()
        ]
    return False


def canonicalize_by_isomorphism(
    structures: Iterable[str | None], to_graph: Callable[[str], Graph] = graph
) -> dict:
    """Map each structure to the lexicographically smallest isomorphic one, and None to None."""
    buckets = defaultdict(list)
    canonical = {None: None}
    for structure in sorted(set(structures) - {None}):
        atoms, bonds = molecule = to_graph(structure)
        atom_environments = sorted(
            (atoms[a], *sorted(bond + atoms[b] for b, bond in bonds[a].items()))
            for a in atoms
        )
        candidates = buckets[tuple(atom_environments)]
        canonical[structure] = next(
            (smiles for smiles, other in candidates if is_isomorphic(molecule, other)),
            structure,
        )
        if canonical[structure] == structure:
            candidates.append((structure, molecule))
    return canonical


def generate_random_smiles(molecule: Graph, rng: Random) -> str:
    """Serialize a graph to SMILES with a random start atom, branch order and ring labels."""
    atoms, bonds = molecule
    children, seen = defaultdict(list), set()

    def visit(atom: int) -> int:
        seen.add(atom)
        for nbr in rng.sample(list(bonds[atom]), len(bonds[atom])):
            if nbr not in seen and rng.random() < 0.95:
                children[atom].append(visit(nbr))
        return atom

    roots = [
        visit(atom) for atom in rng.sample(list(atoms), len(atoms)) if atom not in seen
    ]
    unused_labels = rng.sample([*"0123456789", *(f"%{n}" for n in range(10, 100))], 100)
    ring_labels = defaultdict(unused_labels.pop)

    def serialize(atom: int) -> str:
        closures = [
            bond + ring_labels[frozenset((atom, nbr))]
            for nbr, bond in bonds[atom].items()
            if nbr not in children[atom] and atom not in children[nbr]
        ]
        branches = [
            (bonds[atom][n] or rng.choice(["", "-", ":"])) + serialize(n)
            for n in children[atom]
        ]
        return "".join(
            [atoms[atom], *closures, *(f"({b})" for b in branches[:-1]), *branches[-1:]]
        )

    return ".".join(map(serialize, roots))


def metrics(predictions: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    errors = predictions - labels
    concentrations = 10 ** (9 - labels)
    rmse_ic50 = math.sqrt(np.mean((10 ** (9 - predictions) - concentrations) ** 2))
    a_nrmse = rmse_ic50 / np.ptp(concentrations)
    b_r2 = np.corrcoef(predictions, labels)[0, 1] ** 2
    results = {
        "score": 0.4 * (1 - min(a_nrmse, 1)) + 0.6 * b_r2,
        "a_nrmse": a_nrmse,
        "b_r2": b_r2,
        "rmse_ic50": rmse_ic50,
        "rmse": math.sqrt(np.mean(errors**2)),
        "mae": np.mean(abs(errors)),
        "r2": 1 - np.mean(errors**2) / labels.var(),
    }
    return {name: float(value) for name, value in results.items()}


def pooled_prediction(checkpoint: dict, structure: str, max_len: int) -> float:
    vectors = {item["token"]: item["vec"] for item in checkpoint["token_vectors"]}
    sequence = ["[CLS]", *tokens(structure)[: max_len - 2], "[SEP]"]
    mean = np.mean([vectors.get(token, vectors["[UNK]"]) for token in sequence], axis=0)
    return float(checkpoint["bias"] + np.tanh(mean) @ checkpoint["head"])


def load_current_release(data_dir: str) -> tuple[list[dict], int]:
    """Return the current manifest's entries, each merged with its checkpoint, and its max_len."""
    json_by_path = {
        row["manifest_path"]: row["json_text"]
        for row in read_table_records(data_dir, "manifests")
    }
    checkpoints = {
        row["ckpt_path"]: row for row in read_table_records(data_dir, "checkpoints")
    }
    manifest = json.loads(json_by_path["models/current/manifest.json"])
    entries = [entry | checkpoints[entry["checkpoint"]] for entry in manifest["folds"]]
    return entries, manifest.get("max_len") or 256


def finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _token_type(token: str) -> str:
    if token in "().":
        return token
    return "a" if _ATOM_PATTERN.fullmatch(token) else "b" if token in _BONDS else "r"
