"""Canonical graph keys for a batch of valid structures, independent of SMILES atom order.

Each molecule is modelled as a tree whose nodes are chain atoms and ring systems. Merging leaf
hashes into their neighbours, layer by layer, produces a 128-bit key that is invariant to atom
order. The whole batch is stored as one graph, and each step is vectorised across it.

Bonds are stored as an array of atom pairs. An *endpoint* is an index into the flattened array, so
``endpoint >> 1`` is its bond index and ``endpoint ^ 1`` is the opposite endpoint of that bond.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from assayfold.functions.symmetry import Ranks, break_ties
from assayfold.functions.token_arrays import is_any_of, split_tokens


@dataclass(frozen=True)
class MolecularGraphs:
    """Graphs of ``n_rows`` structures, with atoms indexed across the batch in SMILES order.

    ``rows`` and ``hashes`` hold each atom's row index and token hash. ``bonds`` and ``kinds`` hold
    each bond's atom pair and symbol byte, which is 0 for ``-``, ``:`` and implicit bonds.
    """

    n_rows: int
    rows: np.ndarray
    hashes: np.ndarray
    bonds: np.ndarray
    kinds: np.ndarray

    @classmethod
    def read(cls, structures: pa.Array) -> MolecularGraphs:
        """Parse structures by bonding each atom to its predecessor and pairing ring labels."""
        tokens, rows, first_bytes = split_tokens(structures)
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        is_bond, is_close = is_any_of(first_bytes, "-=#:/\\"), first_bytes == ord(")")
        is_atom = (first_bytes >= ord("A")) & ~is_bond
        prev_bond = np.roll(first_bytes * is_bond, 1)

        # After a branch closes, the chain resumes from the last atom at that depth.
        depth = np.cumsum(first_bytes == ord("(")) - np.cumsum(is_close)
        by_depth = _stable_sort_by_key(depth, np.flatnonzero(is_atom | is_close))
        current = np.full(len(token_ids), -1)
        current[by_depth] = (np.cumsum(is_atom) - 1)[
            by_depth[_last_marked_indices(is_atom[by_depth])]
        ]
        current = current[
            _last_marked_indices(is_atom | is_close | (first_bytes == ord(".")))
        ]

        # Matching ring labels are paired in order; the first explicit bond symbol takes precedence.
        chained = (
            np.flatnonzero(is_atom[1:] & (current[:-1] >= 0) & (rows[1:] == rows[:-1]))
            + 1
        )
        labels = _stable_sort_by_key(
            token_ids, np.flatnonzero(is_any_of(first_bytes, "%0123456789"))
        )
        opening = prev_bond[labels[::2]]
        closing = prev_bond[labels[1::2]]
        bonds = current[
            np.vstack([np.column_stack([chained - 1, chained]), labels.reshape(-1, 2)])
        ]
        bond_types = np.append(prev_bond[chained], np.where(opening, opening, closing))
        bond_types[is_any_of(bond_types, "-:")] = 0
        hashes = _hash_texts(encoded.dictionary.to_pylist()).take(
            token_ids[is_atom], axis=1
        )
        return cls(len(structures), rows[is_atom], hashes, bonds, bond_types)

    def sizes(self) -> np.ndarray:
        """Return the atom count for each row."""
        return np.bincount(self.rows, minlength=self.n_rows)

    def valences(self) -> np.ndarray:
        """Return the sum of bond orders for each atom, counting aromatic bonds as single."""
        orders = 1 + (self.kinds == ord("=")) + 2 * (self.kinds == ord("#"))
        return np.bincount(
            self.bonds.repeat(orders, axis=0).ravel(), minlength=len(self.rows)
        )

    def scaffolds(self) -> MolecularGraphs:
        """Extract Murcko scaffolds: rings, linkers and the atoms double-bonded to them."""
        n_atoms, (src, dst) = len(self.rows), self.bonds.T
        # Deduplicate parallel bonds so each pair of neighbours is counted once.
        pair_keys = np.minimum(src, dst) * n_atoms + np.maximum(src, dst)
        sorted_keys = np.sort(pair_keys[src != dst])
        edges = np.column_stack(
            np.divmod(sorted_keys[_mark_run_starts(sorted_keys)], n_atoms)
        )
        edge_mask = np.ones(len(edges), bool)
        for endpoints in _prune_leaves(n_atoms, edges):
            edge_mask[endpoints >> 1] = False
        atom_mask = np.zeros(n_atoms, bool)
        atom_mask[edges[edge_mask]] = True
        atom_mask[
            self.bonds[(self.kinds == ord("=")) & (atom_mask[src] | atom_mask[dst])]
        ] = True
        bond_mask = atom_mask[src] & atom_mask[dst]
        bonds = (np.cumsum(atom_mask) - 1)[self.bonds[bond_mask]]
        return MolecularGraphs(
            self.n_rows,
            self.rows[atom_mask],
            self.hashes[:, atom_mask],
            bonds,
            self.kinds[bond_mask],
        )

    def keys(self) -> pa.Array:
        """Return each row's key: the sum of the centre node hashes of its connected components."""
        tree = _RingTree(self)
        bridge_atoms = self.bonds[~tree.in_ring].ravel()
        bond_types = self.kinds[~tree.in_ring]
        is_centre = tree.node_of == np.arange(len(self.rows))
        for endpoints in _prune_leaves(len(self.rows), tree.node_of[bridge_atoms]):
            leaf_atoms = bridge_atoms[endpoints]
            parent_atoms = bridge_atoms[endpoints ^ 1]
            # Mark the attachment atom to distinguish, for example, 2-pyridyl from 3-pyridyl.
            tree.hashes[:, leaf_atoms] += 1
            leaf_hashes = tree.hash_nodes(tree.node_of[leaf_atoms])
            _scatter_add(
                tree.hashes,
                parent_atoms,
                _splitmix64(leaf_hashes + bond_types[endpoints >> 1]),
            )
            is_centre[tree.node_of[leaf_atoms]] = False
            is_centre[tree.node_of[parent_atoms]] = True
        centres = np.flatnonzero(is_centre)
        totals = np.zeros((2, self.n_rows), "<u8")
        _scatter_add(totals, self.rows[centres], tree.hash_nodes(centres))
        return pa.array(
            np.frombuffer(totals.T.tobytes().hex().encode(), "S32"), pa.string()
        )


class _RingTree:
    """Groups atoms into tree nodes, each identified by its first atom, and computes node hashes."""

    def __init__(self, graphs: MolecularGraphs) -> None:
        self.hashes = graphs.hashes.copy()
        self.in_ring = _find_ring_bonds(len(graphs.rows), graphs.bonds)
        self._bonds, self._kinds = (
            graphs.bonds[self.in_ring],
            graphs.kinds[self.in_ring],
        )
        self.node_of, _ = _find_spanning_forest(len(graphs.rows), self._bonds)
        self._bond_nodes = self.node_of[self._bonds[:, 0]]
        self._is_ring = np.bincount(self._bond_nodes, minlength=len(graphs.rows)) > 0

    def hash_nodes(self, nodes: np.ndarray) -> np.ndarray:
        """Return the hashes of ``nodes``, which must be sorted in ascending order."""
        hashes = self.hashes.take(nodes, axis=1)
        is_ring = self._is_ring[nodes]
        if is_ring.any():
            hashes[:, is_ring] = self._hash_rings(nodes[is_ring])
        return _splitmix64(hashes)

    def _hash_rings(self, nodes: np.ndarray) -> np.ndarray:
        """Hash each ring system as a set of bonds between canonically labelled atoms."""
        is_selected = np.zeros(len(self.node_of), bool)
        index = np.empty_like(self.node_of)
        is_selected[nodes], index[nodes] = True, np.arange(len(nodes))
        atoms = np.flatnonzero(is_selected[self.node_of])
        bond_ids = np.flatnonzero(is_selected[self._bond_nodes])
        systems = index[self.node_of[atoms]]
        index[atoms] = np.arange(len(atoms))
        bonds = index[self._bonds.take(bond_ids, axis=0)]
        bond_types = self._kinds[bond_ids]
        hashes = self.hashes.take(atoms, axis=1)
        labels = _rank_ring_atoms(systems, hashes[0], bonds, bond_types)
        labelled_hashes = _splitmix64(_splitmix64(hashes) + labels.astype(np.uint64))
        src_hashes, dst_hashes = (
            labelled_hashes.take(atom_ids, axis=1) for atom_ids in bonds.T
        )
        totals = np.zeros((2, len(nodes)), np.uint64)
        _scatter_add(
            totals,
            systems[bonds[:, 0]],
            _splitmix64(src_hashes + dst_hashes + bond_types),
        )
        return totals


def _rank_ring_atoms(
    systems: np.ndarray, colours: np.ndarray, bonds: np.ndarray, bond_types: np.ndarray
) -> np.ndarray:
    """Assign zero-based canonical labels to each ring system's atoms using colour refinement.

    Remaining ties are broken by a search whose result is cached per ring system signature.
    """
    for _ in range(2):
        refined = _splitmix64(~colours)
        for src, dst in (bonds.T, bonds.T[::-1]):
            np.add.at(refined, src, _splitmix64(_splitmix64(colours[dst]) + bond_types))
        colours = refined

    # Sort by colour to assign provisional labels. Atoms of equal colour share a rank.
    order = _stable_sort_by_key(systems, np.argsort(colours))
    is_start = _mark_run_starts(systems[order])
    starts = np.append(np.flatnonzero(is_start), len(order))
    labels = np.empty_like(order)
    labels[order] = np.arange(len(order)) - starts[systems[order]]
    ranks = (
        _last_marked_indices(is_start | _mark_run_starts(colours[order]))
        - starts[systems[order]]
    )
    tied_systems = np.unique(systems[order[ranks != labels[order]]])

    # A system's signature is a hash of its ranks and its edge list under the provisional labels.
    by_system = _stable_sort_by_key(systems[bonds[:, 0]], np.arange(len(bonds)))
    bond_starts = np.append(
        np.flatnonzero(_mark_run_starts(systems[bonds[by_system, 0]])), len(bonds)
    )
    src_labels, dst_labels = labels[bonds.take(by_system, axis=0)].T
    edges = np.column_stack(
        [
            np.minimum(src_labels, dst_labels),
            np.maximum(src_labels, dst_labels),
            bond_types[by_system],
        ]
    )
    signatures = np.add.reduceat(
        _splitmix64((edges @ [1 << 36, 1 << 8, 1]).astype(np.uint64)), bond_starts[:-1]
    )
    signatures += np.add.reduceat(_splitmix64(~ranks.astype(np.uint64)), starts[:-1])

    label_cache: dict[int, Ranks] = {}
    resolved_labels: list[int] = []
    for system, signature in zip(
        tied_systems.tolist(), signatures[tied_systems].tolist()
    ):
        if signature not in label_cache:
            label_cache[signature] = break_ties(
                tuple(ranks[starts[system] : starts[system + 1]].tolist()),
                edges[bond_starts[system] : bond_starts[system + 1]].tolist(),
            )
        resolved_labels += label_cache[signature]
    labels[order[np.isin(systems[order], tied_systems)]] = resolved_labels
    return labels


def _prune_leaves(n_nodes: int, edges: np.ndarray) -> Iterator[np.ndarray]:
    """Prune leaves layer by layer, yielding their endpoints in ``edges`` in node order."""
    nodes = edges.ravel()
    degree = np.bincount(nodes, minlength=n_nodes)
    endpoint_sum = np.zeros(n_nodes, np.int64)
    np.add.at(endpoint_sum, nodes, np.arange(len(nodes)))
    leaves = np.flatnonzero(degree == 1)
    while len(leaves):
        endpoints = endpoint_sum[leaves]
        yield endpoints
        parents = nodes[endpoints ^ 1]
        np.subtract.at(degree, parents, 1)
        np.subtract.at(endpoint_sum, parents, endpoints ^ 1)
        leaves = np.sort(parents[degree[parents] == 1])
        leaves = leaves[_mark_run_starts(leaves)]


def _find_spanning_forest(
    n_atoms: int, bonds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each atom's component root (lowest atom index) and a mask of spanning forest bonds."""
    roots = np.arange(n_atoms)
    in_forest = np.zeros(len(bonds), bool)
    src, dst = bonds.T
    while len(cross_edges := np.flatnonzero(roots[src] != roots[dst])):
        src_roots = roots[src[cross_edges]]
        dst_roots = roots[dst[cross_edges]]
        merge_edge = np.full(n_atoms, -1)
        merge_edge[np.maximum(src_roots, dst_roots)] = np.arange(len(cross_edges))
        roots[merge_edge >= 0] = np.minimum(src_roots, dst_roots)[
            merge_edge[merge_edge >= 0]
        ]
        in_forest[cross_edges[merge_edge[merge_edge >= 0]]] = True
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots, in_forest


def _find_ring_bonds(n_atoms: int, bonds: np.ndarray) -> np.ndarray:
    """Find ring bonds by adding a random flow to each fundamental cycle; bridges have zero flow."""
    _, in_forest = _find_spanning_forest(n_atoms, bonds)
    in_ring = ~in_forest
    tree_bonds = np.flatnonzero(in_forest)
    tree_atoms = bonds[in_forest].ravel()
    flows = np.random.default_rng(0).integers(
        2**64, size=in_ring.sum(), dtype=np.uint64
    )
    excess = np.zeros(n_atoms, np.uint64)
    np.add.at(excess, bonds[in_ring, 0], flows)
    np.subtract.at(excess, bonds[in_ring, 1], flows)
    for endpoints in _prune_leaves(n_atoms, tree_atoms):
        leaf_flows = excess[tree_atoms[endpoints]]
        in_ring[tree_bonds[endpoints >> 1]] = leaf_flows != 0
        np.add.at(excess, tree_atoms[endpoints ^ 1], leaf_flows)
    return in_ring


def _hash_texts(texts: Iterable[str]) -> np.ndarray:
    """Hash each string to a column of two independent 64-bit words, this module's hash layout."""
    digests = b"".join(
        hashlib.blake2b(text.encode(), digest_size=16).digest() for text in texts
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _scatter_add(hashes: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    for hash_words, update_words in zip(hashes, updates):
        np.add.at(hash_words, indices, update_words)


def _stable_sort_by_key(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Stably sort indices by key, downcasting so that small keys sort in linear time."""
    sort_keys = keys[indices]
    return indices[
        np.argsort(
            sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))),
            kind="stable",
        )
    ]


def _last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position."""
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
