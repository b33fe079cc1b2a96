"""Canonical labelling for the few ring systems whose atoms have tied ranks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

# Each atom's rank: the number of ring system atoms that sort before it. Tied atoms share a rank.
Ranks = tuple[int, ...]
# Edge list of a ring system, as (atom, atom, bond type).
Adjacency = Sequence[Sequence[int]]


def break_ties(ranks: Ranks, edges: Adjacency) -> Ranks:
    """Return canonical labels in rank order, so equivalent SMILES produce the same edge list."""
    return min(_enumerate_labelings(ranks, edges))[1]


def _enumerate_labelings(
    ranks: Ranks, edges: Adjacency
) -> Iterator[tuple[Adjacency, Ranks]]:
    """Yield (relabelled edges, labels) for each way to break ties, pruning by automorphism."""
    ranks = _refine_ranks(ranks, edges)
    unused_ranks = set(range(len(ranks))).difference(ranks)
    if not unused_ranks:
        yield tuple(
            sorted(
                (*sorted((ranks[a], ranks[b])), bond_type) for a, b, bond_type in edges
            )
        ), ranks
        return
    tied_rank = min(unused_ranks) - 1
    seen, automorphisms, visited = {}, [], set()
    for candidate in (atom for atom, rank in enumerate(ranks) if rank == tied_rank):
        if candidate in visited:
            continue
        split_ranks = tuple(
            rank + (rank == tied_rank and atom != candidate)
            for atom, rank in enumerate(ranks)
        )
        branch_results = {}
        for relabelled_edges, labels in _enumerate_labelings(split_ranks, edges):
            if relabelled_edges in seen:
                atom_by_label = {label: atom for atom, label in enumerate(labels)}
                automorphisms.append(
                    [atom_by_label[label] for label in seen[relabelled_edges]]
                )
                break
            branch_results[relabelled_edges] = labels
            yield relabelled_edges, labels
        seen.update(branch_results)
        visited.add(candidate)
        while (
            equivalent_atoms := {
                perm[atom] for perm in automorphisms for atom in visited
            }
            - visited
        ):
            visited |= equivalent_atoms


def _refine_ranks(ranks: Ranks, edges: Adjacency) -> Ranks:
    """Refine ranks using neighbour ranks and bond types until they converge."""
    while True:
        neighbours: list[list[tuple[int, int]]] = [[] for _ in ranks]
        for a, b, bond_type in edges:
            neighbours[a].append((ranks[b], bond_type))
            neighbours[b].append((ranks[a], bond_type))
        invariants = [
            (rank, *sorted(adjacent)) for rank, adjacent in zip(ranks, neighbours)
        ]
        rank_by_invariant: dict[tuple, int] = {}
        for index, invariant in enumerate(sorted(invariants)):
            rank_by_invariant.setdefault(invariant, index)
        refined = tuple(rank_by_invariant[invariant] for invariant in invariants)
        if refined == ranks:
            return ranks
        ranks = refined
