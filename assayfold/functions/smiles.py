"""SMILES validation and tokenisation using built-in Spark expressions.

A *structure* is the first whitespace-delimited field of a SMILES cell. It is *valid* if its tokens
(atoms, bonds, ring labels, parentheses and dots) are in a legal order, its parentheses are
balanced, and every ring label is closed. Valence is not checked. The patterns use possessive
quantifiers to avoid backtracking and deep recursion on long structures.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single token; assumes the structure is valid.
TOKEN_PATTERN = r"Cl|Br|\[[^\]]*\]|%[0-9]{2}|."

_PLAIN_ATOMS = "BCNOPSFIbcnops"
_DIGITS = "0123456789"
_BOND_PATTERN = r"[-=#:/\\]"
_ATOM_LOOKAHEAD = rf"(?=[{_PLAIN_ATOMS}\[])"
_SYNTAX_RULES = (
    rf"[{_PLAIN_ATOMS}{_DIGITS})]++",  # tokens that need no lookahead
    rf"\({_BOND_PATTERN}?+{_ATOM_LOOKAHEAD}",  # start of a branch
    rf"{_BOND_PATTERN}(?=[{_PLAIN_ATOMS}\[{_DIGITS}%])",  # bond followed by an atom or ring label
    r"\[[A-Za-z0-9@+\-]++\]",  # bracket atom
    r"(?<=C)l",  # second character of Cl
    r"(?<=B)r",  # second character of Br
    r"%[0-9]{2}",  # two-digit ring label
    rf"\.{_ATOM_LOOKAHEAD}",  # fragment separator
)
_SYNTAX_PATTERN = rf"\A{_ATOM_LOOKAHEAD}(?:{'|'.join(_SYNTAX_RULES)})*+\z"

_MAX_REGEX_BRANCH_DEPTH = 10


def extract_structure(cell: Column | str) -> Column:
    """Extract the structure from a SMILES cell, dropping leading whitespace and a trailing name."""
    return F.substring_index(F.ltrim(F.replace(cell, F.lit("\t"), F.lit(" "))), " ", 1)


def is_valid(structure: Column) -> Column:
    """Return whether a structure is valid; false for nulls and missing-value markers."""
    return (
        structure.isNotNull()
        & structure.rlike(_SYNTAX_PATTERN)
        & _has_paired_ring_labels(structure)
        & _has_balanced_parentheses(structure)
    )


def tokens_of(structure: Column | str) -> Column:
    """Split a valid structure into its tokens."""
    return F.regexp_extract_all(structure, F.lit(TOKEN_PATTERN), 0)


def extract_atoms(structure: Column | str) -> Column:
    """Extract the atom tokens of a valid structure in order of appearance."""
    return F.regexp_extract_all(
        structure, F.lit(rf"Cl|Br|\[[^\]]*\]|[{_PLAIN_ATOMS}]"), 0
    )


def extract_unknown_tokens(structure: Column | str, vocab: Iterable[str]) -> Column:
    """Extract a valid structure's out-of-vocabulary tokens without materialising the others."""
    tokens = [token for token in vocab if re.fullmatch(TOKEN_PATTERN, token)]
    single_char_tokens = re.escape(
        "".join(token for token in tokens if len(token) == 1)
    )
    multi_char_tokens = [re.escape(token) for token in tokens if len(token) > 1]
    pattern = "|".join([f"[ {single_char_tokens}](?![lr])", *multi_char_tokens])
    return F.regexp_extract_all(
        structure, F.lit(rf"\G(?:{pattern})*+({TOKEN_PATTERN})"), 1
    )


def token_count(structure: Column | str) -> Column:
    """Count the tokens in a valid structure by reducing each to one character."""
    return F.length(F.regexp_replace(structure, r"\[[^\]]*+|[lr]|%[0-9]", ""))


def atom_count(structure: Column | str) -> Column:
    """Count the atoms in a valid structure by reducing it to one character per atom."""
    return F.length(
        F.regexp_replace(structure, rf"\[[^\]]*+|[^{_PLAIN_ATOMS}\[\]]++", "")
    )


def _has_paired_ring_labels(structure: Column) -> Column:
    """Return whether the sorted ring labels form pairs, ignoring digits inside brackets."""
    label_pattern = rf"\G[^\[%{_DIGITS}]*+(?:\[[^\]]*+|(%..|.))"
    labels = F.regexp_extract_all(structure, F.lit(label_pattern), 1)
    return F.array_join(F.sort_array(labels), "").rlike(r"\A(?:(%..|.)\1)*+\z")


def _has_balanced_parentheses(structure: Column) -> Column:
    """Check for balanced parentheses with a regex, falling back to a counter for deep nesting."""
    nested_pattern = r"[^()]*+"
    for _ in range(_MAX_REGEX_BRANCH_DEPTH):
        nested_pattern = rf"[^()]*+(?:\({nested_pattern}\)[^()]*+)*+"
    final_depth = F.aggregate(
        F.regexp_extract_all(structure, F.lit("[()]"), 0),
        F.lit(0),
        lambda depth, char: F.when(depth < 0, -1)
        .when(char == "(", depth + 1)
        .otherwise(depth - 1),
    )
    return structure.rlike(rf"\A{nested_pattern}\z") | (final_depth == 0)
