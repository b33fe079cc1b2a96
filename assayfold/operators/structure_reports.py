"""Reports on the bonding patterns and chemical novelty of a dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.functions.smiles import extract_atoms
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.structures import (
    compound_key,
    count_valid_structures,
    scaffold_key,
    atom_valences,
)
from assayfold.runtime import constant, materialize, get_parallelism

# Maximum valence at charge -1, 0 and 1 for the SMILES organic subset (no brackets required).
MAX_VALENCE = {
    "B": (4, 3, 2),
    "C": (3, 4, 3),
    "N": (2, 5, 4),
    "O": (1, 2, 3),
    "F": (0, 1, 2),
    "P": (6, 5, 4),
    "S": (5, 6, 5),
    "Cl": (0, 1, 2),
    "Br": (0, 1, 2),
    "I": (6, 5, 6),
}

# Captures an atom token's element, hydrogens and charge.
_ATOM_PARTS_PATTERN = r"\A\[?\d*([A-Za-z][a-z]?)@*(H\d?)?([-+]*\d?)\]?\z"


def count_bonding_patterns(df: DataFrame) -> DataFrame:
    """Count structures and rows for each combination of atom token, ``valence`` and ``degree``.

    Cleaning only validates syntax, so this surfaces much of what a chemistry toolkit would also
    reject. ``valence`` is the sum of the explicit bond orders, with aromatic bonds counted as 1, and
    ``degree`` is the number of those bonds. ``example`` is the lexicographically smallest matching
    structure. See :func:`_exceeds_max_valence` for the ``over_bonded`` flag.
    """
    structures = count_valid_structures(df).withColumns(
        {
            "atom": extract_atoms("structure"),
            "valence": atom_valences("structure"),
            "degree": atom_valences(F.translate("structure", "=#", "--")),
        }
    )
    pattern_columns = ["atom", "valence", "degree"]
    patterns = F.inline(F.array_distinct(F.arrays_zip(*pattern_columns)))
    pattern_counts = (
        structures.select("structure", "n_rows", patterns)
        .groupBy(*pattern_columns)
        .agg(
            F.count("*").alias("n_structures"),
            F.sum("n_rows").alias("n_rows"),
            F.min("structure").alias("example"),
        )
    )
    return pattern_counts.withColumn("over_bonded", _exceeds_max_valence())


def _exceeds_max_valence() -> Column:
    """Return whether bonds plus explicit hydrogens exceed the maximum valence at the atom's charge.

    Aromatic carbons are also limited to three neighbours. The valence check skips elements and
    charges not listed in ``MAX_VALENCE``.
    """
    element, hydrogens, charge = (
        F.regexp_extract("atom", _ATOM_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    n_hydrogens = F.coalesce(
        F.substring(hydrogens, 2, 1).try_cast("int"), F.length(hydrogens)
    )
    charge_index = (
        F.when(charge.isin("-", "-1"), 0)
        .when(charge == "", 1)
        .when(charge.isin("+", "+1"), 2)
    )
    limits = F.try_element_at(
        constant(MAX_VALENCE, "map<string, array<int>>"), F.initcap(element)
    )
    exceeds_valence = F.col("valence") + n_hydrogens > F.get(limits, charge_index)
    exceeds_aromatic_degree = (element == "c") & (F.col("degree") + n_hydrogens > 3)
    return F.coalesce(exceeds_valence, F.lit(False)) | exceeds_aromatic_degree


def filter_unseen_compounds(compounds: DataFrame, known: DataFrame) -> DataFrame:
    """Keep rows whose valid ``smiles`` matches no compound in ``known``; add ``new_scaffold``."""
    keys = {"compound": compound_key("smiles"), "scaffold": scaffold_key("smiles")}
    known_keys = materialize(known.withColumns(keys).select(*keys), "known-keys")
    known_scaffolds = known_keys.select(
        "scaffold", F.lit(False).alias("new_scaffold")
    ).distinct()
    keyed = compounds.repartition(get_parallelism(compounds.sparkSession)).withColumns(
        keys
    )
    unseen = materialize(keyed, "compound-keys").join(
        known_keys, "compound", "left_anti"
    )
    return (
        skew_safe_join(unseen, known_scaffolds, ["scaffold"])
        .fillna(True, "new_scaffold")
        .drop(*keys)
    )


def summarize_novelty(candidates: DataFrame, training: DataFrame) -> DataFrame:
    """Count the valid candidates in each deck whose compound or scaffold appears in ``training``.

    A scaffold split estimates the error on unseen scaffolds. For a deck of known compounds that is
    too pessimistic, and their measured potency is more reliable than any prediction.
    """
    combined = candidates.select("smiles", fill_null_group("deck")).unionByName(
        training.select("smiles"), allowMissingColumns=True
    )
    keyed = count_valid_structures(combined, "deck").select(
        "deck",
        "n_rows",
        compound_key("structure").alias("compound"),
        scaffold_key("structure").alias("scaffold"),
    )
    materialized = materialize(keyed, "structure-keys")
    training_keys = materialized.filter(F.isnull("deck"))
    candidate_keys = materialized.filter(F.isnotnull("deck"))
    for key in ("compound", "scaffold"):
        known_keys = training_keys.select(
            key, F.lit(True).alias(f"known_{key}")
        ).distinct()
        candidate_keys = skew_safe_join(candidate_keys, known_keys, [key]).fillna(
            False, f"known_{key}"
        )
    n_rows = F.col("n_rows")
    is_known_scaffold = F.col("known_scaffold")
    return candidate_keys.groupBy("deck").agg(
        F.sum(n_rows).alias("n_candidates"),
        F.sum(F.when(F.col("known_compound"), n_rows).otherwise(0)).alias(
            "n_known_compound"
        ),
        F.sum(F.when(is_known_scaffold, n_rows).otherwise(0)).alias("n_known_scaffold"),
        F.count_distinct(F.when(~is_known_scaffold, F.col("scaffold"))).alias(
            "n_new_scaffolds"
        ),
    )
