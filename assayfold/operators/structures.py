"""Extract valid structures, canonical compounds and scaffolds from SMILES strings."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import NULL_GROUP
from assayfold.functions.graphs import MolecularGraphs
from assayfold.functions.smiles import is_valid, extract_structure
from assayfold.operators.joins import skew_safe_join
from assayfold.runtime import filter_without_pushdown, materialize, get_parallelism

# Graphs use on the order of 100 bytes per character, so large batches are processed in chunks.
_MAX_CHUNK_BYTES = 2**20


def with_structure(df: DataFrame) -> DataFrame:
    """Add ``structure``: the first token of ``smiles`` if it is valid, otherwise null."""
    structure = F.col("structure")
    return df.withColumn("structure", extract_structure("smiles")).withColumn(
        "structure", F.when(is_valid(structure), structure)
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``structure`` is valid."""
    return filter_without_pushdown(df, is_valid(F.col("structure")))


def extract_valid_structures(df: DataFrame) -> DataFrame:
    """Add ``structure``, the first token of ``smiles``, and keep the rows where it is valid."""
    return filter_valid(df.withColumn("structure", extract_structure("smiles")))


def count_valid_structures(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count, ``n_rows``, grouped by valid ``structure`` and ``group_cols``.

    The result is repartitioned because downstream steps are far more expensive than its size
    suggests.
    """
    grouped = df.groupBy(extract_structure("smiles").alias("structure"), *group_cols)
    counts = grouped.agg(F.count("*").alias("n_rows"))
    return filter_valid(counts.repartition(get_parallelism(df.sparkSession)))


def map_distinct(
    values: pa.Array, function: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply an array function to a batch, evaluating each distinct string once; preserve nulls."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary
    n_chunks = 1 + distinct.nbytes // _MAX_CHUNK_BYTES
    bounds = [len(distinct) * i // n_chunks for i in range(n_chunks + 1)]
    results = [function(distinct[start:end]) for start, end in pairwise(bounds)]
    return pa.concat_arrays(results).take(encoded.indices)


def compound_key(structure: Column | str) -> Column:
    """Return a canonical key, equal for valid structures if and only if the compound is the same."""

    @F.arrow_udf("string")
    def compound_keys(structures: pa.Array) -> pa.Array:
        return map_distinct(
            structures, lambda distinct: MolecularGraphs.read(distinct).keys()
        )

    return compound_keys(structure)


def extract_scaffold(structure: Column | str) -> Column:
    """Return the ``key`` and ``n_atoms`` of a valid structure's ring scaffold."""

    def compute_scaffolds(structures: pa.Array) -> pa.Array:
        graphs = MolecularGraphs.read(structures).scaffolds()
        columns = {
            "key": graphs.keys(),
            "n_atoms": pa.array(graphs.sizes(), pa.int32()),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    @F.arrow_udf("struct<key: string, n_atoms: int>")
    def scaffolds(structures: pa.Array) -> pa.Array:
        return map_distinct(structures, compute_scaffolds)

    return scaffolds(structure)


def scaffold_key(structure: Column | str) -> Column:
    """Return the key of a structure's scaffold; all null structures share the key ``NONE``."""
    return F.coalesce(extract_scaffold(structure)["key"], F.lit(NULL_GROUP))


def atom_valences(structure: Column | str) -> Column:
    """Return the sum of bond orders at each atom of a valid structure, in SMILES order."""

    def compute_valences(structures: pa.Array) -> pa.Array:
        graphs = MolecularGraphs.read(structures)
        offsets = np.append(0, graphs.sizes().cumsum())
        return pa.ListArray.from_arrays(
            offsets, pa.array(graphs.valences(), pa.int32())
        )

    @F.arrow_udf("array<int>")
    def valences(structures: pa.Array) -> pa.Array:
        return map_distinct(structures, compute_valences)

    return valences(structure)


def build_canonical_mapping(df: DataFrame) -> DataFrame:
    """Map each distinct valid structure to its compound's key and lexicographically first SMILES."""
    keyed = count_valid_structures(df).withColumn(
        "canonical_key", compound_key("structure")
    )
    keyed = materialize(keyed, "spellings")
    compounds = keyed.groupBy("canonical_key").agg(
        F.min("structure").alias("least_spelling"), F.count("*").alias("n_spellings")
    )
    return skew_safe_join(keyed, compounds, ["canonical_key"]).select(
        "structure", "n_rows", "least_spelling", "n_spellings", "canonical_key"
    )


def group_by_scaffold(molecules: DataFrame) -> DataFrame:
    """Return each molecule's scaffold kind and atom count, and its scaffold group's ID and size."""
    scaffolds = with_structure(molecules).select(
        "mol_id", extract_scaffold("structure").alias("scaffold")
    )
    keyed = materialize(scaffolds.select("mol_id", "scaffold.*"), "scaffolds")
    groups = keyed.groupBy("key").agg(
        F.min("mol_id").alias("group_id"), F.count("*").alias("group_size")
    )
    n_atoms = F.col("n_atoms")
    return skew_safe_join(keyed, groups, ["key"]).select(
        "mol_id",
        F.when(n_atoms > 0, "ring")
        .when(n_atoms == 0, "acyclic")
        .otherwise(NULL_GROUP)
        .alias("kind"),
        F.coalesce(n_atoms, F.lit(0)).alias("scaffold_atoms"),
        "group_id",
        "group_size",
    )
