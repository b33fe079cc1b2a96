"""Cleaning of raw measurements and aggregation of replicates into a single label."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import is_missing, null_if_missing, parse_number
from assayfold.functions.smiles import is_valid, extract_structure
from assayfold.functions.units import to_pic50
from assayfold.operators.quantiles import sketch_merge_key, count_by, with_quantiles
from assayfold.operators.structures import compound_key, filter_valid, map_distinct
from assayfold.runtime import filter_without_pushdown, materialize, get_parallelism
from assayfold.sources.tables import require_columns

# Labels outside this inclusive range are dropped before replicates are aggregated.
MIN_PIC50, MAX_PIC50 = 6.0, 10.0

KeyFunction = Callable[[Column], Column]


def with_label(raw: DataFrame) -> DataFrame:
    """Add a numeric pIC50 ``label`` parsed from ``pic50``, falling back to ``ic50_nm``.

    The source column is chosen from the schema, so one table never mixes the two.
    """
    require_columns(raw, "smiles")
    if "pic50" in raw.columns:
        return raw.withColumn("label", parse_number(F.col("pic50")))
    if "ic50_nm" in raw.columns:
        parsed = raw.withColumn("label", parse_number(F.col("ic50_nm")))
        return parsed.withColumn("label", to_pic50(F.col("label")))
    raise ValueError(
        f"no activity column, neither pIC50 nor IC50; found {', '.join(raw.columns)}"
    )


def filter_plausible_labels(labelled: DataFrame) -> DataFrame:
    """Keep the rows with an in-range ``label`` and add an unvalidated ``structure`` column."""
    plausible = filter_without_pushdown(
        labelled, F.col("label").between(MIN_PIC50, MAX_PIC50)
    )
    return plausible.withColumn("structure", extract_structure("smiles"))


def accepted(labelled: DataFrame) -> DataFrame:
    """Add ``structure`` and keep the rows where it is valid and ``label`` is in range."""
    return filter_valid(filter_plausible_labels(labelled))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add ``structure``, ``label`` and the first rejection ``reason`` (null for accepted rows)."""
    label = F.col("label")
    reason = (
        F.when(is_missing(F.col("smiles")), "missing_smiles")
        .when(is_missing(F.col("pic50")), "missing_label")
        .when(label.isNull(), "not_a_number")
        .when(~is_valid(F.col("structure")), "invalid_structure")
        .when(label < MIN_PIC50, "below_range")
        .when(label > MAX_PIC50, "above_range")
    )
    parsed = with_label(raw).withColumn("structure", extract_structure("smiles"))
    return parsed.withColumn("reason", reason)


def compound_medians(labelled: DataFrame, **count_distinct: str) -> DataFrame:
    """Return each compound's lexicographically smallest SMILES, median label and row count.

    Each keyword argument ``name=column`` adds the distinct count of ``column`` as ``name``.
    """
    counts = _materialize_replicate_counts(
        filter_plausible_labels(labelled),
        "structure",
        "label",
        *count_distinct.values(),
    )
    keyed = filter_valid(_cluster_by_text(counts)).withColumn(
        "compound", compound_key("structure")
    )
    compounds = with_quantiles(
        keyed,
        ["compound"],
        "label",
        {"pic50": 0.5},
        F.min("structure").alias("smiles"),
        F.sum("n_rows").alias("n_rows"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in count_distinct.items()
        ),
        superset=counts,
    )
    return compounds.select("smiles", "pic50", "n_rows", *count_distinct)


def structure_medians(labelled: DataFrame) -> DataFrame:
    """Return the median ``label`` per valid structure string, validating each only once."""
    counts = _materialize_replicate_counts(
        filter_plausible_labels(labelled), "structure", "label"
    )
    return filter_valid(with_quantiles(counts, ["structure"], "label", {"label": 0.5}))


def replicate_spread(labelled: DataFrame) -> DataFrame:
    """Return each valid structure's label min, max and quartiles, with row and lab counts."""
    summary = with_quantiles(
        _materialize_replicate_counts(
            filter_plausible_labels(labelled), "structure", "label", "lab"
        ),
        ["structure"],
        "label",
        {"q1": 0.25, "median_pic50": 0.5, "q3": 0.75},
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("lab").alias("n_labs"),
        F.min("label").alias("min_pic50"),
        F.max("label").alias("max_pic50"),
    )
    return filter_valid(summary).select(
        "structure",
        "n_rows",
        "n_labs",
        "min_pic50",
        "q1",
        "median_pic50",
        "q3",
        "max_pic50",
    )


def approximate_medians(labelled: DataFrame, sketch_size: int = 2048) -> DataFrame:
    """Estimate each valid structure's median in fixed memory (about 0.1% rank error by default).

    Per-split sketches are merged in two stages to avoid skew, so that no single task receives
    every sketch for a hot key such as a control compound.
    """
    sketch = F.kll_sketch_agg_double("label", sketch_size).alias("sketch")
    grouped = filter_plausible_labels(labelled).groupBy("structure", sketch_merge_key())
    partials = grouped.agg(F.count("*").alias("n"), sketch)
    merged = F.kll_merge_agg_double("sketch", sketch_size)
    median = F.kll_sketch_get_quantile_double(merged, F.lit(0.5))
    medians = partials.groupBy("structure").agg(
        F.sum("n").alias("n_rows"), median.alias("pic50")
    )
    return filter_valid(medians)


def medians_by_key(labelled: DataFrame, key_function: KeyFunction) -> DataFrame:
    """Return the median label per ``key_function(smiles)``, dropping rows with a null key.

    Wrap a plain Python function with :func:`make_python_key_function`.
    """
    counts = _materialize_replicate_counts(
        filter_plausible_labels(labelled), "smiles", "label"
    )
    keyed = _cluster_by_text(counts).withColumn("parent", key_function(F.col("smiles")))
    return with_quantiles(
        filter_without_pushdown(keyed, F.isnotnull("parent")),
        ["parent"],
        "label",
        {"pic50": 0.5},
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(extract_structure("smiles")).alias("n_structures"),
        superset=counts,
    )


def strip_salts(cell: Column) -> Column:
    """Return the longest dot-separated fragment of a structure, or null if it is invalid.

    Ties go to the lexicographically smallest fragment.
    """
    structure = extract_structure(cell)
    fragments = F.transform(
        F.split(structure, r"\."),
        lambda frag: F.struct(-F.length(frag), frag.alias("piece")),
    )
    parent = F.when(structure.contains("."), F.array_min(fragments)["piece"]).otherwise(
        structure
    )
    return F.when(is_valid(structure), parent)


def make_python_key_function(function: Callable[[str], str | None]) -> KeyFunction:
    """Wrap a SMILES-to-key Python function, such as a chemistry toolkit's, in an Arrow UDF.

    If the function raises, the value gets a null key and the job continues. ``ImportError`` is
    re-raised, since it would otherwise silently drop every row.
    """

    def key_or_none(cell: str) -> str | None:
        try:
            key = function(cell)
        except ImportError:
            raise
        except Exception:
            return None
        return None if key is None else str(key)

    def compute_keys(cells: pa.Array) -> pa.Array:
        return pa.array([key_or_none(cell) for cell in cells.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def custom_keys(cells: pa.Array) -> pa.Array:
        return map_distinct(cells, compute_keys)

    return custom_keys


def load_canonicalizer(name: str) -> KeyFunction:
    """Load a SMILES canonicalizer named as ``module:function`` and wrap it as a key function."""
    canonicalize = make_python_key_function(pkgutil.resolve_name(name))
    return lambda cell: canonicalize(extract_structure(null_if_missing(cell)))


def _materialize_replicate_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Materialize the row counts by ``columns``, so that the source is read and parsed once."""
    return materialize(count_by(df, *columns), "tallies")


def _cluster_by_text(counts: DataFrame) -> DataFrame:
    """Cluster rows by SMILES string, so that each string's key is computed roughly once.

    Range partitioning on all grouping columns still splits a hot key across partitions.
    """
    columns = counts.drop("n_rows").columns
    partitioned = counts.repartitionByRange(
        get_parallelism(counts.sparkSession), *columns
    )
    return partitioned.sortWithinPartitions(columns[0])
