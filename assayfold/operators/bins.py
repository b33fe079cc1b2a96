"""Equal-frequency label bins for stratifying folds."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import comparable, is_finite
from assayfold.operators.quantiles import count_by, with_quantiles
from assayfold.sources.tables import require_columns

MAX_BINS = 10


def labelled(molecules: DataFrame) -> DataFrame:
    """Keep the rows with a finite ``pic50``."""
    require_columns(molecules, "pic50")
    return molecules.filter(is_finite("pic50"))


@dataclass(frozen=True)
class LabelBins:
    """Right-closed quantile bins. Equal labels always fall in the same bin.

    ``edges`` maps each distinct edge, in ascending order, to the number of quantiles equal to it.
    """

    edges: dict[float, int]
    n_labels: int

    @classmethod
    def fit(cls, molecules: DataFrame, max_bins: int = MAX_BINS) -> LabelBins:
        """Fit bins to the exact quantiles of the finite labels, with no more bins than labels."""
        levels = {f"edge_{step}": step / max_bins for step in range(max_bins + 1)}
        labels = labelled(molecules)
        total = F.coalesce(F.sum("n_rows"), F.lit(0))
        summary = with_quantiles(
            count_by(labels, "pic50"),
            [],
            "pic50",
            levels,
            total.alias("n_labels"),
            superset=labels,
        )
        n_labels, *edges = summary.select("n_labels", *map(comparable, levels)).first()
        if n_labels == 0:
            return cls({}, 0)
        if n_labels < max_bins:
            return cls.fit(molecules, n_labels)
        return cls(dict(sorted(Counter(edges).items())), n_labels)

    @property
    def n_bins(self) -> int:
        """The number of bins, which is 1 if all labels are equal."""
        return max(len(self.edges) - 1, 1)

    def assign(self, molecules: DataFrame) -> DataFrame:
        """Keep the labelled rows and add their ``bin`` index."""
        above_edges = [
            (F.col("bin") > edge).cast("int") for edge in list(self.edges)[1:-1]
        ]
        df = labelled(molecules).withColumn("bin", comparable("pic50"))
        return df.withColumn("bin", sum(above_edges, F.lit(0)))

    def count_groups(
        self, binned: DataFrame, key: Column | str, *extra_aggs: Column
    ) -> DataFrame:
        """Group by ``key`` and compute ``n_molecules``, ``bin_counts`` and ``extra_aggs``."""
        counts = [F.count_if(F.col("bin") == index) for index in range(self.n_bins)]
        return binned.groupBy(key).agg(
            F.count("*").alias("n_molecules"),
            F.array(*counts).alias("bin_counts"),
            *extra_aggs,
        )
