"""Conversions between IC50 in nanomolar and pIC50, the negative log10 of molar IC50."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Concentrations are clipped to this minimum, so zero and negative readings convert to pIC50 19.
MIN_IC50_NM = 1e-10


def to_pic50(ic50_nm: Column) -> Column:
    """Convert IC50 in nM to pIC50, preserving nulls."""
    return 9.0 - F.log10(F.when(ic50_nm < MIN_IC50_NM, MIN_IC50_NM).otherwise(ic50_nm))


def to_ic50_nm(pic50: Column) -> Column:
    """Convert pIC50 to IC50 in nM without clipping, preserving nulls."""
    return F.pow(F.lit(10.0), 9.0 - pic50)
