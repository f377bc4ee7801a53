"""Tail probabilities for significance tests, using the Commons Math library bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGLIGIBLE = 1e-12


def _special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return F.java_method(java_class, F.lit(method_name), *double_args).cast("double")


def zero_if_negligible(value: Column) -> Column:
    """Replace a probability or density below ``NEGLIGIBLE`` with 0 to suppress numerical noise."""
    return F.when(value < NEGLIGIBLE, 0.0).otherwise(value)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value. ``dof`` must be positive."""
    return _special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def correlation_p_value(r: Column, dof: Column) -> Column:
    """Return the two-sided Student's t-test p-value for a Pearson correlation ``r``."""
    return _special_function(
        "Beta", "regularizedBeta", (1 - r) * (1 + r), dof / 2, F.lit(0.5)
    )
