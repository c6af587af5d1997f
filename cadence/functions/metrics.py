"""Exact KPI arithmetic shared by the KPI and classifier operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, rounded half up to 2 decimals, computed in integers.

    Rounding in integers keeps 201 of 20,000 at exactly 1.01, which rounding the
    double quotient does not guarantee.  A zero or null denominator gives null.
    """
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    hundredths = idiv(F.lit(20000) * num + den, F.lit(2) * den)
    return F.when(den > 0, hundredths / F.lit(100.0))


def rate_per_unit(count: Column, units: int) -> Column:
    """count / units rounded half up to 2 decimals, computed in integers (count >= 0)."""
    hundredths = idiv(F.lit(200) * count.cast("bigint") + F.lit(units), F.lit(2 * units))
    return hundredths / F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def classification_metrics(tp: Column, fp: Column, tn: Column, fn: Column) -> list[Column]:
    """Precision, recall, F1 and accuracy from confusion cells, each 0.0 on a zero denominator.

    F1 is computed as 2TP / (2TP + FP + FN), which equals the harmonic mean of
    precision and recall and compares exactly between candidates.
    """
    return [
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
    ]
