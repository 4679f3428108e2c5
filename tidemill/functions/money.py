"""Monetary expressions. Amounts are doubles; totals that need exact addition and subtraction use integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point tolerance for comparing amounts.
HALF_CENT = 0.005


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    return F.round(amount * 100).cast("bigint")


def line_amount() -> Column:
    """Return unit price times quantity for an order item or cart line."""
    return F.col("price") * F.col("quantity")
