"""Bitmap encoding that packs 64 consecutive integers into one 64-bit word per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_and_bit(column: str) -> tuple[Column, Column]:
    """Return an integer column's word index and bit mask. Null maps to a null index and bit 0."""
    return F.shiftright(column, 6), F.expr(f"shiftleft(1L, int(nvl({column}, 0) & 63))")
