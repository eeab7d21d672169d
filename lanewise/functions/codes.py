"""Normalization for matching codes that differ only in case or surrounding spaces."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(code: str) -> Column:
    """Trim spaces and uppercase ASCII letters. Other characters are unchanged, regardless of locale."""
    return F.expr(f"translate(trim({code}), '{ascii_lowercase}', '{ascii_uppercase}')")
