"""Signed-ledger operators: netting amendments, group totals and refund links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_quantity(quantity: str | Column, is_amendment: Column) -> Column:
    """The quantity, negated for an amendment row (which is subtracted from the original)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.when(is_amendment, -q).otherwise(q)
