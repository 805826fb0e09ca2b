"""Money rounding and counterparty labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(amount) -> Column:
    """Round to cents with halves toward +infinity: -0.125 -> -0.12, 1.005 -> 1.0.

    Applied once, after netting. Null stays null.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.floor(amount * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def counterparty_label(cpty_id) -> Column:
    """``'CPTY '`` plus the id left-padded with zeros to at least 4 characters.

    Longer ids are never truncated, so ``'12345'`` gives ``'CPTY 12345'``.
    """
    cpty_id = F.col(cpty_id) if isinstance(cpty_id, str) else cpty_id
    width = F.greatest(F.length(cpty_id), F.lit(4))
    return F.concat(F.lit("CPTY "), F.lpad(cpty_id, width, "0"))


def position_change(volume, lot_size, value_change) -> Column:
    """Contracts times shares per contract times the change in option value."""
    volume, lot_size, value_change = (
        F.col(c) if isinstance(c, str) else c for c in (volume, lot_size, value_change)
    )
    return volume.cast("double") * lot_size * value_change
