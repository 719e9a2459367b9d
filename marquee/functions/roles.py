"""Account role codes.

Roles are stored as ordinals, sent by name in JSON, and shown with a label.
The ordinal order is part of the stored data and must not change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role names and display labels, by ordinal 0..3.
ROLE_NAMES = ("ADMIN", "DEV", "BASIC_USER", "LOCKED")
ROLE_LABELS = ("Admin", "Dev", "Basic User", "Locked")

ADMIN = 0
BASIC_USER = 2


def _lookup(values: tuple[str, ...], ordinal: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    in_range = ordinal.isNotNull() & (ordinal >= 0) & (ordinal < len(values))
    return F.when(in_range, F.get(arr, ordinal.cast("int")))


def role_name(ordinal: Column) -> Column:
    """Ordinal to name; null for any value outside 0..3."""
    return _lookup(ROLE_NAMES, ordinal)


def role_label(ordinal: Column) -> Column:
    """Ordinal to display label; null for any value outside 0..3."""
    return _lookup(ROLE_LABELS, ordinal)


def role_ordinal(name: Column) -> Column:
    """Exact, case-sensitive name to ordinal; null for anything else."""
    arr = F.array(*[F.lit(v) for v in ROLE_NAMES])
    pos = F.array_position(arr, name)
    return F.when(name.isNotNull() & (pos > 0), (pos - 1).cast("int"))


def is_admin_claim(requester_role: Column) -> Column:
    """True exactly when the claimed role is the string ``ADMIN``; null claims fail."""
    return F.coalesce(requester_role == F.lit("ADMIN"), F.lit(False))
