"""Reusable DataFrame operators: cleaning, profiling, analytics and keys."""

from ledgerloom.operators import analytics, cleaning, keys

__all__ = ["analytics", "cleaning", "keys"]
