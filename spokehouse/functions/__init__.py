"""Column expressions used by the warehouse jobs."""

from . import arith, cleanse, dates

__all__ = ["arith", "cleanse", "dates"]
