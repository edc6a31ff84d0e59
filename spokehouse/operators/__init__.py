"""Reusable DataFrame transforms."""

from .dedup import latest_per_key
from .joins import lookup
from .keys import assign_dense_key
from .periods import change_label, previous_present, running

__all__ = ["assign_dense_key", "change_label", "latest_per_key", "lookup",
           "previous_present", "running"]
