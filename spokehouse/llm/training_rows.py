"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of all documents that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def sampled(most: int, total: int, doc_id: str = "doc_id") -> Column:
    """True for about ``most`` of ``total`` rows, spread evenly and the same in every run."""
    rate = 1.0 if total <= most else most / total
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit(7)), F.lit(1 << 20)) < int(rate * (1 << 20))
