"""Left lookups from a large fact to a dimension, safe against skew.

Order lines are heavily skewed: one customer can own a large share of all
lines, and unknown or missing keys pile up on a single value.  A plain
sort-merge join sends every row of a key to one task.  This lookup reads the
fact and picks one of two plans:

* **Broadcast** -- when the dimension's row count (known from the write that
  materialised it, or counted) is at most ``broadcast_rows`` and the selected
  columns of so many rows take at most :data:`BROADCAST_BYTES`, these columns
  are broadcast and the fact is never shuffled; hot and NULL keys cost nothing
  extra.
* **Salted shuffle** -- otherwise rows with a NULL key, which never match, are
  spread by a hash of the whole row.  Hot keys (more than ``hot_key_rows`` fact
  rows, counted exactly by a map-side-combined aggregate over the key column
  alone) are spread over ``ceil(rows / hot_key_rows)`` sub-partitions each, so no
  task gets much more than ``hot_key_rows`` rows of one key however large the
  key grows.  The dimension rows of a hot key are replicated once per
  sub-partition.  The hot keys stay a DataFrame; at most ``total fact rows /
  hot_key_rows`` of them can exist, which bounds both their broadcast and the
  replicas, so every hot key is salted, however many there are.

Adaptive skew-join splitting stays enabled as a second line of defence.

:func:`lookup_ordered_key` is a third plan, for a large dimension whose surrogate
keys follow the order of its natural ids: the position of an id among the known
ones gives its key, so marking the known ids by one bit each is all that the
order lines need, and they aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest dimension (rows) that is broadcast to every executor.
BROADCAST_ROWS_CONF = "spokehouse.join.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

#: Most bytes that a broadcast may take, by an estimate from the columns' types.
BROADCAST_BYTES = 128 << 20

#: Estimated bytes of a text value and of any other value.
TEXT_BYTES, VALUE_BYTES = 40, 8

#: Fact rows per key above which the key is treated as hot.
HOT_KEY_ROWS_CONF = "spokehouse.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes of one row in memory."""
    return sum(TEXT_BYTES if isinstance(f.dataType, T.StringType) else VALUE_BYTES for f in df.schema.fields)


def hot_keys(fact: DataFrame, key: str, min_rows: int) -> DataFrame:
    """``_hot_key`` and ``_buckets`` for every key with more than ``min_rows`` rows.

    Only the key column is read, and partial aggregation collapses each key to
    one row per task before the shuffle.
    """
    rows = F.count(F.lit(1))
    return (fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key"))
            .agg(F.ceil(rows / F.lit(min_rows)).cast("int").alias("_buckets"))
            .where(F.col("_buckets") > 1))


def row_hash(df: DataFrame) -> Column:
    """A non-negative number that differs between most rows and is the same in every run."""
    return F.abs(F.hash(*[F.col(c) for c in df.columns]) % F.lit(1 << 30))


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str,
                              right_key: str) -> DataFrame:
    """``left LEFT JOIN right`` whose rows with a NULL key don't share one task."""
    salt = F.when(F.col(left_key).isNull(), row_hash(left)).otherwise(F.lit(0))
    salted, other = left.withColumn("_salt", salt), right.where(
        F.col(right_key).isNotNull()).withColumn("_zero", F.lit(0))
    return salted.join(other, (salted[left_key] == other[right_key])
                       & (salted["_salt"] == other["_zero"]), "left").drop("_salt", "_zero")


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[tuple[str, str]], *, dim_rows: int | None = None,
           broadcast_rows: int | None = None, hot_key_rows: int | None = None) -> DataFrame:
    """``fact LEFT JOIN dim ON fact_key = dim_key``, adding dimension columns.

    ``columns`` lists ``(dimension column, output name)`` pairs.  A fact row
    that matches k dimension rows yields k rows; one that matches none stays
    once with NULL columns.
    """
    broadcast_rows = broadcast_rows if broadcast_rows is not None else _conf_int(
        fact, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    hot_key_rows = hot_key_rows if hot_key_rows is not None else _conf_int(
        fact, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)

    right = dim.where(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).alias("_lookup_key"), *[F.col(c).alias(out) for c, out in columns])
    if dim_rows is None:
        dim_rows = right.count()

    if dim_rows <= broadcast_rows and dim_rows * row_bytes(right) <= BROADCAST_BYTES:
        joined = fact.join(F.broadcast(right), fact[fact_key] == right["_lookup_key"], "left")
        return joined.drop("_lookup_key")

    hot = F.broadcast(hot_keys(fact, fact_key, hot_key_rows))
    salt = F.when(F.col(fact_key).isNull(), row_hash(fact)).otherwise(
        F.coalesce(F.pmod(row_hash(fact), F.col("_buckets")), F.lit(0)))
    salted_fact = fact.join(hot, fact[fact_key] == hot["_hot_key"], "left").withColumn(
        "_salt", salt).drop("_hot_key", "_buckets")
    salted_dim = right.join(hot, right["_lookup_key"] == hot["_hot_key"], "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1))).drop(
            "_hot_key", "_buckets")
    cond = (salted_fact[fact_key] == salted_dim["_lookup_key"]) & \
        (salted_fact["_salt"] == salted_dim["_part"])
    return salted_fact.join(salted_dim, cond, "left").drop("_lookup_key", "_salt", "_part")


#: Ids that share one row of marks, as a power of two, and the estimated bytes of such a row in memory.
BLOCK_BITS, BLOCK_BYTES = 8, 160


def _marks(dim: DataFrame, dim_key: str, surrogate: str) -> DataFrame:
    """A row for each block of 256 ids: its first key, a bit for each id it has, and the places of repeated ids."""
    place = F.col(dim_key).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    word = lambda n: F.coalesce(F.bit_or(F.when(F.shiftright(place, 6) == F.lit(n), _bit(place))), F.lit(0).cast("long"))
    further = F.filter("_places", lambda x, i: (i > 0) & (F.get("_places", i - 1) == x))
    return dim.where(F.col(dim_key).isNotNull()).groupBy(F.shiftright(dim_key, BLOCK_BITS).alias("_block")).agg(
        F.min(surrogate).alias("_first"), *[word(n).alias(f"_word{n}") for n in range(1 << BLOCK_BITS - 6)],
        F.array_sort(F.collect_list(place.cast("smallint"))).alias("_places")).withColumn("_places", further)


def _bit(place: Column, ones: int = 1) -> Column:
    return F.call_function("shiftleft", F.lit(ones).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))


def lookup_ordered_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, surrogate: str, *,
                       dim_rows: int | None = None) -> DataFrame:
    """:func:`lookup` of the one column ``surrogate``, which numbers the rows of ``dim`` without gaps by ``dim_key``.

    ``dim_key`` holds whole numbers and may repeat.  If they lie so far apart
    that their marks don't fit a broadcast, this is a plain :func:`lookup`.
    """
    limit = _conf_int(fact, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    dim_rows = dim.count() if dim_rows is None else dim_rows
    blocks = 0 if dim_rows <= limit else dim.select(F.shiftright(dim_key, BLOCK_BITS)).distinct().count()
    if not 0 < blocks <= min(limit, BROADCAST_BYTES // BLOCK_BYTES):
        return lookup(fact, dim, fact_key, dim_key, [(surrogate, surrogate)], dim_rows=dim_rows)

    marked = fact.join(F.broadcast(_marks(dim, dim_key, surrogate)), F.shiftright(fact_key, BLOCK_BITS) == F.col("_block"), "left")
    place = F.col(fact_key).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    bit, lower, at = _bit(place), F.bitwise_not(_bit(place, -1)), F.shiftright(place, 6)
    known, key = F.lit(False), F.col("_first")
    for n in range(1 << BLOCK_BITS - 6):
        word = F.col(f"_word{n}")
        known = known | ((at == F.lit(n)) & (word.bitwiseAND(bit) != F.lit(0)))
        key = key + F.when(at > F.lit(n), F.bit_count(word)).when(
            at == F.lit(n), F.bit_count(word.bitwiseAND(lower))).otherwise(F.lit(0))
    key = key + F.size(F.filter("_places", lambda x: x < place))
    keys = F.when(known, F.sequence(key, key + F.size(F.filter("_places", lambda x: x == place))))
    return marked.select(*[fact[c] for c in fact.columns], F.explode_outer(keys).alias(surrogate))
