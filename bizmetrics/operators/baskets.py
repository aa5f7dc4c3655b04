"""How many owners two things have in common.

Counting pairs owner by owner costs the square of what each one owns.  So
owners of few things list their pairs, and those of many are counted through
bitmaps: each thing has a bit for each owner, and the common owners of two
things are the bits that both have set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session

#: Owners of more things than this are counted through bitmaps.
MANY = 32
#: Owners times things that a bitmap covers at once.
CELLS = 16_000_000


def _bitmap_pairs(baskets: list[np.ndarray]) -> pa.RecordBatch:
    """Pairs of things with their number of common owners among ``baskets``."""
    things, column = np.unique(np.concatenate(baskets), return_inverse=True)
    owned = np.zeros((len(things), len(baskets)), bool)
    owned[column, np.repeat(np.arange(len(baskets)), [len(b) for b in baskets])] = True
    bits = np.packbits(owned, axis=1)
    firsts, seconds, counts = [], [], []
    for k in range(len(things) - 1):
        common = np.bitwise_count(bits[k + 1 :] & bits[k]).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(common)
        firsts.append(np.full(len(found), things[k]))
        seconds.append(things[k + 1 :][found])
        counts.append(common[found])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (firsts, seconds, counts)], ["a", "b", "common"])


def _count_many(batches):
    held, cells = [], 0
    for batch in batches:
        for basket in batch.column(0):
            held.append(np.asarray(basket.values, np.int64))
            cells += len(held[-1])
            # the bitmap has a row for each thing, of which there are at most ``cells``
            if len(held) * cells >= CELLS and len(held) * len(np.unique(np.concatenate(held))) >= CELLS:
                yield _bitmap_pairs(held)
                held, cells = [], 0
    if held:
        yield _bitmap_pairs(held)


def common_owners(df: DataFrame, owner: str, thing: str, many: int = MANY) -> tuple[DataFrame, DataFrame]:
    """Owners of each thing, and of each two things that share any.

    Returns ``thing, owners`` and ``a, b, common`` with ``a < b``.  ``thing``
    must be a whole number.  Repeated rows count once; rows without an owner
    or a thing don't count.
    """
    known = df.where(F.col(owner).isNotNull() & F.col(thing).isNotNull())
    baskets = known.groupBy(F.col(owner).alias("owner")).agg(F.sort_array(F.collect_set(F.col(thing).cast("long"))).alias("things"))
    baskets = session.written(baskets, "baskets")
    owners = baskets.select(F.explode("things").alias("thing")).groupBy("thing").agg(F.count("*").alias("owners"))
    few = baskets.where(F.size("things").between(2, many)).select("things", F.explode("things").alias("a"))
    pairs = few.select("a", F.explode(F.filter("things", lambda b: b > F.col("a"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("common"))
    counted = baskets.where(F.size("things") > many).select("things").mapInArrow(_count_many, "a bigint, b bigint, common bigint")
    return owners, pairs.unionAll(counted).groupBy("a", "b").agg(F.sum("common").alias("common"))
