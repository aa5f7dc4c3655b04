"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set if more than half of the text's shingle hashes
have it.  Documents are linked if their fingerprints differ in few bits, and
linked documents form groups.

Fingerprints within ``distance`` bits agree on at least one of
``distance + 1`` blocks of bits.  So each distinct fingerprint goes once to
each of its blocks, and fingerprints that share a block are searched with the
hierarchical index of ``gray_index``.  Exact copies meet as one fingerprint
before this.  A block value with more than ``SLICE`` fingerprints is cut into
slices, and each pair of slices is a unit of work, so no task holds more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written
from .components import connected_components
from .gray_index import linked_groups

#: Fingerprints of one block value that a task takes at once.
SLICE = 1_000_000
#: Fingerprints gathered before the index is built; whole block values only.
GATHER = 500_000


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """SimHash of the shingles of ``words`` words, as a signed 64-bit number.

    Words are split at ASCII white space and A-Z are lower-cased.  A text with
    fewer words is one shingle; a text without words, or a null one, is 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    count = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return simhash(text)


def near_links(codes: DataFrame, distance: int, slice_rows: int = SLICE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits.

    ``codes`` has the distinct fingerprints in ``fp``.  The links span each
    group of near fingerprints without listing all of its pairs.
    """
    edges = [round(64 * k / (distance + 1)) for k in range(distance + 2)]
    block = lambda k: F.shiftrightunsigned("fp", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))
    keyed = codes.select("fp", F.posexplode(F.array(*(block(k) for k in range(distance + 1)))).alias("block", "value"))
    large = keyed.groupBy("block", "value").count().where(F.col("count") > slice_rows).select(
        "block", "value", F.ceil(F.col("count") / slice_rows).cast("int").alias("slices")
    )
    keyed = keyed.join(large, ["block", "value"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda t: F.struct(F.least(t, own).alias("s"), F.greatest(t, own).alias("t")))
    parts = keyed.select("fp", "block", "value", F.explode(pairs).alias("part")).select("fp", "block", "value", "part.*")
    key = ["block", "value", "s", "t"]

    def link(batches):
        def linked(tables):
            table = pa.Table.from_batches(tables)
            columns = [table[c].to_numpy() for c in key]
            new = np.zeros(len(table), bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            a, b = linked_groups(table["fp"].to_numpy().view(np.uint64), np.cumsum(new), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held, rows = [], 0
        for batch in batches:
            if not len(batch):
                continue
            if rows >= GATHER:
                # cut where the key changes, so that every group stays whole
                last = [held[-1][c][-1].as_py() for c in key]
                same = np.ones(len(batch), bool)
                for c, value in zip(key, last):
                    same &= batch[c].to_numpy() == value
                cut = int(same.sum())
                if cut < len(batch):
                    yield linked([*held, batch.slice(0, cut)])
                    held, rows, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows += len(batch)
        if held:
            yield linked(held)

    return parts.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a bigint, b bigint")


def _members(rows: DataFrame, distance: int) -> DataFrame:
    """Each distinct ``fp`` of ``rows`` with its smallest ``key``, called ``first``, and its group ``root``."""
    first = rows.groupBy("fp").agg(F.min("key").alias("first"))
    groups = connected_components(near_links(first.select("fp"), distance))
    root = F.coalesce("component", "fp")
    members = first.join(groups, first["fp"] == groups["node"], "left").select("fp", "first", root.alias("root"))
    return written(members, "simhash")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """Return ``<key>, fp, component_id`` for each row of ``df``.

    ``component_id`` is the smallest key among all rows reachable over links
    of at most ``distance`` differing bits, the row itself included.  Rows
    with a null key take part and get their group's smallest key; it is null
    only if the whole group has none.  Repeated rows stay repeated.
    """
    rows = written(df.select(F.col(key).alias("key"), fingerprints(F.col(text), words).alias("fp")), "simhash")
    members = _members(rows, distance)
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(lowest, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("key").alias(key), "fp", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest key.

    Rows with a null key stay only if their whole group has none.  Different
    texts under one key are in groups of their own, and each group keeps a row.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), fingerprints(F.col(text), words).alias("fp"))
    rows = written(rows, "simhash")
    best = F.min(F.struct(F.col("first").isNull().alias("nameless"), "first", "fp")).alias("best")
    kept = _members(rows.select("key", "fp"), distance).groupBy("root").agg(best)
    kept = kept.select(F.col("best.first").alias("first"), F.col("best.fp").alias("kept"))
    found = rows.join(kept, (rows["fp"] == kept["kept"]) & rows["key"].eqNullSafe(kept["first"]), "left_semi")
    return found.dropDuplicates(["key", "fp"]).select("row.*")
