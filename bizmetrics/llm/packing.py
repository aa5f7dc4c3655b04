"""Packing documents into as few training sequences as possible.

Every document is encoded, ends with an end token, and goes into a sequence
whole.  Only longer documents are cut, into full sequences after a first piece
that takes the rest.

How many pieces there are of each length is all that the packing depends on,
and that is a small table however many documents there are.  ``plan`` turns it
into fillings, and Spark gives each piece its place by its rank among the
pieces of its length.

Plans come from bin completion.  The longest piece left must go somewhere, so
the ways to fill the room beside it are enumerated, those that waste least
first.  Fillings that another one dominates are left out: it can take their
pieces' places with pieces at least as long.  Best-fit plans come first and are
kept until the search finds one with fewer sequences.  Such a plan may waste only
so much in all, which ends most branches early.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .common import written
from .tokenizing import encoder

#: Pieces of one length are ranked in at least this many shares, so that a common length is not
#: one task, and in more if a share would have more than ``SHARE_ROWS`` pieces.
SHARES, SHARE_ROWS = 256, 1_000_000
#: Shares of a sequence that a best-fit plan may leave empty before it looks for a better filling.
SPARE = (0, 1 / 512, 1 / 128, 1 / 32, 1)
#: Fillings that the search for a plan with fewer sequences tries before it keeps the best one so far.
TRIES = 5_000
#: Sequences at the end of a best-fit plan that the search may fill anew.  The ones before are nearly full.
LAST = 200

PIECES = "array<struct<piece: int, start: bigint, length: int, ids_crc32: bigint>>"


def pieces(text: Column, tokenizer: str, end_id: int, capacity: int) -> Column:
    """The pieces of a text column; a null text is a document of only its end token."""

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        encode, out = encoder(tokenizer).encode, []
        for text in texts:
            ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
            first = len(ids) % capacity or capacity
            edges = [0, *range(first, len(ids) + 1, capacity)]
            out.append([
                {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                for k, (a, b) in enumerate(zip(edges, edges[1:]))
            ])
        return pd.Series(out, dtype=object)

    return cut(text)


def _dominates(filling: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the pieces of ``other`` fit into those of ``filling``, several into one if need be."""
    if not other:
        return True
    longest, rest = other[0], other[1:]
    tried = set()
    for k, room in enumerate(filling):
        if room >= longest and room not in tried:
            tried.add(room)
            if _dominates((*filling[:k], room - longest, *filling[k + 1 :]), rest):
                return True
    return False


def fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with the pieces left, longest first in each.

    They leave at most ``waste`` and come in the order of what they leave.  Of
    equally full ones, those without short pieces come first, as short ones are
    easier to place later.
    """
    sizes = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    # bit ``s`` of ``sums[k]`` tells whether pieces of the ``k`` longest sizes can add up to ``s``
    sums, within = [1], (2 << room) - 1
    for size in sizes:
        reached, left, copies = sums[-1], min(counts[size], room // size), 1
        while left:
            copies = min(copies, left)
            reached |= reached << size * copies & within
            left, copies = left - copies, 2 * copies
        sums.append(reached)

    def exactly(total: int, most: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for k in range(most):  # the shortest piece's size
            if sums[k + 1] >> total & 1:
                for copies in range(1, min(counts[sizes[k]], total // sizes[k]) + 1):
                    rest = total - copies * sizes[k]
                    if sums[k] >> rest & 1:
                        for more in exactly(rest, k):
                            yield (*more, *(sizes[k],) * copies)

    earlier: list[tuple[int, ...]] = []
    for total in range(room, max(room - waste, 0) - 1, -1):
        if sums[-1] >> total & 1:
            for filling in exactly(total, len(sizes)):
                if not any(_dominates(better, filling) for better in earlier):
                    yield filling
                    earlier = [*earlier[-30:], filling]


def best_fit(lengths: list[int], counts: dict[int, int], room: int) -> tuple[int, ...]:
    """Always the longest piece that still fits."""
    out = []
    for size in reversed(lengths[: bisect.bisect_right(lengths, room)]):
        copies = min(counts[size], room // size)
        out += [size] * copies
        room -= copies * size
    return tuple(out)


def _best_fit_plan(histogram: dict[int, int], capacity: int, spare: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan that looks for the fullest filling where the best-fit one leaves more than ``spare``."""
    counts = dict(histogram)
    lengths, out = sorted(counts), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        room = capacity - longest
        added = best_fit(lengths, counts, room)
        filling = (longest, *(added if room - sum(added) <= spare else next(fillings(counts, room, room))))
        counts[longest] += 1
        need = Counter(filling)
        times = min(counts[n] // c for n, c in need.items())
        for n, c in need.items():
            counts[n] -= times * c
            if not counts[n]:
                lengths.remove(n)
        out.append((filling, times))
    return out


def least_sequences(histogram: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    Pieces of more than half a sequence need one each.  Those of at least ``k``
    tokens can only share it if it has that much room.
    """
    count, total = np.zeros(capacity + 2, np.int64), np.zeros(capacity + 2, np.int64)
    for n, c in histogram.items():
        count[n], total[n] = c, n * c
    count, total = (np.cumsum(x[::-1])[::-1] for x in (count, total))  # of at least so many tokens
    half, least = capacity // 2 + 1, 0
    for k in range(1, half + 1):
        alone = count[capacity - k + 1] if capacity - k + 1 >= half else count[half]
        shared = count[half] - alone
        room = shared * capacity - (total[half] - total[max(capacity - k + 1, half)])
        small = total[k] - total[half]
        least = max(least, int(alone + shared + max(0, -(-(small - room) // capacity))))
    return least


def _search(histogram: dict[int, int], capacity: int, most: int) -> list[tuple[int, ...]] | None:
    """Fillings for at most ``most`` sequences, or None if none were found within ``TRIES``."""
    counts = dict(histogram)
    waste = most * capacity - sum(n * c for n, c in counts.items())
    path: list[tuple[int, ...]] = []
    seen: dict[int, int] = {}

    def choices() -> Iterator[tuple[int, ...]]:
        longest = max(counts)
        left = {**counts, longest: counts[longest] - 1}
        for added in fillings(left, capacity - longest, waste):
            yield (longest, *added)

    def use(filling: tuple[int, ...], times: int) -> None:
        for n in filling:
            counts[n] = counts.get(n, 0) - times
            if not counts[n]:
                del counts[n]

    open_choices = [choices()]
    for _ in range(TRIES):
        filling = next(open_choices[-1], None)
        while filling is None:
            open_choices.pop()
            if not path:
                return None
            last = path.pop()
            use(last, -1)
            waste += capacity - sum(last)
            filling = next(open_choices[-1], None)
        use(filling, 1)
        waste -= capacity - sum(filling)
        path.append(filling)
        if not counts:
            return path
        state = hash(frozenset(counts.items()))
        # the same pieces were left before, with as much to waste
        known = seen.get(state, -1) >= waste
        seen[state] = max(waste, seen.get(state, -1))
        open_choices.append(iter(()) if known else choices())
    return None


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often to use each, for ``{length: pieces}``."""
    histogram = {n: c for n, c in histogram.items() if c > 0}
    least, best, fewest = least_sequences(histogram, capacity), [], None
    for spare in SPARE:
        found = _best_fit_plan(histogram, capacity, int(spare * capacity))
        sequences = sum(times for _, times in found)
        if fewest is None or sequences < fewest:
            best, fewest = found, sequences
        if fewest <= least:
            return best
    # the last sequences are searched again; all of them if there are few
    kept, late, size = list(best), Counter(), 0
    while kept and size < LAST:
        filling, times = kept.pop()
        part = min(times, LAST - size)
        if part < times:
            kept.append((filling, times - part))
        size += part
        for n in filling:
            late[n] += part
    while fewest > least and (found := _search(late, capacity, size - 1)):
        fewest, size = fewest - size + len(found), len(found)
        best = [*kept, *((filling, 1) for filling in found)]
    return best


def _slots(planned: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length: first rank, first sequence, offset of the slots, in the order of rank."""
    slots: dict[int, list] = {}
    taken: dict[int, int] = {}
    first = 0
    for filling, times in planned:
        offset = 0
        for n in filling:
            slots.setdefault(n, []).append((taken.get(n, 0), first, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        first += times
    return {n: np.array(rows, np.int64) for n, rows in slots.items()}


def pack(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Return one row for each piece, with its sequence and its place there.

    Columns: ``<key>, piece, start, length, ids_crc32, sequence_id, offset``.
    Sequences are filled without gaps from 0.  Rows with a null or repeated key
    are documents of their own.
    """
    cut = df.select(F.col(key).alias("key"), F.explode(pieces(F.col(text), tokenizer, end_id, capacity)).alias("p"))
    # the row's number tells repeated and null keys apart
    cut = written(cut.select("key", "p.*", F.monotonically_increasing_id().alias("id")), "packing")
    # at most ``capacity`` rows, whatever the size of the corpus
    histogram = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    shares = max(SHARES, max(histogram.values(), default=0) // SHARE_ROWS)
    cut = cut.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
    counts = cut.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(W.partitionBy("length").orderBy("share").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumn("before", before)
    slots = df.sparkSession.sparkContext.broadcast(_slots(plan(histogram, capacity)))

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, rank = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.empty(len(n), np.int64), np.empty(len(n), np.int64)
        for size in np.unique(n):
            rows = n == size
            table = slots.value[int(size)]
            at = np.searchsorted(table[:, 0], rank[rows], side="right") - 1
            sequence[rows], offset[rows] = table[at, 1] + rank[rows] - table[at, 0], table[at, 2]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    order = W.partitionBy("length", "share").orderBy("id")
    ranked = cut.withColumn("row", F.row_number().over(order) - 1).join(counts.select("length", "share", "before"), ["length", "share"])
    placed = ranked.withColumn("at", place("length", F.col("before") + F.col("row")))
    return placed.select(F.col("key").alias(key), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "at.*")
