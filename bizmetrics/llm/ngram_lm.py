"""Scoring texts with n-gram counts held in a log-frequency Bloom filter.

Training counts all words and word pairs.  A pair's count is rounded down to a
power of two, and the filter holds the pair once for each power up to it.  A
worker finds a count again by asking for one power after another until the
filter says no.  So the counts of millions of pairs need a few bits each, and
the filter can be sent to every worker.  If a corpus has more pairs than one
filter may hold, they are dealt over several, and the texts are scored with one
after another; what each adds to a text's score is summed.

A word's probability after another mixes the pair's count with the word's own
probability, which counts for ``STRENGTH`` observations.  Single words have
exact counts: the frequent ones are in a table of bounded size that workers
get with the filter.  If a corpus has more words, the rare ones are dealt over
further tables, and a pass with each notes their counts beside the texts first.

Words are split at ASCII white space, with A-Z in lower case.  Each text ends
with an end token.  A null text has only that one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

#: Observations that a word's own probability counts for.
STRENGTH = 2000.0
#: Words in a table that workers get; more words take further tables.
FREQUENT = 1 << 22
#: Bits for each pair and power of two, bits set for it, and the largest filter sent to workers.
BITS, PROBES, FILTER_BYTES = 10, 4, 256 << 20
#: The filter is built in segments of this many bits; a pair stays within one.
SEGMENT = 1 << 20
#: Segments that a task fills.
TASK_SEGMENTS = 4
#: Tokens that a task counts at once, and that it scores at once.
COUNT_BLOCK, SCORE_BLOCK = 1 << 19, 1 << 17

_END = xxhash.xxh64_intdigest(b"")


def token_hashes(text: str | None) -> list[int]:
    """A hash for each word and for the end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return [*map(xxhash.xxh64_intdigest, words), _END]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix(_mix(first) + second)


def _blocks(texts, tokens: int):
    """Token hashes of texts with about ``tokens`` tokens in all, and how many each text has."""
    hashes, held = [], 0
    for text in texts:
        hashes.append(np.array(token_hashes(text), np.uint64))
        held += len(hashes[-1])
        if held >= tokens:
            yield np.concatenate(hashes), np.array([len(h) for h in hashes])
            hashes, held = [], 0
    if hashes:
        yield np.concatenate(hashes), np.array([len(h) for h in hashes])


def _inner(sizes: np.ndarray) -> np.ndarray:
    """Positions of tokens that follow another token of their text."""
    inner = np.ones(int(sizes.sum()), bool)
    inner[np.r_[0, np.cumsum(sizes)[:-1]]] = False
    return np.flatnonzero(inner)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``words, key, n``: how often each word (1) and each pair (2) occurs in the frame's only column."""

    def count(batches):
        for hashes, sizes in _blocks((x.as_py() for batch in batches for x in batch.column(0)), COUNT_BLOCK):
            at = _inner(sizes)
            for words, keys in ((1, hashes), (2, pair_keys(hashes[at - 1], hashes[at]))):
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), words, np.int8)), pa.array(keys.view(np.int64)), pa.array(n)], ["words", "key", "n"])

    return texts.mapInArrow(count, "words tinyint, key bigint, n bigint").groupBy("words", "key").agg(F.sum("n").alias("n"))


class CountFilter:
    """Counts rounded down to powers of two, found by repeated membership probes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(keys: np.ndarray, power: int, segments: int) -> np.ndarray:
        """The bits of a key for one power of two, as ``PROBES`` rows."""
        start = (keys >> np.uint64(20)) % np.uint64(segments) * np.uint64(SEGMENT)
        h = _mix(keys + np.array([power * 0x9E3779B97F4A7C15 % 2**64], np.uint64))
        step = (h >> np.uint64(32)) | np.uint64(1)
        return np.stack([start + (h + np.uint64(k) * step) % np.uint64(SEGMENT) for k in range(PROBES)])

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The largest power of two that each key is held for, or 0."""
        out, left, power = np.zeros(len(keys)), np.arange(len(keys)), 0
        segments = len(self.bits) * 8 // SEGMENT
        while len(left) and segments and power < 63:
            held = np.ones(len(left), bool)
            for place in self.places(keys[left], power, segments):
                held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            out[left] = 2.0**power
            power += 1
        return out


def _powers(pairs: DataFrame) -> DataFrame:
    """``key, power`` of the pairs; a pair takes ``power + 1`` entries of a filter, as one that occurs once has power 0."""
    return pairs.select("key", F.floor(F.log2(F.col("n") + F.lit(0.5))).cast("int").alias("power"))


def _bits(powers: DataFrame) -> int:
    return (powers.agg(F.sum(F.col("power") + 1).alias("entries")).first().entries or 0) * BITS


def filters_needed(pairs: DataFrame, max_bytes: int = FILTER_BYTES) -> int:
    """Over how many filters the pairs ``key, n`` are dealt, so that each keeps to ``max_bytes``."""
    return max(1, -(-_bits(_powers(pairs)) // (8 * max_bytes)))


def build_filter(pairs: DataFrame, part: int = 0, parts: int = 1) -> CountFilter:
    """The filter of the pairs ``key, n`` whose leading 20 bits, modulo ``parts``, are ``part``."""
    kept = _powers(pairs).where(F.shiftrightunsigned("key", 44) % parts == part)
    segments = -(-_bits(kept) // SEGMENT)
    if not segments:
        return CountFilter(np.zeros(0, np.uint8))
    segment = F.pmod(F.shiftrightunsigned("key", 20), F.lit(segments)).cast("int")

    def fill(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, powers = batch["key"].to_numpy().view(np.uint64), batch["power"].to_numpy()
            for power in range(int(powers.max(initial=-1)) + 1):
                places = CountFilter.places(keys[powers >= power], power, segments).ravel()
                owners = places // np.uint64(SEGMENT)
                for own in np.unique(owners).tolist():
                    parts.setdefault(own, np.zeros(SEGMENT, bool))[(places[owners == own] % np.uint64(SEGMENT)).astype(np.int64)] = True
        for own, bits in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["segment", "bits"])

    tasks = -(-segments // TASK_SEGMENTS)
    table = kept.repartitionById(tasks, segment % tasks).mapInArrow(fill, "segment int, bits binary").toArrow()
    bits = np.zeros(segments * SEGMENT // 8, np.uint8)
    for own, part in zip(table["segment"].to_pylist(), table["bits"].to_pylist()):
        bits[own * SEGMENT // 8 : (own + 1) * SEGMENT // 8] |= np.frombuffer(part, np.uint8)
    return CountFilter(bits)


@dataclass
class Model:
    """What training leaves: totals, counts of frequent words for workers, those of rare words and pairs as frames.

    ``tables`` and ``filters`` tell over how many parts the rare words and the pairs are dealt.
    """

    tokens: int
    distinct: int
    rare: DataFrame
    tables: int
    keys: np.ndarray
    counts: np.ndarray
    pairs: DataFrame
    filters: int


def _table(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, and their counts."""
    table = words.toArrow()
    keys, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def _counts_of(hashes: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exact counts of the words in a table, 0 for others."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64)
    # a large table doesn't fit the processor's cache: each word is sought once, and in the table's order
    words, places = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[at] == words, counts[at], 0)[places]


def _with_rare_counts(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` with ``rare``: for each token its count if it is a rare word, else 0."""

    def counter(shared):
        def count(batches):
            for batch in batches:
                first = 0
                for hashes, sizes in _blocks((x.as_py() for x in batch["text"]), SCORE_BLOCK):
                    rows = batch.slice(first, len(sizes))
                    first += len(sizes)
                    n = _counts_of(hashes, *shared.value)
                    if "rare" in batch.schema.names:
                        n = n + rows["rare"].flatten().to_numpy()
                    rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(n))
                    yield pa.RecordBatch.from_arrays([rows["row"], rows["key"], rows["text"], rare], ["row", "key", "text", "rare"])

        return count

    schema = f"row bigint, key {texts.schema['key'].dataType.simpleString()}, text string, rare array<bigint>"
    for part in range(model.tables):
        words = model.rare.where(F.shiftrightunsigned("key", 44) % model.tables == part)
        shared = texts.sparkSession.sparkContext.broadcast(_table(words))
        texts = written(texts.mapInArrow(counter(shared), schema), "texts")
        shared.destroy()
    return texts


def train(texts: DataFrame, frequent: int = FREQUENT, filter_bytes: int = FILTER_BYTES) -> Model:
    """Count all words and pairs of ``texts`` (a frame of one column)."""
    ngrams = written(count_ngrams(texts), "ngrams")
    words = ngrams.where("words = 1").select("key", "n")
    # how many words there are of each count tells from which count on they fit the table
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    tokens = distinct = held = 0
    least = None
    for n, size in sizes.toLocalIterator():
        tokens, distinct = tokens + n * size, distinct + size
        if least is None and held + size > frequent:
            least = n + 1
        held += size
    least = least or 1
    keys, counts = _table(words.where(F.col("n") >= least))
    tables = -(-(distinct - len(keys)) // frequent)
    pairs = ngrams.where("words = 2").select("key", "n")
    return Model(tokens, distinct, words.where(F.col("n") < least), tables, keys, counts, pairs, filters_needed(pairs, filter_bytes))


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text", strength: float = STRENGTH) -> DataFrame:
    """``<key>, n_tokens, n_known, base_score, score`` for each row of ``df``.

    ``base_score`` is the log10 probability under single words with one added to
    each count, ``score`` that of the model.  ``n_known`` tokens occur in training.
    """
    total, tables, parts = model.tokens + model.distinct + 1, model.tables, model.filters
    texts = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    if tables:
        texts = _with_rare_counts(texts, model)
    elif parts > 1:
        texts = written(texts, "texts")  # each filter's pass must see the same row numbers

    def gain(hashes, sizes, n, pairs, part):
        """What the pair that ends at each token adds to its log10 probability, for pairs of one filter."""
        out, at = np.zeros(len(hashes)), _inner(sizes)
        at = at[(n[at - 1] > 0) & (n[at] > 0)]
        found = pair_keys(hashes[at - 1], hashes[at])
        if parts > 1:
            own = (found >> np.uint64(44)) % np.uint64(parts) == part
            at, found = at[own], found[own]
        # a pair is never more frequent than its words, which also catches false hits
        seen = np.minimum(pairs.counts(found), np.minimum(n[at - 1], n[at]))
        out[at] = np.log10(1 + seen * total / (strength * (n[at] + 1)))
        return out

    def rater(shared, part):
        """Scores of the words and the first filter's pairs, or only what a later filter adds."""

        def rate(batches):
            keys, counts, pairs = shared.value
            for batch in batches:
                first = 0
                for hashes, sizes in _blocks((x.as_py() for x in batch["text"]), SCORE_BLOCK):
                    rows = batch.slice(first, len(sizes))
                    first += len(sizes)
                    starts = np.r_[0, np.cumsum(sizes)[:-1]]
                    n = _counts_of(hashes, keys, counts).astype(float)
                    if tables:
                        n += rows["rare"].flatten().to_numpy()
                    full = gain(hashes, sizes, n, pairs, part)
                    if part:
                        yield pa.RecordBatch.from_arrays([rows["row"], pa.array(np.add.reduceat(full, starts))], ["row", "gain"])
                        continue
                    base = np.log10((n + 1) / total)
                    full += base
                    after = _inner(sizes)
                    full[after] += np.log10(strength / (n[after - 1] + strength))
                    sums = (sizes, np.add.reduceat(n > 0, starts, dtype=np.int64), np.add.reduceat(base, starts), np.add.reduceat(full, starts))
                    yield pa.RecordBatch.from_arrays([rows["row"], rows["key"], *map(pa.array, sums)], ["row", "key", "n_tokens", "n_known", "base", "full"])

        return rate

    def scored(part, schema):
        shared = df.sparkSession.sparkContext.broadcast((model.keys, model.counts, build_filter(model.pairs, part, parts)))
        out = written(texts.mapInArrow(rater(shared, part), schema), "scores")
        shared.destroy()  # workers hold one filter at a time
        return out

    kind = df.schema[key].dataType.simpleString()
    rated = scored(0, f"row bigint, key {kind}, n_tokens bigint, n_known bigint, base double, full double")
    for part in range(1, parts):
        more = scored(part, "row bigint, gain double")
        rated = written(rated.join(more, "row").withColumn("full", F.col("full") + F.col("gain")).drop("gain"), "scores")
    return rated.select(F.col("key").alias(key), "n_tokens", "n_known", F.col("base").alias("base_score"), F.col("full").alias("score"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a fixed seventh, by its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 7 == 2, F.lit(False))
