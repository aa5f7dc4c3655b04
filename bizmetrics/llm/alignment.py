"""Which tokens of two tokenizers stand for each other, counted over a corpus.

Both tokenizers cut the same bytes.  Two tokens are linked where their bytes
overlap.  Places where tokens of both sides end cut a text into groups of
tokens that cover the same bytes.  A pair of ids counts once for each document
that links it.

There are too many records of pairs and documents to hold, so they are counted
in the way of an external sort:

1. Each task encodes its documents and collects their records.  About
   ``RECORDS`` at a time are dealt by the first side's id over ``RADIX`` parts,
   sorted by pair, and written as compressed runs.
2. Runs of one part are merged with a heap, ``FAN_IN`` at a time, until one is
   left.  Only pairs and their counts take part, not the documents, so a
   frequent token makes no run longer than the vocabularies allow.
3. In the merged order all partners of an id stand together, which gives its
   highest count.
4. The counts go back to the runs of step 1, which add them up by document.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import written
from .tokenizing import _letter_bytes, encoder

#: Pair-document records that a task gathers before it writes them.
RECORDS = 2_000_000
#: Parts that the first side's ids are dealt over, and runs that are merged at once.
RADIX, FAN_IN = 32, 64
#: Bytes of text that are aligned at once.
AT_ONCE = 2_000_000

#: Bits of a pair's key that hold the second side's id.
_SIDE = 32


class ByteLevel:
    """Tokens of a byte-level ``tokenizers`` file, with special strings as plain text."""

    def __init__(self, path: str):
        self.rules, self.plain = encoder(path), Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        letters = _letter_bytes()
        vocabulary = self.plain.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.bytes[k] = bytes(letters[c] for c in token)

    def encode(self, text: str) -> list[int]:
        text = " " + text
        if any(s in text for s in self.rules.specials):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.rules.encode(text).tolist()


class Pieces:
    """Tokens of a ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        self.bytes = [
            bytes([int(name[3:-1], 16)]) if self.model.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@functools.lru_cache(maxsize=4)
def side(path: str) -> ByteLevel | Pieces:
    """One tokenizer for each worker process and file."""
    return Pieces(path) if path.endswith(".model") else ByteLevel(path)


@functools.lru_cache(maxsize=4)
def _written_ids(size: int) -> np.ndarray:
    """Each id as text, followed by a comma, a bar or a semicolon."""
    return np.array([f"{k}{end}" for end in ",|;" for k in range(size)], object)


class Aligned:
    """Tokens, groups and links of several texts.

    A text has no tokens if it is null or empty, or if either side's tokens
    don't give back its bytes with a space before them.
    """

    def __init__(self, texts: list[str | None], first: ByteLevel | Pieces, second: ByteLevel | Pieces):
        ids: tuple[list, list] = ([], [])
        self.counts = np.zeros((len(texts), 2), np.int64)
        sizes = np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            if not text:
                continue
            whole = b" " + text.encode()
            own = [s.encode(text) for s in (first, second)]
            if all(b"".join(map(s.bytes.__getitem__, x)) == whole for s, x in zip((first, second), own)):
                sizes[k] = len(whole)
                for side_, x in enumerate(own):
                    ids[side_].extend(x)
                    self.counts[k, side_] = len(x)
        self.ids = [np.array(x, np.int64) for x in ids]
        self.vocabulary = max(len(first.bytes), len(second.bytes))
        # all texts lie one after the other, and a text's end is always an end of tokens
        lengths = [np.array([len(b) for b in s.bytes], np.int64) for s in (first, second)]
        self.ends = [np.cumsum(n[x]) for n, x in zip(lengths, self.ids)]
        cuts = np.union1d(*self.ends)
        at = [np.searchsorted(e, cuts) for e in self.ends]
        # between two ends in a row lies one link
        self.links = [x[a] for x, a in zip(self.ids, at)]
        both = (self.ends[0][at[0]] == cuts) & (self.ends[1][at[1]] == cuts)
        self.common = cuts[both]
        stops = np.cumsum(sizes)
        self.link_text = np.searchsorted(stops, cuts)
        self.n_links = np.bincount(self.link_text, minlength=len(texts))
        self.n_groups = np.bincount(self.link_text[both], minlength=len(texts))

    def groups(self) -> list[str]:
        """For each text its groups, as ``a1,a2|b1;a3|b2,b3``."""
        parts, keys = [], []
        for k, (ids, ends) in enumerate(zip(self.ids, self.ends)):
            group = np.searchsorted(self.common, ends)
            last = self.common[group] == ends if len(ends) else np.empty(0, bool)
            parts.append(ids + self.vocabulary * np.where(last, k + 1, 0))
            keys.append(2 * group + k)
        order = np.argsort(np.concatenate(keys), kind="stable")
        names = _written_ids(self.vocabulary)[np.concatenate(parts)[order]].tolist()
        stops = np.cumsum(self.counts.sum(axis=1)).tolist()
        return ["".join(names[a:b])[:-1] for a, b in zip([0, *stops], stops)]


def _batches(texts: list[str | None]):
    """Ranges of texts with about ``AT_ONCE`` characters."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= AT_ONCE:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def aligned_groups(text: Column, first: str, second: str) -> Column:
    """The groups of a text column as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""

    @F.pandas_udf("string")
    def align(texts: pd.Series) -> pd.Series:
        values, out = texts.tolist(), []
        for a, b in _batches(values):
            out += Aligned(values[a:b], side(first), side(second)).groups()
        return pd.Series(out, dtype=object)

    return align(text)


# ---------------------------------------------------------------- compressed runs


def _packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys with their counts, compressed."""
    steps = np.diff(keys, prepend=0).astype("<i8")
    return zstandard.ZstdCompressor(level=1).compress(steps.tobytes() + counts.astype("<i8").tobytes())


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def _write_runs(chunk: int, pairs: np.ndarray, texts: np.ndarray):
    """One row for each part: its pairs in order with their documents, and the documents' links."""
    part = (pairs >> _SIDE) % RADIX
    for radix in range(RADIX):
        own = part == radix
        order = np.lexsort((texts[own], pairs[own]))
        pair, text = pairs[own][order], texts[own][order]
        if not len(pair):
            continue
        record = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])
        times = np.diff(np.r_[record, len(pair)])
        pair, text = pair[record], text[record]
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        members = np.concatenate([text, times]).astype("<u4").tobytes()
        yield {
            "chunk": chunk, "radix": radix,
            "pairs": _packed(pair[first], np.diff(np.r_[first, len(pair)])),
            "members": zstandard.ZstdCompressor(level=1).compress(members),
        }


def merge_runs(runs: list[bytes]) -> bytes:
    """One run with the pairs of all, each with the sum of its counts."""
    streams = [zip(*(x.tolist() for x in _unpacked(run))) for run in runs]
    keys, counts = [], []
    for key, same in itertools.groupby(heapq.merge(*streams), key=lambda record: record[0]):
        keys.append(key)
        counts.append(sum(n for _, n in same))
    return _packed(np.array(keys, np.int64), np.array(counts, np.int64))


def _merge(table: pa.Table) -> pa.Table:
    merged = merge_runs(table["pairs"].to_pylist())
    return pa.table({"radix": table["radix"][:1], "share": table["share"][:1], "pairs": pa.array([merged], pa.binary())})


def _merged(runs: DataFrame, number: int) -> DataFrame:
    """``radix, pairs``: all counts of each part, from at most ``number`` runs of it."""
    while True:
        shares = max(1, math.ceil(number / FAN_IN))
        dealt = runs.withColumn("share", F.pmod(F.xxhash64("share"), F.lit(shares)).cast("bigint"))
        runs = dealt.groupBy("radix", "share").applyInArrow(_merge, "radix int, share bigint, pairs binary")
        if shares == 1:
            return runs.select("radix", "pairs")
        number = shares


def _contributions(chunks):
    """For each run, what its pairs' counts add to each document of its chunk."""
    for batch in chunks:
        out = []
        for row in batch.to_pylist():
            (own, documents), (keys, counts) = _unpacked(row["pairs"]), _unpacked(row["counts"])
            # pairs of one first id stand together
            head = np.flatnonzero(np.r_[True, keys[1:] >> _SIDE != keys[:-1] >> _SIDE])
            highest = np.repeat(np.maximum.reduceat(counts, head), np.diff(np.r_[head, len(keys)]))
            at = np.searchsorted(keys, own)
            count, best = np.repeat(counts[at], documents), np.repeat(counts[at] == highest[at], documents)
            text, times = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["members"]), "<u4").reshape(2, -1).astype(np.int64)
            total = np.zeros((2, row["texts"]), np.int64)
            np.add.at(total[0], text[best], times[best])
            np.add.at(total[1], text, times * count)
            out.append({"chunk": row["chunk"], "sums": total.tobytes()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("chunk", pa.int64()), ("sums", pa.binary())]))


def _total(table: pa.Table) -> pa.Table:
    """The sums of one chunk's runs, of which there are at most ``RADIX``."""
    best, count = sum(np.frombuffer(s, "<i8") for s in table["sums"].to_pylist()).reshape(2, -1).tolist()
    sums = [[{"n_best": b, "count_sum": c} for b, c in zip(best, count)]]
    kind = pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))
    return pa.table({"chunk": table["chunk"][:1], "sums": pa.array(sums, kind)})


def align_corpus(df: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare two tokenizers on all texts; returns one row for each row of ``df``.

    Columns: ``<key>, n_a, n_b`` (tokens of each side), ``n_groups, n_links``,
    ``n_best`` (links whose pair is the most frequent of its first id, ties
    included), ``count_sum`` (over links: documents that link the pair) and
    ``groups_sha256``, a digest of ``aligned_groups``.  Texts without tokens
    have zeros and an empty digest.  Rows with null or repeated keys are
    documents of their own.
    """
    fields = ["n_a", "n_b", "n_groups", "n_links"]
    stats = f"struct<key: {df.schema[key].dataType.simpleString()}, {', '.join(f'{f}: bigint' for f in fields)}, groups_sha256: string>"

    def encode(batches):
        chunk = TaskContext.get().partitionId() << 32
        held, pairs, texts = [], [], []
        schema = None

        def flush():
            rows = [{"chunk": chunk, "radix": -1, "texts": held}]
            if any(len(p) for p in pairs):
                rows += _write_runs(chunk, np.concatenate(pairs), np.concatenate(texts))
            for row in rows:  # one at a time, as each holds many documents
                yield pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            item = pa.struct([("key", batch.schema.field(0).type), *((f, pa.int64()) for f in fields), ("groups_sha256", pa.string())])
            schema = pa.schema([("chunk", pa.int64()), ("radix", pa.int32()), ("texts", pa.list_(item)), ("pairs", pa.binary()), ("members", pa.binary())])
            keys, values = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in _batches(values):
                found = Aligned(values[a:b], side(first), side(second))
                pairs.append((found.links[0] << _SIDE) + found.links[1])
                texts.append(found.link_text + len(held))
                for k, n, groups, links, names in zip(keys[a:b], found.counts.tolist(), found.n_groups.tolist(), found.n_links.tolist(), found.groups()):
                    digest = hashlib.sha256(names.encode()).hexdigest() if n[0] else ""
                    held.append({"key": k, "n_a": n[0], "n_b": n[1], "n_groups": groups, "n_links": links, "groups_sha256": digest})
                if sum(map(len, pairs)) >= RECORDS:
                    yield from flush()
                    chunk, held, pairs, texts = chunk + 1, [], [], []
        if held:
            yield from flush()

    columns = f"chunk bigint, radix int, texts array<{stats}>, pairs binary, members binary"
    parts = written(df.select(F.col(key), F.col(text)).mapInArrow(encode, columns), "alignment")
    documents = parts.where("radix = -1").select("chunk", "texts")
    number = documents.count()
    runs = parts.where("radix >= 0").select("chunk", "radix", "pairs", "members")
    counts = _merged(runs.select("radix", F.col("chunk").alias("share"), "pairs"), number)

    # each part's counts are repeated for every ``FAN_IN`` chunks, so that no task gets all runs of a part
    shares = max(1, math.ceil(number / FAN_IN))
    counts = counts.select("radix", F.col("pairs").alias("counts"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    sized = runs.join(documents.select("chunk", F.size("texts").alias("texts")), "chunk")
    sized = sized.withColumn("share", F.pmod(F.xxhash64("chunk"), F.lit(shares)).cast("int"))
    sums = sized.join(counts, ["radix", "share"]).drop("radix", "share").mapInArrow(_contributions, "chunk bigint, sums binary")
    sums = sums.groupBy("chunk").applyInArrow(_total, "chunk bigint, sums array<struct<n_best: bigint, count_sum: bigint>>")

    joined = documents.join(sums, "chunk", "left").select(F.posexplode("texts").alias("place", "t"), "sums")
    own = F.get("sums", F.col("place"))
    zero = lambda c: F.coalesce(own[c], F.lit(0)).cast("bigint").alias(c)
    return joined.select(F.col("t.key").alias(key), *(f"t.{f}" for f in fields), zero("n_best"), zero("count_sum"), "t.groups_sha256")
