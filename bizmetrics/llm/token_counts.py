"""Token counts of texts from a table of frequent pieces.

A text is cut before spaces into pieces that the tokenizer never joins, so its
token count is the sum over its pieces.  The frequent pieces of a sample of
texts go to every worker with their lengths, as one table of bounded size.
Pieces that are not in it are encoded once by each worker, which remembers
them.  Pieces are never shuffled, and the counts don't depend on the sample.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokenizing import encoder

#: Pieces in the table that every worker gets.
FREQUENT = 65_536
#: Texts that the table is made from, and the most characters that one of them may have.
SAMPLE, SAMPLE_CHARS = 4_000, 20_000
#: Other pieces that a worker remembers; when full, it starts anew.
REMEMBERED = 500_000
#: Longer pieces are neither counted nor remembered.
LONGEST = 40

#: A space amid white space, where a plain cut could change the tokens.
_UNSURE = re.compile(r"\s \s|\s \Z")
_CUT = re.compile(r" (?=\S)")


def pieces(text: str) -> list[str]:
    """The text cut at spaces; a space belongs to the piece after it and is left out."""
    return _CUT.split(text) if _UNSURE.search(text) else text.split(" ")


def frequent_pieces(texts: DataFrame, size: int = FREQUENT) -> list[str]:
    """The most frequent pieces of a sample of texts (the frame's only column)."""
    found: Counter[str] = Counter()
    for row in texts.where(F.length(texts.columns[0]) <= SAMPLE_CHARS).limit(SAMPLE).collect():
        found.update(p for p in pieces(row[0])[1:] if len(p) <= LONGEST)
    return [piece for piece, _ in found.most_common(size)]


class _Lengths(dict):
    """Token counts of pieces, encoding those it has not met."""

    def __init__(self, frequent: dict[str, int], path: str):
        super().__init__(frequent)
        self.frequent, self.encode = frequent, encoder(path).encode

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(" " + piece))
        if len(piece) <= LONGEST:
            if len(self) >= len(self.frequent) + REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


#: The lengths that this worker process has gathered, by tokenizer file and table.
_WORKER: dict[tuple[str, int], _Lengths] = {}


def token_counts(df: DataFrame, tokenizer: str, text: str = "text") -> Column:
    """A column with the number of tokens of ``df``'s texts; a null text has none."""
    rules = encoder(tokenizer)
    cuts = rules.kind is not None
    common = frequent_pieces(df.select(text)) if cuts else []
    table = df.sparkSession.sparkContext.broadcast({p: len(rules.encode(" " + p)) for p in common})
    number = hash((tokenizer, len(common), tuple(common[:100])))

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        rules = encoder(tokenizer)
        if (tokenizer, number) not in _WORKER:
            _WORKER.clear()
            _WORKER[tokenizer, number] = _Lengths(table.value, tokenizer)
        length = _WORKER[tokenizer, number].__getitem__

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            if not cuts or any(s in text for s in rules.specials):
                return len(rules.whole(text))
            first, *rest = pieces(text)
            return len(rules.encode(first)) + sum(map(length, rest))

        return pd.Series([tokens(t) for t in texts], dtype="int64")

    return count(F.col(text))
