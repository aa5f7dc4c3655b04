"""License notices in texts, by exact set-similarity search.

A template is the wording of a notice.  A text block matches it if it holds at
least ``CONTAINMENT`` of the template's different words, in any order, so
notices that were wrapped, shortened or slightly reworded are found too.
Blocks are ``BLOCK`` words long and start every ``BLOCK / 2`` words, so that a
notice of up to half a block always lies within one.

Few blocks need a full comparison:

* All words of the templates are ranked by how often they occur in the corpus,
  rarest first.  If ``need`` of a template's ``n`` words must be in a block, at
  least one of its ``n - need + 1`` rarest is (prefix filter).  Only blocks
  around such words are looked at.
* A block with fewer than ``need`` words of any template is skipped (length filter).
* From the first shared word on, both sides must have ``need`` words left
  (positional filter).

Texts are also searched for phrases that name a license.  Everything is built
from column expressions.  The templates are part of the query, so texts are
compared where they are, without a shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality_rules import _let

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wording of common license notices, and the label of each.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution International License": "cc-by",
    "This is free and unencumbered software released into the public domain": "public-domain",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
}
#: Share of a notice's different words that a block must hold.
CONTAINMENT = 0.8
#: Words of a block; no notice may be longer than half of it.
BLOCK = 64

#: Everything but letters, digits and characters beyond ASCII separates words.
_BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text column, with A-Z in lower case; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _plain(notice: str) -> list[str]:
    """The words of a notice or phrase, split like those of the texts."""
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in notice).lower().split()


@dataclass(frozen=True)
class Templates:
    """Notices, and the different words of all of them, the rarest in the corpus first."""

    notices: dict[str, str]
    ranked: list[str]
    containment: float = CONTAINMENT
    #: For each notice: its label, its words' ranks from 1, ascending, and how many must be shared.
    sets: list[tuple[str, list[int], int]] = field(init=False)

    def __post_init__(self):
        rank = {word: k for k, word in enumerate(self.ranked, 1)}
        found = [(label, sorted({rank[w] for w in _plain(notice)})) for notice, label in self.notices.items()]
        object.__setattr__(self, "sets", [(label, ranks, math.ceil(self.containment * len(ranks) - 1e-9)) for label, ranks in found])

    def prefix(self) -> list[str]:
        """The rare words without which no notice can match."""
        return sorted({self.ranked[r - 1] for _, ranks, need in self.sets for r in ranks[: len(ranks) - need + 1]})


def templates(texts: DataFrame, notices: dict[str, str] | None = None, containment: float = CONTAINMENT) -> Templates:
    """Rank the notices' words by their number in all texts (the frame's only column)."""
    notices = NOTICES if notices is None else notices
    if any(len(_plain(n)) > BLOCK // 2 for n in notices):
        raise ValueError(f"a notice may have at most {BLOCK // 2} words")
    vocabulary = sorted({w for n in notices for w in _plain(n)})
    found = texts.select(F.explode(words(F.col(texts.columns[0]))).alias("word")).where(F.col("word").isin(vocabulary))
    # one row for each word of the notices at most
    count = {r.word: r.n for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return Templates(notices, sorted(vocabulary, key=lambda w: (count.get(w, 0), w)), containment)


def _phrase_places(tokens: Column, marks: Column, phrases: dict[str, str]) -> Column:
    """``start, label`` of each place where a phrase's words follow one another."""

    def places(phrase: str, label: str) -> Column:
        def here(start: Column) -> Column:
            follows = F.lit(True)
            for k, word in enumerate(_plain(phrase)):
                follows = follows & (F.coalesce(F.get(tokens, start + k), F.lit("")) == word)
            return follows

        return F.transform(F.filter(marks, here), lambda start: F.struct(start.cast("long").alias("start"), F.lit(label).alias("label")))

    return F.concat(*(places(p, label) for p, label in phrases.items()))


def _matches(tokens: Column, marks: Column, rules: Templates) -> Column:
    """``start, label, share`` of each block and notice it holds enough of."""
    step = BLOCK // 2
    rare = F.filter(marks, lambda k: F.get(tokens, k).isin(rules.prefix()))
    # the two blocks that hold each rare word, by number
    near = F.flatten(F.transform(rare, lambda k: F.array(F.floor(k / step) - 1, F.floor(k / step))))
    numbers = F.array_distinct(F.filter(near, lambda b: b >= 0))
    # a text of up to half a block has no block before its first
    vocabulary = F.array(*(F.lit(w) for w in rules.ranked))

    def ranks(number: Column) -> Column:
        inside = F.slice(tokens, (number * step + 1).cast("int"), F.lit(BLOCK))
        placed = F.transform(inside, lambda w: F.array_position(vocabulary, w).cast("int"))
        return F.sort_array(F.array_distinct(F.array_remove(placed, 0)))

    def compare(number: Column, block: Column) -> Column:
        tried = []
        for label, template, need in rules.sets:
            own = F.array(*(F.lit(r) for r in template))
            rarest = F.array(*(F.lit(r) for r in template[: len(template) - need + 1]))
            first = F.get(F.filter(block, lambda r: F.array_contains(rarest, r)), F.lit(0))
            left = F.size(block) - F.array_position(block, first) + 1
            possible = (F.size(block) >= need) & first.isNotNull() & (left >= need) & (
                len(template) - F.array_position(own, first) + 1 >= need
            )
            shared = F.size(F.array_intersect(block, own))
            hit = F.struct((number * step).cast("long").alias("start"), F.lit(label).alias("label"), (shared / len(template)).alias("share"))
            tried.append(F.when(possible, F.when(shared >= need, hit)))
        return F.array_compact(F.array(*tried))

    return F.flatten(F.transform(numbers, lambda b: _let(ranks(b), lambda block: compare(b, block))))


def find_licenses(text: Column, rules: Templates, phrases: dict[str, str] | None = None) -> Column:
    """A struct of ``n_words``, ``places`` and ``blocks`` for a text column.

    ``places`` has ``start`` (in words, from 0) and ``label`` of each phrase, by
    start.  ``blocks`` has ``start``, ``label`` and ``share`` of each block that
    holds enough of a notice.  A null or empty text has no words and no finds.
    """
    phrases = PHRASES if phrases is None else phrases
    keys = sorted({_plain(p)[0] for p in phrases} | set(rules.prefix()))

    def search(tokens: Column) -> Column:
        # only words that begin a phrase or are rare are looked at again
        marks = F.array_compact(F.transform(tokens, lambda w, k: F.when(w.isin(keys), k)))
        return _let(marks, lambda m: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.sort_array(_phrase_places(tokens, m, phrases)).alias("places"),
            _matches(tokens, m, rules).alias("blocks"),
        ))

    return _let(words(text), search)
