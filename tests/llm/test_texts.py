"""Operators on single texts, against plain definitions of what they compute."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizmetrics.llm import decontaminate, packing, pii, quality_rules, token_counts
from bizmetrics.llm.tokenizing import Encoder

SPACES = r"[\x20\x09-\x0D]+"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, stats string")


def test_quality_statistics(spark):
    rng = random.Random(1)
    bodies = [None, "", " \n\t ", "a", "a b c a b c", "x\nx\n\nx\n y", "# | a\x0bb\u00a0c \U0001f600"]
    bodies += ["".join(rng.choices("ab \n|é", k=rng.randint(1, 60))) for _ in range(150)]
    df = texts(spark, [(i, t, "k", "s") for i, t in enumerate(bodies)])
    for row in df.select("text", quality_rules.judge(F.col("text")).alias("v")).collect():
        text = row.text or ""
        words = [w for w in re.split(SPACES, text) if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.sub(SPACES, "", x)]
        stats = row.v.stats
        assert stats.n_words == len(words) and stats.word_chars == sum(map(len, words))
        assert stats.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert stats.n_dup_lines == len(lines) - len(set(lines)) and stats.n_repeat_words == len(repeated)
        assert row.v.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_filter_keeps_columns_and_good_texts(spark):
    good = " ".join(f"the{'abcdefghij'[i % 10]}{i} of and" for i in range(40)).translate(str.maketrans("0123456789", "qwertyuiop"))
    table = " | ".join(f"cell{i}" for i in range(60))
    df = texts(spark, [(1, good, "x", "y"), (1, good, "x", "y"), (2, table, "x", "y"), (3, None, None, None)])
    kept = quality_rules.keep_good(df)
    assert kept.columns == df.columns
    assert [tuple(r) for r in kept.collect()] == [(1, good, "x", "y")] * 2
    assert quality_rules.keep_good(df.limit(0)).count() == 0


def plain_patterns(text):
    """The patterns as they are stated, without care for speed."""
    out = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append((m.start(), "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        if 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0:
            out.append((m.start(), "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), "phone", m.end()))
    return sorted(out, key=lambda s: (s[0], pii.KINDS.index(s[1])))


def test_plain_personal_data_matches_the_patterns():
    rng = random.Random(2)
    for letters in ("ab1.@-+ %é", "0123456789 -.+()", "12.5 0@a"):
        for _ in range(20_000):
            text = "".join(rng.choices(letters, k=rng.randint(1, 30)))
            assert pii.plain_spans(text) == plain_patterns(text), text


# Made-up addresses and numbers, written in disguise.
DISGUISED = [
    ("write to john dot smith at example dot com now", "email", "john dot smith at example dot com"),
    ("mail jane [at] example (dot) org!", "email", "jane [at] example (dot) org"),
    ("call plus four four two zero seven nine four six zero nine five eight today", "phone", "plus four four two zero seven nine four six zero nine five eight"),
    ("at one nine two dot one six eight dot one dot five it", "ip", "one nine two dot one six eight dot one dot five"),
    ("\u0430dmin\uff20ex\u0430mple\uff0ecom is fine", "email", "\u0430dmin\uff20ex\u0430mple\uff0ecom"),
    ("card \uff14\uff15\uff13\uff19 1488 0343 6467 x", "card", "\uff14\uff15\uff13\uff19 1488 0343 6467"),
    ("hidden a\u200bb@ex\u200bample.com here", "email", "a\u200bb@ex\u200bample.com"),
    ("call plus 44 20 7946 0958 today", "phone", "plus 44 20 7946 0958"),
    ("call +1 415 five five five 0199 today", "phone", "+1 415 five five five 0199"),
    ("mail info@firma (punkt) de today", "email", "info@firma (punkt) de"),
    ("to \U0001d41a\U0001d41b@\U0001d41c\U0001d41d.com now", "email", "\U0001d41a\U0001d41b@\U0001d41c\U0001d41d.com"),
    ("escribe a juan arroba ejemplo punto es, gracias", "email", "juan arroba ejemplo punto es"),
    ("\u00e0 jean [arobase] exemple [point] fr", "email", "jean [arobase] exemple [point] fr"),
    ("mail john @ example.com today", "email", "john @ example.com"),
    ("call +44 oh two zero 7946 0958 today", "phone", "+44 oh two zero 7946 0958"),
    ("call +1 415 f\u0131ve five five 0199 today", "phone", "+1 415 f\u0131ve five five 0199"),
]


@pytest.mark.parametrize("text, kind, found", DISGUISED)
def test_disguised_personal_data(text, kind, found):
    spans = pii.disguised_spans(text, pii.plain_spans(text))
    assert [(k, text[a:b]) for a, k, b in spans] == [(kind, found)]
    assert pii.redact_text(text) == text.replace(found, f"<{kind.upper()}>")


def test_every_odd_letter_is_looked_for():
    assert all(pii._ODD.match(chr(c)) for c in pii._LETTERS)


def test_prose_has_no_disguised_data():
    for text in ("We met at noon at the office dot", "one of two or three people, four at most", "Look at example.com (at least once)", ""):
        assert pii.disguised_spans(text, []) == [] and pii.redact_text(text) == text


def test_redaction_keeps_rows_and_columns(spark):
    df = texts(spark, [(1, "a@b.co a@b.co", "x", "y"), (2, None, None, None), (2, "", "x", "y")])
    assert [tuple(r) for r in pii.redact(df).orderBy("doc_id", F.col("text").isNotNull()).collect()] == [
        (1, "<EMAIL> <EMAIL>", "x", "y"), (2, None, None, None), (2, "", "x", "y")
    ]


def slow_tiles(a, b, least):
    """Greedy string tiling by comparing all pairs of places."""
    free_a, free_b, out = [True] * len(a), [True] * len(b), []
    while True:
        best, at = least, []
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and free_a[i + k] and free_b[j + k]:
                    k += 1
                if k > best:
                    best, at = k, []
                if k == best:
                    at.append((i, j))
        if not at:
            return out
        for i, j in at:
            if all(free_a[i : i + best]) and all(free_b[j : j + best]):
                free_a[i : i + best] = free_b[j : j + best] = [False] * best
                out.append((i, j, best))


def test_tiles_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(1, 4, rng.integers(1, n)).astype(np.uint64) for n in (25, 40))
        assert decontaminate.tile(a, b, 3) == slow_tiles(a.tolist(), b.tolist(), 3)


def test_repetitive_texts_are_tiled_soon():
    start = time.monotonic()
    item, doc = np.ones(400, np.uint64), np.ones(20_000, np.uint64)
    assert decontaminate.tile(item, doc) == [(0, 0, 400)]
    doc[::37] = 2  # runs of 36 words, and four words left that are too few
    assert [n for _, _, n in decontaminate.tile(item, doc)] == [36] * 11
    assert time.monotonic() - start < 5


def test_reordered_benchmark_passage_is_found(spark):
    first, second = "Alpha beta gamma delta epsilon zeta eta.", "Iota kappa lambda mu nu xi omicron!"
    items = spark.createDataFrame([(7, f"{first} {second}"), (8, None), (9, "too short")], "item_id bigint, text string")
    docs = texts(spark, [(1, f"so {second.upper()} and then {first} too short", "k", "s"), (2, first[:20], "k", "s"), (3, None, None, None), (1, "clean text of no interest at all", "k", "s")])
    found = decontaminate.find_contamination(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found] == [(1, 7, 1.0, 2)]
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == 3
    assert decontaminate.find_contamination(docs, items.limit(0)).count() == 0


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 40)
    words = lambda k: " ".join(f"w{k}x{i}" for i in range(8))
    items = spark.createDataFrame([(k, words(k)) for k in range(6)], "item_id bigint, text string")
    docs = texts(spark, [(k, words(k), "k", "s") for k in range(4, 9)])
    assert sorted(r.item_id for r in decontaminate.find_contamination(docs, items).collect()) == [4, 5]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [6, 7, 8]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_library_s_ids(name):
    encoder, rng = Encoder(f"{TOKENIZERS}/{name}"), random.Random(4)
    letters = [" "] * 8 + list("ab'st1.,!_\n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u2003\u3000\u200b\u0301\u0308éßΣσİ中文🙂Ａ①٣²½ж—…")
    letters += ["<|endoftext|>", "<|startoftext|>", "'s", " the", "__", "\0"]
    for _ in range(8_000):
        text = "".join(rng.choices(letters[: rng.choice([20, 60])], k=rng.randint(1, 14)))
        assert encoder.encode(text).tolist() == encoder.whole(text).tolist(), repr(text)
        assert encoder.kind
        if not any(s in text for s in encoder.specials):
            first, *rest = token_counts.pieces(text)
            assert len(encoder.whole(text)) == len(encoder.whole(first)) + sum(len(encoder.whole(" " + p)) for p in rest), repr(text)


def test_plan_uses_every_piece_and_wastes_little():
    rng = np.random.default_rng(5)
    for low, high, n, spare in ((1, 1025, 20_000, 1.01), (200, 500, 5_000, 1.1), (1024, 1025, 3, 1.0)):
        lengths = Counter(rng.integers(low, high, n).tolist())
        fillings, used = packing.plan(dict(lengths), 1024), Counter()
        for filling, times in fillings:
            assert sum(filling) <= 1024 and times > 0
            for size in filling:
                used[size] += times
        assert used == lengths
        assert sum(t for _, t in fillings) <= spare * -(-sum(k * c for k, c in lengths.items()) // 1024)
    assert packing.plan({}, 1024) == []


def test_plan_finds_two_short_pieces_that_fill_the_room():
    assert packing.plan({450: 2, 374: 2, 200: 2}, 1024) == [((450, 374, 200), 2)]


def fewest_sequences(pieces, room):
    """The true minimum, by trying every place for every piece."""
    best = [len(pieces)]

    def place(rest, filled):
        if len(filled) >= best[0]:
            return
        if not rest:
            best[0] = len(filled)
            return
        for k in {f: k for k, f in enumerate(filled) if f + rest[0] <= room}.values():
            place(rest[1:], [*filled[:k], filled[k] + rest[0], *filled[k + 1 :]])
        place(rest[1:], [*filled, rest[0]])

    place(sorted(pieces, reverse=True), [])
    return best[0]


def test_small_plans_have_the_fewest_sequences():
    rng = random.Random(7)
    cases = [[22, 25, 29, 30, 42, 44, 45, 51], *(rng.choices(range(5, 60), k=rng.randint(1, 11)) for _ in range(400))]
    found = [sum(times for _, times in packing.plan(Counter(pieces), 100)) for pieces in cases]
    assert found[0] == 3
    assert found == [fewest_sequences(pieces, 100) for pieces in cases]


def test_fillings_come_fullest_first_and_undominated():
    rng = random.Random(6)
    for _ in range(200):
        pieces = Counter(rng.choices(range(1, 40), k=rng.randint(1, 7)))
        room, kinds = rng.randint(0, 90), {()}
        for size in pieces.elements():
            kinds |= {tuple(sorted((*k, size), reverse=True)) for k in kinds}
        fitting = {k for k in kinds if sum(k) <= room}
        found = list(packing.fillings(pieces, room, room))
        assert set(found) <= fitting and len(set(found)) == len(found)
        assert [sum(f) for f in found] == sorted((sum(f) for f in found), reverse=True)
        assert sum(found[0]) == max(map(sum, fitting))
        # every other filling could be exchanged for one of these
        assert all(any(packing._dominates(f, k) for f in found) for k in fitting)
