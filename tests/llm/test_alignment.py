"""Tokens of two tokenizers, against a count that holds everything in memory."""

from __future__ import annotations

import os
import random
from collections import Counter

from tokenizers import Tokenizer

from bizmetrics.llm import alignment

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id bigint, text string, n_a string, chunk int"


def texts():
    """Made-up texts: several languages, special strings, odd spaces, nulls, copies and a long one."""
    rng = random.Random(5)
    words = ["the", "tokenization", "naïve", "Ünicode", "привет", "日本語", "42", "re-use,", "🙂", "<|endoftext|>", "</s>", "x\ny"]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*out, *out[:10], None, "", " ", "two  spaces", "▁", "tab\tend ", "the " * 5000 + "end"]


PLAIN = Tokenizer.from_file(FIRST)
PLAIN.encode_special_tokens = True


def spans(tokens):
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def compared(text):
    """Ids of both sides, their groups and links, by comparing all tokens' bytes."""
    if not text:
        return [], [], "", []
    first, second = alignment.side(FIRST), alignment.side(SECOND)
    a, b = PLAIN.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)
    left, right = [first.bytes[i] for i in a], [second.bytes[i] for i in b]
    if not b"".join(left) == b"".join(right) == b" " + text.encode():
        return [], [], "", []
    left, right, links, at = spans(left), spans(right), [], 0
    for i, (start, end) in zip(a, left):
        while right[at][1] <= start:
            at += 1
        links += [(i, j) for j, (x, y) in zip(b[at : at + 60], right[at : at + 60]) if x < end and y > start]
    groups, before = [], 0
    cuts = sorted({e for _, e in left} & {e for _, e in right})
    if len(cuts) > 1000:  # the long text is compared by its links only
        return a, b, None, links
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, s) if before < e <= cut) for ids, s in ((a, left), (b, right))))
        before = cut
    return a, b, ";".join(groups), links


def test_alignment_equals_a_count_in_memory(spark, monkeypatch):
    # small runs and merges, so that several passes are needed
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    rows = [(k, t, "x", 1) for k, t in enumerate(texts())]
    df = spark.createDataFrame(rows, SCHEMA).repartition(9)
    found = {r.doc_id: r for r in alignment.align_corpus(df, FIRST, SECOND).collect()}
    want = {k: compared(t) for k, t, _, _ in rows}
    counts = Counter(pair for *_, links in want.values() for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    assert len(found) == len(rows)
    for k, (a, b, groups, links) in want.items():
        r = found[k]
        assert (r.n_a, r.n_b, r.n_links) == (len(a), len(b), len(links))
        assert r.n_best == sum(counts[p] == best[p[0]] for p in links)
        assert r.count_sum == sum(counts[p] for p in links)
        assert (r.groups_sha256 == "") == (not a)
        if groups is not None:
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
    texts_ = df.select("doc_id", alignment.aligned_groups(df["text"], FIRST, SECOND).alias("g"))
    assert all(want[r.doc_id][2] in (None, r.g) for r in texts_.collect())


def test_rows_without_keys_texts_or_table(spark):
    df = spark.createDataFrame([(None, "a b", "x", 1), (None, "a b", "x", 1), (7, None, None, None)], SCHEMA)
    rows = sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in alignment.align_corpus(df, FIRST, SECOND).collect())
    assert rows == [(0, 2, 4), (0, 2, 4), (7, 0, 0)]
    assert alignment.align_corpus(df.limit(0), FIRST, SECOND).collect() == []
    assert [r.n_links for r in alignment.align_corpus(df.where("text is null"), FIRST, SECOND).collect()] == [0]


def test_merged_runs_hold_the_sum_of_all():
    rng = random.Random(8)
    runs = [Counter(rng.choices(range(40), k=n)) for n in (1, 30, 200)]
    pack = lambda c: alignment._packed(*(alignment.np.array(x) for x in zip(*sorted(c.items()))))
    keys, counts = alignment._unpacked(alignment.merge_runs([pack(r) for r in runs]))
    assert dict(zip(keys.tolist(), counts.tolist())) == sum(runs, Counter())
