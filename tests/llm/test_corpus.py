"""Operators over whole corpora, against brute force, round trips and held-out texts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizmetrics.llm import ngram_lm, packing, simhash, token_counts, token_store, url_filters, warc
from bizmetrics.llm.components import connected_components
from bizmetrics.llm.gray_index import linked_groups

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
SCHEMA = "doc_id bigint, text string, fp string, row int"


def corpus(spark, n=60):
    """Made-up documents with copies, near copies, nulls, a null key and a long text."""
    rng = random.Random(n)
    words = ["the", "of", *("".join(rng.choices("abcdefgh", k=5)) for _ in range(300))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 400))), "x", i) for i in range(n)]
    rows += [(100 + i, rows[i][1], "x", i) for i in range(0, n, 5)]
    rows += [(200 + i, rows[i][1] + " the end", "x", i) for i in range(0, n, 7)]
    rows += [(300, None, None, None), (301, "", "x", 1), (None, "no key at all", "x", 1), (302, " ".join(rng.choices(words, k=9000)), "x", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def groups(codes, near):
    """Smallest member of each code's component, by comparing all pairs."""
    label = list(range(len(codes)))

    def top(k):
        while label[k] != k:
            k = label[k]
        return k

    for i in range(len(codes)):
        for j in range(i):
            if near(codes[i], codes[j]):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return [top(k) for k in range(len(codes))]


def test_gray_index_finds_all_components():
    rng = np.random.default_rng(6)
    for spread in (40, 12, 6):
        codes = np.repeat(rng.integers(0, 2**63, 20, dtype=np.uint64), 15)
        for _ in range(3):
            codes ^= np.uint64(1) << rng.integers(0, spread, len(codes)).astype(np.uint64)
        codes = np.unique(codes)
        part = (codes >> np.uint64(61)).astype(int)
        a, b = linked_groups(codes, part, 4)
        linked = {(int(x), int(y)) for x, y in zip(a, b)}
        pairs = list(zip(codes.tolist(), part.tolist()))
        want = groups(pairs, lambda x, y: x[1] == y[1] and (x[0] ^ y[0]).bit_count() <= 4)
        assert groups(pairs, lambda x, y: (x[0], y[0]) in linked or (y[0], x[0]) in linked) == want


def test_near_duplicates(spark):
    rows, df = corpus(spark)
    found = simhash.near_duplicates(df).collect()
    assert len(found) == len(rows)
    prints = [simhash.fingerprint(t, 4) for _, t, _, _ in rows]
    top = groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    low = {k: min((r[0] for r, t in zip(rows, top) if t == k and r[0] is not None), default=None) for k in top}
    want = Counter((r[0], p, low[t]) for r, p, t in zip(rows, prints, top))
    assert Counter(tuple(r) for r in found) == want
    kept = simhash.drop_near_duplicates(df.union(df))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({x for x in low.values() if x is not None})


def test_each_group_keeps_a_row_under_a_repeated_or_null_key(spark):
    # made-up texts: two different ones under one key, and copies without any key
    rows = [(1, "a b c d e f"), (1, "q r s t u v"), (2, "q r s t u v"), (None, "k l m n o p"), (None, "k l m n o p"), (None, "a b c d e f")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a b c d e f", 1), ("k l m n o p", None), ("q r s t u v", 1)]


def test_large_block_values_are_searched_in_slices(spark):
    codes = sorted({7 ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(40)})
    df = spark.createDataFrame([(c,) for c in codes], "fp bigint")
    links = simhash.near_links(df, 4, slice_rows=100)
    found = connected_components(links)
    assert found.count() == len(codes) and found.select("component").distinct().count() == 1


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def ids_of(path, text):
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_token_counts(spark):
    rows, df = corpus(spark)
    counted = df.withColumn("n", token_counts.token_counts(df, BYTES)).select("text", "n").collect()
    assert len(counted) == len(rows) and all(r.n == len(ids_of(BYTES, r.text)) - 1 for r in counted)


def test_packing(spark):
    rows, df = corpus(spark, 30)
    placed = packing.pack(df, BYTES, capacity=256).collect()
    whole = Counter((k, len(ids_of(BYTES, t))) for k, t, _, _ in rows)
    sizes, sequences = Counter(), {}
    for r in placed:
        sizes[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sizes == Counter({k: n for k, n in whole})
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    long = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in placed if r.doc_id == 302)
    ids = ids_of(BYTES, next(t for k, t, _, _ in rows if k == 302))
    assert long[0][2] == (len(ids) % 256 or 256)
    assert all(n == 256 for _, _, n, _ in long[1:])
    assert all(zlib.crc32(ids[a : a + n].tobytes()) == c for _, a, n, c in long)
    assert packing.pack(df.limit(0), BYTES).count() == 0


def test_token_store_round_trip(spark, scratch_dir):
    rows, df = corpus(spark, 30)
    manifest = token_store.write_tokens(df, f"file://{scratch_dir}/store", WORDS, shard_docs=15)
    found = sorted(token_store.read_tokens(manifest).collect(), key=lambda r: r.start)
    at = 0
    for (key, text, _, _), r in zip(sorted(rows, key=lambda x: (x[0] is not None, x[0])), found, strict=True):
        ids = ids_of(WORDS, text)
        assert tuple(r) == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    texts = {k: t for k, t, _, _ in rows}
    for part in manifest.collect():
        shard = token_store.Shard(part.path)
        keys = shard.keys[shard.named == 1]
        assert all(shard.get(k).tolist() == ids_of(WORDS, texts[k]).tolist() for k in keys.tolist())
        assert (shard.find(np.arange(10_000, 12_000)) == -1).all()
    assert token_store.read_tokens(token_store.write_tokens(df.limit(0), f"file://{scratch_dir}/none", WORDS)).count() == 0


def test_repeated_keys_are_all_stored(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a b"), (1, "c"), (2, "d")], "doc_id bigint, text string")
    found = token_store.read_tokens(token_store.write_tokens(df, f"file://{scratch_dir}/store", WORDS)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == [(1, 2), (1, 3), (2, 2)]


def text_score(tokens, counts, pairs, strength):
    """log10 probability of a text, with pair counts rounded down to powers of two."""
    total = sum(counts.values()) + len(counts) + 1
    alone = [(counts[w] + 1) / total for w in tokens]
    score = math.log10(alone[0])
    for (first, second), p in zip(pairwise(tokens), alone[1:]):
        seen = pairs[first, second]
        seen = 1 << (seen.bit_length() - 1) if seen else 0
        score += math.log10((seen + strength * p) / (counts[first] + strength))
    return score


def test_language_model(spark):
    rows, df = corpus(spark, 95)
    train = df.where(~ngram_lm.held_out(F.col("doc_id")))
    model = ngram_lm.train(train.select("text"), frequent=100)
    words = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for r in train.collect() for w in words(r.text))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts)) and len(model.keys) <= 100
    scored = ngram_lm.score(df, model).collect()
    assert len(scored) == len(rows)
    texts = {k: t for k, t, _, _ in rows}
    pairs = Counter(p for r in train.collect() for p in pairwise(words(r.text)))
    for r in scored:
        each = [counts[w] for w in words(texts[r.doc_id])]
        base = sum(math.log10((c + 1) / (model.tokens + model.distinct + 1)) for c in each)
        assert (r.n_tokens, r.n_known) == (len(each), sum(c > 0 for c in each)) and math.isclose(r.base_score, base, rel_tol=1e-9)
    # the filter's rare false hits can only raise a score
    exact = [text_score(words(texts[r.doc_id]), counts, pairs, ngram_lm.STRENGTH) for r in scored]
    assert all(r.score > x - 1e-6 for r, x in zip(scored, exact)) and math.isclose(sum(r.score for r in scored), sum(exact), rel_tol=1e-3)
    empty = ngram_lm.score(df.limit(2), ngram_lm.train(df.limit(0).select("text"))).collect()
    assert all(r.n_known == 0 and r.base_score == 0 for r in empty)


def test_word_order_is_learnt(spark):
    """Held-out texts in which two words can follow each word score far above single words."""
    rng, rows = random.Random(8), []
    for i in range(400):
        word, text = rng.randrange(50), []
        for _ in range(80):
            text.append(f"w{word}")
            word = (3 * word + rng.randint(1, 2)) % 50
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    apart = ngram_lm.held_out(F.col("doc_id"))
    scored = ngram_lm.score(df.where(apart), ngram_lm.train(df.where(~apart).select("text")), strength=50.0).collect()
    assert len(scored) > 30 and all(r.score > 0.6 * r.base_score for r in scored)


def test_filter_never_understates_a_count(spark):
    rng = np.random.default_rng(7)
    keys, n = np.unique(rng.integers(0, 2**62, 5000)), rng.integers(1, 70, 5000)
    pairs = spark.createDataFrame(list(zip(keys.tolist(), n.tolist())), "key bigint, n bigint")
    found = ngram_lm.build_filter(pairs).counts(keys.view(np.uint64))
    floor = 2.0 ** np.floor(np.log2(n))
    assert (found >= floor).all() and (found == floor).mean() > 0.95
    parts = ngram_lm.filters_needed(pairs, max_bytes=8000)
    assert parts > 1
    split = sum(ngram_lm.build_filter(pairs, k, parts).counts(keys.view(np.uint64)) * ((keys >> 44) % parts == k) for k in range(parts))
    assert (split >= floor).all() and (split == floor).mean() > 0.95


def test_tasks_fill_several_segments_each(spark, monkeypatch):
    pairs = spark.range(20_000).select(F.xxhash64("id").alias("key"), F.lit(1 << 20).alias("n"))
    tasks, run = [], type(pairs).mapInArrow
    monkeypatch.setattr(type(pairs), "mapInArrow", lambda self, *a, **b: tasks.append(self.rdd.getNumPartitions()) or run(self, *a, **b))
    built = ngram_lm.build_filter(pairs)
    assert len(built.bits) * 8 == 5 * ngram_lm.SEGMENT and tasks == [2]
    keys = np.array([r.key for r in pairs.collect()]).view(np.uint64)
    assert (built.counts(keys) >= 1 << 20).all() and (built.counts(keys + np.uint64(1)) > 0).mean() < 0.1


def test_a_pair_seen_once_counts(spark):
    df = spark.createDataFrame([(1, "a b c d e f g h"), (2, "h g f e d c b a")], "doc_id bigint, text string")
    model = ngram_lm.train(df.where("doc_id = 1").select("text"))
    scores = {r.doc_id: r.score for r in ngram_lm.score(df, model, strength=1.0).collect()}
    assert scores[1] > scores[2] + 3


def test_each_word_of_a_block_is_sought_once_and_in_order(monkeypatch):
    sought, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda table, words: sought.append(words.tolist()) or search(table, words))
    keys, counts = np.array([2, 5, 9, 2**63 + 1], np.uint64), np.array([7, 1, 3, 4])
    hashes = np.array([9, 2, 6, 9, 2**63 + 1, 2, 1, 2**64 - 1, 9], np.uint64)
    assert ngram_lm._counts_of(hashes, keys, counts).tolist() == [3, 7, 0, 3, 4, 7, 0, 0, 3]
    assert sought == [[1, 2, 6, 9, 2**63 + 1, 2**64 - 1]]
    assert ngram_lm._counts_of(hashes[:0], keys, counts).tolist() == []
    assert ngram_lm._counts_of(hashes[:2], keys[:0], counts[:0]).tolist() == [0, 0]


def test_scores_do_not_depend_on_the_size_of_the_word_table(spark):
    _, df = corpus(spark, 10)
    found = []
    for size in (ngram_lm.FREQUENT, 120):
        model = ngram_lm.train(df.select("text"), frequent=size)
        found.append((model.tables, sorted(tuple(r)[1:] for r in ngram_lm.score(df, model, strength=5.0).collect())))
    (none, whole), (several, dealt) = found
    assert none == 0 and several > 1 and np.allclose(whole, dealt, rtol=1e-9)


def test_scores_do_not_depend_on_the_number_of_filters(spark):
    _, df = corpus(spark, 40)
    rows = []
    for size in (ngram_lm.FILTER_BYTES, 4000):
        model = ngram_lm.train(df.select("text"), filter_bytes=size)
        rows.append((model.filters, sorted((r.n_tokens, r.base_score, r.score) for r in ngram_lm.score(df, model, strength=5.0).collect())))
    (one, whole), (several, dealt) = rows
    assert one == 1 < several <= 8
    # filters differ only in their rare false hits
    assert np.allclose([r[2] for r in whole], [r[2] for r in dealt], rtol=0.01)


def test_archive_round_trip(spark, scratch_dir):
    pages = [(3, "http://a.example/x", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (5, "http://a.example/y", ""), (None, "http://c.example/", "z"), (7, "u", "long " * 50_000)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.register(spark)
    warc.page_records(df).write.format("warc").mode("append").save(f"file://{scratch_dir}/archive")
    back = spark.read.format("warc").load(f"file://{scratch_dir}/archive")
    found = {warc_key(r.record_id): r for r in back.collect()}
    for key, url, html in pages:
        body, r = (html or "").encode(), found[key]
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload_length == len(body) and r.target_uri == url
        assert r.payload == (None if r.record_type == "revisit" else body)
    assert {k: warc_key(r.refers_to) for k, r in found.items() if r.record_type == "revisit"} == {3: 1, 5: 2}
    sites = back.where("record_type = 'response' and target_uri like 'http://b%'")
    assert [warc_key(r.record_id) for r in sites.collect()] == [1]
    heads = spark.read.format("warc").option("payload", "false").load(f"file://{scratch_dir}/archive")
    assert heads.count() == len(pages) and heads.where("payload is not null").count() == 0


def warc_key(record_id):
    return int(record_id[10:-1]) if record_id and record_id.startswith("<urn:page:") else None


def test_archives_without_skip_lengths(scratch_dir):
    head = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Length: {}\r\n\r\n"
    bodies = [("response", b"a" * 200_000), ("metadata", b""), ("response", b"end")]
    plain = [head.format(kind, len(b)).encode() + b + b"\r\n\r\n" for kind, b in bodies]
    for name, parts in (("x.warc", plain), ("x.warc.gz", [gzip.compress(p) for p in plain])):
        path = os.path.join(scratch_dir, name)
        with open(path, "wb") as file:
            file.write(b"".join(parts))
        with fs.LocalFileSystem().open_input_file(path) as file:
            assert [body for _, body in warc.records(file, lambda f: f["warc-type"] == "response")] == [bodies[0][1], b"end"]


def test_urls(spark):
    urls = ["HTTP://Www.Example.NET/en/a?b#c", "x://example.com/de/", "http://example.net", "a.net/x", None, "http://notexample.com/de/", "https://a.org/fr/?://b/", "http://u@h.co.uk:80?q"]
    rows = [(i, u, i % 2 == 0, "clash") for i, u in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, bad boolean, verdict string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filters.judge_urls(df, rules).collect()}
    assert found == {
        0: ("www.example.net", "/en/a", "example.net/en/"), 1: ("example.com", "/de/", "example.com/de/"), 2: ("example.net", "", None),
        3: ("", "", None), 4: ("", "", None), 5: ("notexample.com", "/de/", None), 6: ("a.org", "/fr/", "org/fr/"), 7: ("u@h.co.uk:80", "", None),
    }


def test_columns_keep_their_names_and_values(spark):
    df = spark.createDataFrame([(1, "http://a.b/c", True, "x", "y", "z", "w")], "page_id bigint, url string, bad boolean, _host string, _path string, _name string, page string")
    assert url_filters.judge_urls(df, {"a.b/": "allow"}).select(*df.columns, "rule").first()[:] == (1, "http://a.b/c", True, "x", "y", "z", "w", "a.b/")
    docs = spark.createDataFrame([(1, "some text", "x", "y"), (2, "some text", "x", "y")], "doc_id bigint, text string, _fp string, fp string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "some text", "x", "y")]


def test_empty_tables_give_no_rows(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string, url string, bad boolean")
    assert docs.select(token_counts.token_counts(docs, BYTES)).count() == 0
    assert simhash.near_duplicates(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
    assert url_filters.judge_urls(docs, {"a/": "block"}).count() == 0
    pages = docs.selectExpr("doc_id page_id", "url", "text html")
    assert warc.page_records(pages).count() == 0


def test_bad_hosts_are_blocked_on_evidence(spark):
    rows = [(f"http://bad{h}.spam.com/{i}", True) for h in range(3) for i in range(40)]
    rows += [(f"http://good{h}.fine.com/{i}", i == 0) for h in range(9) for i in range(40)]
    rows += [("http://once.fine.com/", True), ("http://new.spam.com/", None), ("http://new.org/", None)]
    df = spark.createDataFrame(rows, "url string, bad boolean")
    found = {r.host: r.verdict for r in url_filters.judge_urls(df, {}).select("host", "verdict").distinct().collect()}
    assert {h for h, v in found.items() if v == "block"} >= {"bad0.spam.com", "bad1.spam.com", "bad2.spam.com"}
    assert found["once.fine.com"] == found["new.org"] == found["good0.fine.com"] == "allow"


def test_host_shares_lean_on_their_domain(spark):
    rng = random.Random(3)
    odds = {"a.x.com": 0.9, "b.x.com": 0.8, "c.x.com": 0.7, "a.y.com": 0.1, "b.y.com": 0.0, "z.co.uk": 0.3, "q.z.co.uk": 0.5, "one.org": 1.0}
    rows = [(h, rng.random() < p) for h, p in odds.items() for _ in range(rng.randint(3, 60))] + [("new.x.com", None), ("new.net", None), ("", None)]
    levels = [lambda h: "", lambda h: "co.uk" if h.endswith("co.uk") else h.split(".")[-1], lambda h: ".".join(h.split(".")[-3 if h.endswith("co.uk") else -2 :]), lambda h: h]
    hosts = {h for h, _ in rows}
    bad, n = sum(b is True for _, b in rows), sum(b is not None for _, b in rows)
    shares = {h: (bad + 1) / (n + 2) for h in hosts}
    for level in levels[1:]:
        pages = defaultdict(list)
        for h, b in rows:
            pages[level(h)] += [b] if b is not None else []
        known = [x for x in pages.values() if x]
        p, free = bad / n, len(known) - 1
        between = sum(len(x) * (sum(x) / len(x) - p) ** 2 for x in known)
        alike = (between / (p * (1 - p)) - free) / (n - sum(len(x) ** 2 for x in known) / n - free)
        alike = min(max(alike, 0.001), 0.5)
        pull = (1 - alike) / alike
        shares = {h: (sum(pages[level(h)]) + pull * shares[h]) / (len(pages[level(h)]) + pull) for h in hosts}
    found = {r.host: r for r in url_filters.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found.keys() == hosts
    for h, r in found.items():
        share, weight = shares[h], len(pages[h]) + pull
        bound = max(0.0, share - url_filters.DEVIATIONS * math.sqrt(share * (1 - share) / (weight + 1)))
        assert math.isclose(r.bad_share, share, rel_tol=1e-9) and math.isclose(r.lower_bound, bound, rel_tol=1e-9, abs_tol=1e-12)
    judged = url_filters.judge_urls(spark.createDataFrame([(f"http://{h}/", b) for h, b in rows], "url string, bad boolean"), {})
    assert all((r.verdict == "block") == (found[r.host].lower_bound > url_filters.MAX_BAD_SHARE) for r in judged.collect())
