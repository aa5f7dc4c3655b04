"""License notices against a plain search of all blocks."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bizmetrics.llm import licenses

SCHEMA = "doc_id bigint, text string"
NOTICES = list(licenses.NOTICES.items())


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def texts():
    """Made-up texts with whole, shortened, shuffled and thinned notices, and odd ones."""
    rng = random.Random(3)
    common = ["the", "of", "this", "license", "software", "free", "is", *(f"w{i}" for i in range(50))]
    out = [None, "", " \n", "MIT", "MIT License", "a CC-BY 4.0 b CC by", "Straße GNU\nGeneral, Public\tLICENSE! x"]
    for k in range(150):
        notice = words(rng.choice(NOTICES)[0])
        part = [w for w in notice if rng.random() < rng.choice((0.7, 0.85, 1))]
        if k % 3 == 0:
            rng.shuffle(part)
        before, after = (rng.choices(common, k=rng.randint(0, 120)) for _ in range(2))
        out.append(" ".join([*before, *part, *after]))
    out += [out[-1], " ".join(rng.choices(common, k=30_000)) + " " + NOTICES[0][0]]
    return out


def blocks(text):
    """Start, label and share of each matching block, by comparing all blocks with all notices."""
    found, tokens, step = set(), words(text), licenses.BLOCK // 2
    for start in range(0, max(len(tokens), 1), step):
        here = set(tokens[start : start + licenses.BLOCK])
        for notice, label in NOTICES:
            own = set(words(notice))
            if len(own & here) >= licenses.CONTAINMENT * len(own) - 1e-9:
                found.add((start, label, len(own & here) / len(own)))
    return found


def test_blocks_and_phrases_equal_a_plain_search(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, SCHEMA)
    rules = licenses.templates(df.select("text"))
    counts = Counter(w for _, t in rows for w in words(t))
    assert [counts[w] for w in rules.ranked] == sorted(counts[w] for w in rules.ranked)
    found = {r.doc_id: r.f for r in df.select("doc_id", licenses.find_licenses(F.col("text"), rules).alias("f")).collect()}
    matched = 0
    for k, text in rows:
        tokens = words(text)
        places = [
            (i, label) for phrase, label in licenses.PHRASES.items()
            for i in range(len(tokens)) if tokens[i : i + len(phrase.split())] == phrase.split()
        ]
        assert found[k].n_words == len(tokens)
        assert [tuple(p) for p in found[k].places] == sorted(places)
        assert {tuple(b) for b in found[k].blocks} == blocks(text), text
        matched += bool(found[k].blocks)
    assert 50 < matched < 150


def test_an_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    rules = licenses.templates(df.select("text"))
    assert df.select(licenses.find_licenses(F.col("text"), rules)).collect() == []


def test_no_python_runs_in_the_search(spark):
    df = spark.createDataFrame([(1, "MIT License")], SCHEMA)
    rules = licenses.templates(df.select("text"))
    plan = df.select(licenses.find_licenses(F.col("text"), rules))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
