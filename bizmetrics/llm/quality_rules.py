"""Quality rules: a table of thresholds, compiled into DataFrame columns.

``text_statistics`` measures a text with built-in functions only.  A
``Rule`` bounds the ratio of two of these statistics, and ``judge`` turns a
table of rules into one column expression that names the rules a text breaks.

A null text counts as empty.  A ratio over nothing (no words, no lines) is
0.  Repeated rows are judged one by one, so each gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the and of to in a is that for it with as was on be by this are from or "
    "le la les de des du et en un une que qui dans pour par sur au "
    "der die das und den von zu mit ist ein eine nicht auf für im dem "
    "el los las y que se con para una por del al"
).split()

#: Characters that stand for markup, tables and code rather than prose.
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``low <= part / whole <= high``; a bound of None is open."""

    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None


#: Texts shorter than this, or that repeat more than this share of their words, always fail.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.25),
    Rule("capital_share", "n_capitals", "word_chars", None, 0.4),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.05, None),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", None, 0.5),
    Rule("ellipsis_line_share", "n_ellipsis_lines", "n_lines", None, 0.3),
    Rule("bullet_line_share", "n_bullet_lines", "n_lines", None, 0.9),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it.

    The optimizer copies a column's expression to each place that mentions the
    column, as when it moves a filter down.  A lambda's argument is never copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words found at least twice.

    Windows are compared by 64-bit hash and sorted, which keeps the work
    near-linear for long repetitive texts.
    """
    window = lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2))
    placed = lambda w, k: F.struct(window(w, k).alias("h"), k.alias("i"))

    def in_repeats(windows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))
        found = F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        step = lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(3)), F.lit(3))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, x: total + x)

    # most texts repeat no window, and only the others need the windows' places
    unique = _let(F.transform(words, window), lambda h: F.size(F.array_distinct(h)) == F.size(h))
    places = _let(F.sort_array(F.transform(words, placed)), in_repeats)
    return F.when(unique, 0).otherwise(_let(places, covered))


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text column."""

    def measure(body: Column, words: Column, lines: Column) -> Column:
        without = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, F.lit(pattern), F.lit("")))
        count = lambda values, test: F.size(F.filter(values, test))
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": without(f"{SYMBOLS}+"),
            "n_capitals": without(r"\p{Lu}+"),
            "n_stop_words": count(words, lambda w: F.lower(w).isin(STOP_WORDS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_ellipsis_lines": count(lines, lambda x: x.rlike(f"(\\.\\.\\.|…)[{SPACES}]*$")),
            "n_bullet_lines": count(lines, lambda x: x.rlike(f"^[{SPACES}]*[-•*‣]")),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*(c.cast("long").alias(name) for name, c in stats.items()))

    def split(body: Column) -> Column:
        words = F.array_remove(F.split(body, f"[{SPACES}]+"), "")
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
        return _let(words, lambda w: _let(lines, lambda x: measure(body, w, x)))

    return _let(F.coalesce(text, F.lit("")), split)


def broken(stats: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a struct of statistics breaks."""

    def test(rule: Rule) -> Column:
        part, whole = stats[rule.part], stats[rule.whole]
        ratio = F.when(whole > 0, part / whole).otherwise(0.0)
        fails = F.lit(False)
        if rule.low is not None:
            fails = fails | (ratio < rule.low)
        if rule.high is not None:
            fails = fails | (ratio > rule.high)
        return F.when(fails, F.lit(rule.name))

    return F.array_compact(F.array(*(test(r) for r in rules)))


def judge(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of ``stats``, ``base_failed``, ``broken`` and ``kept`` for a text column."""

    def verdict(stats: Column) -> Column:
        base = (stats["n_words"] < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
        )
        names = broken(stats, rules)
        return F.struct(
            stats.alias("stats"), base.alias("base_failed"), names.alias("broken"),
            (~base & (F.size(names) == 0)).alias("kept"),
        )

    return _let(text_statistics(text), verdict)


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` whose text passes every rule, with their columns as they are."""
    return df.where(judge(F.col(text), rules)["kept"])
