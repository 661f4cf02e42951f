"""Quality rules learned as a decision list, applied in DataFrame operations only.

``with_measures`` states a text in numbers: words, symbols, repeated lines, repeated phrases.
``learn_rules`` grows a list of readable rules from these numbers for labelled documents, by
sequential covering: a rule is a conjunction of thresholds, grown on two thirds of the rows
while it gains, pruned on the last third, and kept when it is precise there; the rows that it
covers are set aside and the next rule is grown on the rest. ``verdict`` turns the list into one
Spark expression: the first rule that matches rejects a document, and what no rule matches is
kept.

A null or empty text has no words. A ratio whose denominator is zero is null and matches no
rule. Without labelled rows the list is empty.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3          # words of a phrase that counts as repeated

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts")


def _count_of(text: Column, characters: str) -> Column:
    """Occurrences of ASCII characters, each taken out by a plain byte search."""
    without = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return (F.octet_length(text) - F.octet_length(without)).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of ``text``, all longs, in place of columns of these names:

    * ``n_words`` (runs without ASCII white space) and ``word_chars``, the characters in them;
    * ``n_symbols`` and ``n_shouts`` (exclamation marks);
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in a run of three words that occurs twice or more in the text.

    Repeated runs are found by sorting the runs' 64-bit hashes together with their places; equal
    runs are then next to each other.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = docs.drop(*MEASURES).withColumns({
        "__words": F.array_remove(F.split(whole, SPACES), ""), "__lines": lines,
        "n_symbols": _count_of(whole, SYMBOLS), "n_shouts": _count_of(whole, "!")})
    # Array columns are used more than once by the next step, so Spark computes each once.
    n = F.size("__words")
    sized = counted.select("*", n.cast("long").alias("n_words"),
                           F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
                           (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"))
    runs = F.transform(F.slice("__words", WINDOW, F.greatest(n, F.lit(1))), lambda last, i: F.struct(
        F.xxhash64(F.get("__words", i), F.get("__words", i + 1), last).alias("hash"), i.alias("place")))
    ordered = sized.withColumn("__runs", F.sort_array(runs))
    size = F.size("__runs")
    run = lambda i: F.get("__runs", i)
    again = F.filter(F.when(size > 1, F.sequence(F.lit(1), size - 1)), lambda i: run(i)["hash"] == run(i - 1)["hash"])
    place = lambda i: run(i)["place"]
    repeated = F.array_distinct(F.flatten(F.transform(again, lambda i: F.array(place(i - 1), place(i)))))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(F.sort_array(repeated), start, lambda a, p: F.struct(
        p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")))
    return (ordered.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0).cast("long")))
                   .drop("__words", "__lines", "__runs"))


def ratios() -> dict[str, Column]:
    """What rules may test, from the measures."""
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines_per_word": share("n_dup_lines", "n_words"),
        "shouts_per_word": share("n_shouts", "n_words"),
    }


class Condition(NamedTuple):
    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = ratios()[self.name]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    out = np.ones(rows.size, bool)
    for c in rule:
        v = values[c.name][rows]
        out &= v > c.threshold if c.above else v <= c.threshold
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the threshold with the largest information gain until only bad rows match."""
    rule: Rule = ()
    while len(rule) < most and not bad[rows].all():
        base = np.log2(max(bad[rows].mean(), 1e-9))
        best, gain = None, 1e-9
        for name, column in values.items():
            v = column[rows]
            for t in np.unique(np.nanquantile(v, np.linspace(0, 1, 33), method="lower")) if (~np.isnan(v)).any() else ():
                for above in (True, False):
                    hit = v > t if above else v <= t
                    good_hits = bad[rows][hit].sum()
                    if good_hits and (g := good_hits * (np.log2(good_hits / hit.sum()) - base)) > gain:
                        best, gain = Condition(name, above, float(t)), g
        if best is None:
            break
        rule += (best,)
        rows = rows[_matches((best,), values, rows)]
    return rule


def _spaced(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Move each threshold halfway into the gap between the good rows and nearly all bad ones.

    A threshold that just clears the good rows of a sample would reject good rows unlike them.
    """
    hit = rows[_matches(rule, values, rows) & bad[rows]]
    out = []
    for c in rule:
        sign = 1 if c.above else -1
        edge = np.quantile(sign * values[c.name][hit], 0.02, method="lower")
        good = sign * values[c.name][rows[~bad[rows]]]
        below = good[good < edge]
        out.append(c._replace(threshold=float(sign * (below.max() + edge) / 2)) if below.size else c)
    return tuple(out)


def _worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Precision with one row against the rule, and the bad rows matched."""
    hit = _matches(rule, values, rows)
    return (bad[rows][hit].sum() / (hit.sum() + 1), int(bad[rows][hit].sum()))


def cover(values: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 3,
          precision: float = 0.85, seed: int = 11) -> list[Rule]:
    """Ordered rules that match bad rows and, as far as possible, no others."""
    rows = np.random.default_rng(seed).permutation(bad.size)
    grow, prune = rows[rows.size // 3:], rows[:rows.size // 3]
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[grow].any():
        rule = _grow(values, bad, grow, max_conditions)
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, values, bad, prune))
        spaced = _spaced(rule, values, bad, grow)
        if _worth(spaced, values, bad, prune)[0] >= _worth(rule, values, bad, prune)[0] - 0.01:
            rule = spaced
        if _worth(rule, values, bad, prune)[0] < precision:
            break
        rules.append(rule)
        grow, prune = (r[~_matches(rule, values, r)] for r in (grow, prune))
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                quality: str = "quality", max_rows: int = 12_000, **options) -> list[Rule]:
    """Learn which documents are bad (``quality`` 0) from a sample of about ``max_rows`` labels.

    The sample is picked by a hash of the id, so it is the same in every run. Only its ids are
    broadcast and only its measures reach the driver.
    """
    known = labels.filter(F.col(quality).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("__id"), (F.col(quality) == 0).alias("__bad"))
    share = max_rows / max(known.count(), 1)
    place = F.pmod(F.xxhash64("__id", F.lit("rules")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.filter(place < share).limit(2 * max_rows)
    rows = (with_measures(docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text"))
                              .join(F.broadcast(sample), "__id"), "__text")
            .select("__id", "__bad", *(c.alias(n) for n, c in ratios().items())).collect())
    if not rows:
        return []
    rows.sort(key=lambda r: tuple(str(x) for x in r))
    values = {n: np.array([np.nan if r[n] is None else r[n] for r in rows], float) for n in ratios()}
    return cover(values, np.array([r["__bad"] for r in rows]), **options)


def verdict(rules: list[Rule]) -> Column:
    """True where no rule rejects a document; needs the measures as columns."""
    if not rules:
        return F.lit(True)
    tests = [reduce(Column.__and__, (c.column() for c in rule)) for rule in rules]
    listed = F.when(tests[0], False)
    for test in tests[1:]:
        listed = listed.when(test, False)
    return listed.otherwise(True)
