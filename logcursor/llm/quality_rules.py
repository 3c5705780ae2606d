"""Quality rules: an ordered list of readable conditions, learned from labelled documents.

Each document is described by a few statistics. Rules are learned by sequential
covering: one rule at a time grows by the threshold condition that gains most
information, is pruned on rows that it did not grow on, and takes the rows that
it covers away; learning stops when a pruned rule is no longer precise. The list
becomes one Spark conditional expression over the statistics.

Defined results: a null text has no words and all statistics zero. Without
labelled rows of both kinds there are no rules and every document is kept.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcursor.llm.tables import labelled_sample, text_udf

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
CAPITALS = bytes(range(65, 91))
MARKS = b"!?.,;:"


def describe(text: str | None) -> dict[str, int]:
    """Statistics of one whole text; words lie between ASCII white space."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = Counter(line for line in raw.split(b"\n") if line.strip())
    triples = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    seen = Counter(triples) if len(set(triples)) < len(triples) else None
    if seen:
        cover = 0  # words up to here are counted already
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += i + 3 - max(cover, i)
                cover = i + 3
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": sum(lines.values()) - len(lines),
        "n_repeat_words": repeated,
        "n_capitals": len(raw) - len(raw.translate(None, CAPITALS)),
        "n_marks": len(raw) - len(raw.translate(None, MARKS)),
    }


def statistics(text: Column) -> Column:
    """A struct of the statistics of each text."""
    kind = pa.struct([(n, pa.int64()) for n in STATISTICS])
    return text_udf(lambda: lambda texts: [describe(t) for t in texts], f"struct<{','.join(f'{n}:long' for n in STATISTICS)}>", kind)(text)


def measures() -> dict[str, Column]:
    """What rules look at, from columns of statistics."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines").cast("double"),
        "capital_share": F.col("n_capitals") / chars,
        "marks_per_word": F.col("n_marks") / words,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.measure] > self.threshold if self.above else table[self.measure] <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


def covers(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> list[Condition]:
    """Adds the condition that gains most information about bad rows until none is left to tell apart."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, gain = None, 1e-6
        for name, values in table.items():
            here = values[inside]
            for threshold in np.unique(np.quantile(here, np.linspace(0, 1, 65)[:-1], method="lower")):
                for above in (True, False):
                    hit = here > threshold if above else here <= threshold
                    a, b = (bad[inside] & hit).sum(), (~bad[inside] & hit).sum()
                    worth = a * (np.log2(a / (a + b)) - np.log2(p / (p + n))) if a else 0
                    if worth > gain:
                        best, gain = Condition(name, above, float(threshold)), worth
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.85, most: int = 12) -> list[list[Condition]]:
    """Rules that tell bad rows, each over what the ones before leave."""
    rules: list[list[Condition]] = []
    for _ in range(most):
        if not bad.any() or bad.all():
            break
        held = np.arange(len(bad)) % 3 == 0
        rule = grow({k: v[~held] for k, v in table.items()}, bad[~held])

        def worth(part: list[Condition]) -> float:
            hit = covers(part, {k: v[held] for k, v in table.items()})
            a, b = (bad[held] & hit).sum(), (~bad[held] & hit).sum()
            return (a - b) / (a + b) if a + b else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = covers(rule, table) if rule else np.zeros(len(bad), bool)
        if hit.sum() < 3 or bad[hit].mean() < precision:
            break
        rules.append(rule)
        table, bad = {k: v[~hit] for k, v in table.items()}, bad[~hit]
    return rules


def passes(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression over columns of statistics: false where one holds."""
    values = measures()
    verdict = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for c in rule:
            holds = holds & (values[c.measure] > c.threshold if c.above else values[c.measure] <= c.threshold)
        verdict = F.when(holds, F.lit(False)).otherwise(verdict)
    return verdict


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", bound: int = 10_000) -> list[list[Condition]]:
    """Learn rules for label 0 from at most ``bound`` labelled documents."""
    sample = labelled_sample(documents, labels, label, bound).select("label", statistics(F.col("text")).alias("s")).select("label", "s.*")
    rows = sample.select("label", *[c.alias(n) for n, c in measures().items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules({n: rows[n].to_numpy(float) for n in measures()}, rows["label"].to_numpy() == 0)
