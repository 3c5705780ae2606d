"""Periodic runs: stretches of a text in which one sequence of words follows itself again and again.

A run has a smallest period (words that far apart are equal), holds it at least
``REPEATS`` times, and cannot be made longer. Short periods are found by
comparing the text with itself that many words later. Longer ones are found at
one scale for each power of two: the smallest hash of the word groups in a
window comes again one period later, so two equal minima a period apart are a
seed, which is then extended to both sides. Groups as long as the period are
all different within it, so no other minimum lies between the two.

Defined results: a null text has no words, and neither runs nor kept words;
white space is not kept; a run counts once, with its smallest period. A text
is searched whole, within one task; memory grows with the longest text.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logcursor.llm.tables import text_udf

REPEATS = 4
LEAST_WORDS = 6
#: Periods up to this are found by direct comparison; a power of two.
SHORT_PERIODS = 16
#: Words that are searched together, about.
BLOCK_WORDS = 400_000

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: binary>"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
ARROW_RESULT = pa.struct([("runs", pa.list_(RUN)), ("kept", pa.binary())])


class WordNumbers(dict):
    """A number, from 1, for each different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def mixed(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of two numbers in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def over_windows(best: np.ufunc, values: np.ndarray, width: int, direction: int) -> np.ndarray:
    """The ``best`` of the ``width`` values that begin (1) or end (-1) at each place; ``width`` is a power of two."""
    reach = 1
    while reach < width:
        values = best(values, np.roll(values, -reach * direction))
        reach *= 2
    return values


def direct_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs with this period or a part of it."""
    same = np.zeros(len(words) - period + 2 if len(words) >= period else 2, np.int8)
    same[1:-1] = words[period:] == words[: len(words) - period]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + period
    enough = ends - starts >= max(LEAST_WORDS, REPEATS * period)
    return starts[enough], ends[enough]


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    done, size = 0, 64
    while done < len(a):
        differ = a[done : done + size] != b[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 2
    return len(a)


def seeds(groups: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal window minima more than half a scale and at most one scale apart."""
    low = over_windows(np.minimum, groups, scale // 2, 1)
    minima = np.flatnonzero(over_windows(np.maximum, low, scale // 2, -1) == groups)
    minima = minima[np.argsort(groups[minima], kind="stable")]
    distance = np.diff(minima)
    found = (groups[minima[1:]] == groups[minima[:-1]]) & (distance > scale // 2) & (distance <= scale)
    return minima[:-1][found], distance[found]


def extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs around the seeds, each once."""
    runs, last = [], (0, 0)
    for i in np.lexsort((places, periods)).tolist():
        at, period = int(places[i]), int(periods[i])
        if last[0] == period and at + period < last[1]:
            continue  # within the run before
        start = at - equal_words(words[:at][::-1], words[period : at + period][::-1])
        end = at + period + equal_words(words[at : len(words) - period], words[at + period :])
        last = period, end
        if end - start >= REPEATS * period:
            runs.append((start, end, period))
    return runs


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, in this order.

    ``words`` are the positive numbers of the words of all texts, one text after
    the other; ``sizes`` are the texts' numbers of words.
    """
    # A number of its own ends each text, so that nothing reaches beyond it.
    ends = np.cumsum(sizes + 1) - 1
    line = np.insert(words, np.cumsum(sizes), -1 - np.arange(len(sizes)))
    found = [np.zeros((3, 0), np.int64)]
    for period in range(1, SHORT_PERIODS + 1):
        start, end = direct_runs(line, period)
        found.append(np.stack([start, end, np.full(len(start), period)]))
    first, left, groups, group = ends - sizes, np.arange(len(sizes)), mixed(line.astype(np.uint64)), 1
    for scale in (SHORT_PERIODS * 2 << i for i in range(60)):
        enough = sizes[left] >= REPEATS * (scale // 2 + 1)
        if not enough.any():
            break
        if not enough.all():
            keep = np.repeat(enough, sizes[left] + 1)
            line, groups, left = line[keep], groups[keep], left[enough]
        while group < scale:
            groups, group = mixed(groups, np.roll(groups, -group)), group * 2
        runs = np.array(extended(line, *seeds(groups, scale)), np.int64).reshape(-1, 3).T
        begins = np.cumsum(sizes[left] + 1) - sizes[left] - 1
        text = np.searchsorted(begins, runs[0], "right") - 1
        runs[:2] += first[left[text]] - begins[text]
        found.append(runs)
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # One stretch may show several multiples of its smallest period.
    once = np.ones(len(start), bool)
    once[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[once], end[once], period[once]
    text = np.searchsorted(first, start, "right") - 1
    order = np.lexsort((period, start))
    return text[order], (start - first[text])[order], (end - start)[order], period[order]


def search(texts: list[list[bytes]]) -> list[dict]:
    """Runs and kept words of texts that are split into words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    numbers = WordNumbers()
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    text, start, length, period = find_runs(words, sizes)
    out = [{"runs": [], "kept": None} for _ in texts]
    for i, *run in zip(text.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True):
        out[i]["runs"].append(dict(zip(("start", "length", "period"), run, strict=True)))
    for result, split in zip(out, texts, strict=True):
        if result["runs"]:
            covered = np.zeros(len(split) + 1, np.int64)
            for run in result["runs"]:
                covered[run["start"] + run["period"]] += 1
                covered[run["start"] + run["length"]] -= 1
            split = [split[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
        result["kept"] = b" ".join(split)
    return out


def searcher():
    def work(texts: list) -> list:
        out: list = []
        waiting: list = []
        size = 0
        for text in texts:
            waiting.append((text or b"").split())
            size += len(waiting[-1])
            if size >= BLOCK_WORDS:
                out += search(waiting)
                waiting, size = [], 0
        return out + search(waiting)

    return work


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words, by start, then period) and ``kept``.

    ``kept`` has the words that are left when each run keeps its first period
    only, joined by one space.
    """
    found = text_udf(searcher, RESULT, ARROW_RESULT)(text.cast("binary"))
    return found.withField("kept", found["kept"].cast("string"))


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often; equal ones give the first, then the shortest period.

    Quotients of whole numbers below 2**26 differ whenever the fractions do.
    """
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    return F.struct((-best["col2"]).alias("start"), best["length"].alias("length"), (-best["col3"]).alias("period"))
