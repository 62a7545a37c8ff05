"""Stretches of a text that repeat themselves word by word, found in its grammar.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q`` apart are identical)
that is at least ``MIN_WORDS`` and ``MIN_REPEATS`` periods long and that no neighbouring word extends.

Re-Pair turns the word ids of each text into rules: pairs of symbols that occur again become one new
symbol, the commonest first. A run lies across the inner boundary of some rule or between two
symbols that are left. So runs are looked for at each of these boundaries once, then copied to all
places where the rule stands, and those that a longer one with the same period contains are dropped.
The more a text repeats itself, the fewer boundaries there are.

Words are separated by ASCII white space. Null texts and texts without a word have no runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

# Texts are taken together up to about this many words.
GROUP_WORDS = 65_536

# Every run reaches so far to one side of any boundary in it that this many words recur a period on.
ANCHOR = 4

FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Grams:
    """Numbers for stretches of 1, 2, 4, ... words: equal stretches have equal numbers, and those that
    occur once have -1. ``places[k]`` holds number and place of the others, in order, with room between
    the numbers for places before and after the words."""

    def __init__(self, ids: np.ndarray):
        self.n = len(ids)
        self.numbers, self.places = [], []
        at, keys = np.arange(self.n), ids
        while len(at):
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            new = np.append(True, ordered[1:] != ordered[:-1])
            again = ~new | ~np.append(new[1:], True)
            at, number = at[order][again], (np.cumsum(new) - 1)[again]
            numbers = np.full(self.n, -1)
            numbers[at] = number
            self.numbers.append(numbers)
            self.places.append(number * 3 * self.n + self.n + at)
            size = 1 << len(self.numbers) - 1
            at = np.sort(at)
            at = at[at + size < self.n]
            at = at[numbers[at + size] >= 0]
            keys = numbers[at] * self.n + numbers[at + size]

    def again(self, level: int, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the stretch at each place occurs from ``low`` to ``high``: row of ``at``, place."""
        number = self.numbers[level][at] * 3 * self.n + self.n
        first = np.searchsorted(self.places[level], number + low)
        found = np.maximum(np.searchsorted(self.places[level], number + high, "right") - first, 0)
        row = np.repeat(np.arange(len(at)), found)
        return row, self.places[level][np.arange(len(row)) + np.repeat(first - np.cumsum(found) + found, found)] % self.n

    def reach(self, low: np.ndarray, high: np.ndarray, room: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from (``ahead``) or before two places are equal, at most ``room``."""
        same = np.zeros_like(low)
        for level in range(len(self.numbers) - 1, -1, -1):
            size, numbers = 1 << level, self.numbers[level]
            step = same if ahead else -same - size
            fits = same + size <= room
            number = numbers[np.where(fits, low + step, 0)]
            same += size * (fits & (number >= 0) & (number == numbers[np.where(fits, high + step, 0)]))
        return same


def mixed(keys: np.ndarray) -> np.ndarray:
    """An even spread of 32-bit numbers."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)


def repair(ids: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Re-Pair in rounds. In each, a pair of symbols that recurs is replaced wherever it is commoner
    than the pairs that overlap it; a hash decides between equally common ones.

    Returns the starts of the symbols that are left and, for each round, the places of the pairs:
    rule, start, boundary, end."""
    symbols, starts, sizes = ids, np.arange(len(ids)), np.ones(len(ids), np.int64)
    rounds, following = [], int(ids.max(initial=0)) + 1
    while len(symbols) > 1:
        keys = symbols[:-1] * following + symbols[1:]
        _, rule, times = np.unique(keys, return_inverse=True, return_counts=True)
        weight = np.where(times[rule] > 1, (times[rule] << 32) + mixed(keys), -1)
        # Equal symbols in a row overlap with themselves: of these every second pair counts.
        first = np.append(True, keys[1:] != keys[:-1])
        block = np.cumsum(first) - 1
        begins = np.flatnonzero(first)
        around = np.concatenate([[-1], weight[begins], [-1]])
        best = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
        taken = np.flatnonzero(best[block] & ((np.arange(len(keys)) - begins[block]) % 2 == 0))
        if not len(taken):
            break
        ends = starts[taken + 1] + sizes[taken + 1]
        rounds.append((rule[taken], starts[taken], starts[taken + 1], ends))
        symbols, sizes = symbols.copy(), sizes.copy()
        symbols[taken] = following + rule[taken]
        sizes[taken] = ends - starts[taken]
        left = np.ones(len(symbols), bool)
        left[taken + 1] = False
        symbols, starts, sizes = symbols[left], starts[left], sizes[left]
        _, symbols = np.unique(symbols, return_inverse=True)
        following = int(symbols.max()) + 1
    return starts, rounds


def boundary_runs(grams: Grams, start: np.ndarray, cut: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across each ``cut`` within ``start`` to ``end``: row, start, end, period.

    At least half of a run lies on one side of the cut. There, the words next to the cut recur one
    period farther on: four words for short periods, and half a period for longer ones."""
    none = np.zeros(0, np.int64)
    found = (none, none, none, none)
    for level in range(ANCHOR.bit_length() - 1, len(grams.numbers)):
        size = 1 << level
        shortest, longest = (1 if size == ANCHOR else 2 * size), 4 * size - 1
        row, low, high, period = found
        # Where a run with a much shorter period fills a side, any other that starts there is the same.
        far = [cut.copy(), cut.copy()]
        known = period <= size
        np.minimum.at(far[0], row[known], low[known])
        np.maximum.at(far[1], row[known], high[known])
        for ahead in (False, True):
            full = (far[1] >= np.minimum(cut + 6 * size, end)) if ahead else (far[0] <= np.maximum(cut - 6 * size, start))
            at = cut if ahead else cut - size
            at_rows = np.flatnonzero(~full & (at >= start) & (at + size <= end))
            at_rows = at_rows[grams.numbers[level][at[at_rows]] >= 0]
            at, most = at[at_rows], np.minimum(longest, (end - start)[at_rows] // MIN_REPEATS)
            which, other = grams.again(level, at, *((at + shortest, at + most) if ahead else (at - most, at - shortest)))
            row, away = at_rows[which], np.abs(other - at[which])
            low = cut[row] - (0 if ahead else 1) * away
            inside = (low >= start[row]) & (low + away <= end[row])
            row, away, low = row[inside], away[inside], low[inside]
            before = low - grams.reach(low, low + away, low - start[row], False)
            after = low + away + grams.reach(low, low + away, end[row] - low - away, True)
            long = after - before >= np.maximum(MIN_WORDS, MIN_REPEATS * away)
            found = tuple(np.concatenate(pair) for pair in zip(found, (row[long], before[long], after[long], away[long])))
    return found


def widest(low: np.ndarray, high: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keeps the smallest period of each stretch, then the stretches that no other with their period
    contains."""
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[:len(low)]
    low, high, period = low[new], high[new], period[new]
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    if len(low):
        past = int(high.max()) + 1
        ends = np.maximum.accumulate(period * past + high)
        keep = np.append(True, period[1:] * past + high[1:] > ends[:-1])
        low, high, period = low[keep], high[keep], period[keep]
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Runs of several texts, given as words: start and end in the texts' joined words, and period,
    by start, then period."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    numbers, ids = count(), []
    for words in texts:  # numbers of their own, so that no rule spans two texts
        known = defaultdict(numbers.__next__)
        ids.append([known[word] for word in words])
    ids = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
    grams = Grams(ids)
    if len(grams.numbers) < ANCHOR.bit_length() or not len(grams.places[ANCHOR.bit_length() - 1]):
        return (np.zeros(0, np.int64),) * 3
    left, rounds = repair(ids)
    text = np.searchsorted(ends, left, "right")
    inner = left > (ends - sizes)[text]
    left, text = left[inner], text[inner]
    _, *found = boundary_runs(grams, (ends - sizes)[text], left, ends[text])
    found = [tuple(found)]
    for rule, start, cut, end in rounds:
        long = end - start >= MIN_WORDS
        rule, start, cut, end = rule[long], start[long], cut[long], end[long]
        _, first, rule = np.unique(rule, return_index=True, return_inverse=True)
        row, low, high, period = boundary_runs(grams, start[first], cut[first], end[first])
        # Every place of a rule has the runs of its first one.
        order = np.argsort(row, kind="stable")
        row, low, high, period = row[order], low[order], high[order], period[order]
        times = np.bincount(row, minlength=len(first))
        place = np.repeat(np.arange(len(start)), times[rule])
        run = np.arange(len(place)) - np.repeat(np.cumsum(times[rule]) - times[rule] - (np.cumsum(times) - times)[rule], times[rule])
        shift = start[place] - start[first][row[run]]
        found.append((low[run] + shift, high[run] + shift, period[run]))
    return widest(*map(np.concatenate, zip(*found)))


def read_group(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """Runs of each text, and the text with only the first period of each run."""
    words = [(text or "").encode().split() for text in texts]
    low, high, period = find_runs(words)
    first = 0
    for own in words:
        begin, stop = np.searchsorted(low, (first, first + len(own)))
        runs, kept = [], own
        if begin < stop:
            dropped = np.zeros(len(own) + 1, np.int64)
            for s, e, q in zip(low[begin:stop] - first, high[begin:stop] - first, period[begin:stop]):
                runs.append({"start": s, "length": e - s, "period": q})
                dropped[s + q] += 1
                dropped[e] -= 1
            kept = [word for word, drop in zip(own, np.cumsum(dropped)) if not drop]
        yield runs, b" ".join(kept).decode()
        first += len(own)


def in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = batch["text"].str.len().fillna(0).to_numpy() // 6 + 1
        for _, group in batch.groupby(np.cumsum(words) // GROUP_WORDS, sort=False):
            found = pd.DataFrame(read_group(group["text"].tolist()), columns=["runs", "collapsed"])
            yield found.assign(doc_id=group["doc_id"].to_numpy())[["doc_id", "runs", "collapsed"]]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For rows with ``doc_id`` and ``text``: ``runs`` with start, length and period in words, and
    ``collapsed``, the words outside repetitions joined by one space. Of each run the first period
    stays, unless it lies in the repetitions of another."""
    # Ids go through as text, since null ones would make pandas round the others.
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(in_groups, f"doc_id string, {FOUND}")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
