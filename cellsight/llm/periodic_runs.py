"""Finding stretches of words that repeat with a period, while a text is read."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.llm.shared import WordTable, mixed, word_hashes

#: Words that a text is read on by at a time.
PIECE = 1 << 18

FOUND = "starts array<long>, lengths array<long>, periods array<long>, n_words long, collapsed string"


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two stretches share from their start on."""
    other = np.flatnonzero(a != b)
    return int(other[0]) if len(other) else len(a)


class _Level:
    """Catchers over the completed blocks of one length."""

    def __init__(self):
        self.blocks = np.empty(0, np.uint64)  # hash of every completed block
        self.latest = np.empty(0, np.uint64)  # hashes of the latest suffixes, for blocks of twice the length


class SquareCatcher:
    """All periodic runs of a sequence of word codes that grows at its end.

    Words are cut into blocks of 2, 4, 8, ... A square of period ``p`` holds in
    its first half a whole block of the length ``s`` with ``2s - 1 <= p <= 4s - 2``
    (2 for shorter periods), and the same block again ``p`` words later. So every
    completed block is a catcher, which waits for its own words at those
    distances. Each appended word ends one more suffix of every length, which
    is compared with the two catchers within reach (three for the shortest): a
    constant number of comparisons for each length. A hit is carried on to both
    sides as far as words ``p`` apart agree; what is long enough is a run, and
    squares of one run meet in the same start and end, with the smallest of
    their periods. A run at the end of the text stays open and grows with it.

    Words are compared by 64-bit hashes. Memory and time grow with the number
    of words times its logarithm at most.
    """

    def __init__(self, shortest: int = 12):
        self.shortest = shortest
        self.codes = np.empty(0, np.uint64)
        self.levels: list[_Level] = []
        self.open: dict[int, int] = {}  # period: where the second copy of a stretch at the text's end begins
        self.closed: dict[tuple[int, int], int] = {}  # (start, end): period
        self.reached: dict[int, int] = {}  # period: end of its latest stretch

    def append(self, codes: np.ndarray) -> None:
        before = len(self.codes)
        self.codes = np.concatenate([self.codes, codes]) if before else codes
        n = len(self.codes)
        self._grow_open(before)
        halves, halves_at = self.codes[max(0, before - 1):], max(0, before - 1)
        for k in range(1, n.bit_length()):
            size, half = 1 << k, 1 << k - 1
            first, end = max(0, before - size + 1), n - size + 1  # suffixes of this length that are new
            if k > len(self.levels):
                self.levels.append(_Level())
            level, at = self.levels[k - 1], first - halves_at
            new = mixed(mixed(halves[at:at + end - first]) + halves[at + half:at + half + end - first])
            level.blocks = np.concatenate([level.blocks, new[-first % size::size]])
            self._compare(k, level.blocks, new, first, end)
            halves, halves_at = np.concatenate([level.latest, new]), first - len(level.latest)
            level.latest = halves[-size:].copy()

    def _compare(self, k: int, blocks: np.ndarray, new: np.ndarray, first: int, end: int) -> None:
        size = 1 << k
        nearest, catchers = (1, 3) if k == 1 else (2 * size - 1, 2)
        found = []
        for back in range(catchers):
            at = max(first, nearest + back * size)  # the first suffix that such a catcher lies before
            if at >= end:
                break
            block = (np.arange(at - nearest, end - nearest) >> k) - back
            hits = np.flatnonzero(new[at - first:] == blocks[block])
            if len(hits):
                found.append((hits + at, hits + at - (block[hits] << k)))
        if found:
            self._catch(size, *(np.concatenate(part) for part in zip(*found)))

    def _catch(self, size: int, at: np.ndarray, period: np.ndarray) -> None:
        """Carry hits on to whole stretches; ``at`` is where a block's second copy begins."""
        fresh = ~self._inside_known(size, at, period)
        order = np.lexsort((at[fresh], period[fresh]))
        at, period = at[fresh][order], period[fresh][order]
        if not len(at):
            return
        cuts = np.flatnonzero((np.diff(period) != 0) | (np.diff(at) > size)) + 1
        begin, end, period = at[np.r_[0, cuts]], at[np.r_[cuts - 1, len(at) - 1]] + size, period[np.r_[0, cuts]]
        n = len(self.codes)
        # A neighbouring block would have hit too, so a stretch goes on by less than a block on either side.
        able = (end - begin + 2 * (size - 1) >= np.maximum(period, self.shortest - period)) | (end + size > n)
        for x, y, p in zip(begin[able].tolist(), end[able].tolist(), period[able].tolist(), strict=True):
            if x < self.reached.get(p, 0):
                continue
            reach = min(size, x - p)
            x -= _alike(self.codes[x - reach:x][::-1], self.codes[x - p - reach:x - p][::-1])
            reach = min(size, n - y)
            y += _alike(self.codes[y:y + reach], self.codes[y - p:y - p + reach])
            self._settle(x, y, p)

    def _settle(self, x: int, y: int, period: int) -> None:
        self.reached[period] = y
        if y == len(self.codes):
            self.open[period] = x
        else:
            self.open.pop(period, None)
            self._keep(self.closed, x - period, y, period)

    def _keep(self, runs: dict, start: int, end: int, period: int) -> None:
        if end - start >= max(self.shortest, 2 * period):
            runs[start, end] = min(period, runs.get((start, end), period))

    def _grow_open(self, before: int) -> None:
        for period, x in sorted(self.open.items()):
            self._settle(x, before + _alike(self.codes[before:], self.codes[before - period:-period]), period)

    def _all(self) -> dict[tuple[int, int], int]:
        runs = dict(self.closed)
        for period, x in self.open.items():
            self._keep(runs, x - period, len(self.codes), period)
        return runs

    def _inside_known(self, size: int, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Hits that only repeat a known run at a multiple of its period.

        A block lies in one run at most whose period is half its length or less.
        """
        known = [(start, end, p) for (start, end), p in self._all().items() if 2 * p <= size and end - start >= 3 * size]
        if not known:
            return np.zeros(len(at), bool)
        owner = np.full(len(self.codes) // size + 1, -1)
        for number, (start, end, _) in enumerate(known):
            owner[-(-start // size):end // size] = number
        _, ends, periods = np.array([*known, (0, 0, 1)]).T  # the last row stands for no run
        run = owner[(at - period) // size]
        return (period % periods[run] == 0) & (at + size <= ends[run])

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run up to now, by start and period."""
        return sorted(((start, end - start, p) for (start, end), p in self._all().items()), key=lambda run: (run[0], run[2]))


def text_runs(text: str | None, table: WordTable, shortest: int) -> tuple[list, list, list, int, str]:
    """Runs of a text, its number of words, and its words without the repeats inside runs."""
    words = (text or "").encode("utf-8", "surrogatepass").split()  # splits bytes at the six ASCII spaces alone
    catcher = SquareCatcher(shortest)
    for at in range(0, len(words), PIECE):
        catcher.append(word_hashes(words[at:at + PIECE], table))
    runs = catcher.runs()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [word for word, repeats in zip(words, np.cumsum(edges).tolist()) if not repeats]
    starts, lengths, periods = zip(*runs) if runs else ((), (), ())
    return starts, lengths, periods, len(edges) - 1 if runs else len(words), b" ".join(words).decode("utf-8", "surrogatepass")


def find_periodic_runs(docs: DataFrame, *, text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Adds to every document the stretches of its words that repeat with a period.

    ``runs`` lists (``start``, ``length``, ``period``), counted in words split at ASCII
    white space, by start and period: each stretch of at least ``shortest`` words and two
    periods in which words one period apart are equal, as long as it goes and with its
    smallest period. ``collapsed`` is the text with each run cut down to its first period,
    words joined by one space, and ``n_words`` the number of words before that. Columns of
    these names are replaced; all others are kept.

    Null and empty texts have no runs and an empty ``collapsed``; repeated rows get equal
    results; an empty table gives no rows. A long text is read in pieces and may hold any
    number of words that a task's memory holds.
    """
    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        table = WordTable()
        return pd.DataFrame([text_runs(text, table, shortest) for text in texts],
                            columns=["starts", "lengths", "periods", "n_words", "collapsed"])

    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("runs", "n_words", "collapsed")]
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                        F.col("found.periods").alias("period"))
    return (docs.select(F.struct(*kept).alias("row"), found(F.col(f"`{text_col}`")).alias("found"))
            .select("row.*", runs.alias("runs"), "found.n_words", "found.collapsed"))
