"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words that repeats with a period and cannot be made
longer.  Every run holds a Lyndon word as long as its period, a stretch that is
smaller than all its own ends, and that word is the longest one to begin at its
place, for the usual order of words or for the reverse one.  Grouping suffixes
by their longest Lyndon word is the first phase of Baier's suffix sorting; it is
done once for either order, and each word found is extended to both sides as
far as the text repeats.

Runs have a least length, so some of their words repeat in stretches of at
least half of it.  Texts are first reduced to what such repeating stretches
cover; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text import in_small_batches

MIN_LENGTH = 12  # words in a run
WORDS_AT_ONCE = 300_000  # covered words searched together


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each position.

    ``letters`` are small numbers without gaps.  Suffixes are grouped by the
    word they are known to begin with, groups are kept in order and handled from
    the last one down.  The nearest position to the left in a lower group takes
    the words of the group that follow it into its own word, and moves to a new
    group right above its old one; the more words it takes, the higher.
    """
    n_letters = max(letters, default=-1) + 1
    group_of, lengths = list(letters), [1] * len(letters)
    members: list = [[] for _ in range(n_letters)]
    for i, letter in enumerate(letters):
        members[letter].append(i)
    below, above = list(range(-1, n_letters - 1)), [*range(1, n_letters), -1]
    # Positions, from 1 on, that are not handled yet point to themselves and
    # others to the left; 0 is the end of the way.
    way = list(range(len(letters) + 1))
    group = n_letters - 1
    while group >= 0:
        current = [i for i in members[group] if group_of[i] == group]
        members[group] = ()
        for i in current:
            way[i + 1] = i
        taken: dict[int, int] = {}
        for i in current:
            while way[i] != i:
                way[i] = i = way[way[i]]
            if i:
                taken[i - 1] = taken.get(i - 1, 0) + 1
        by_times: dict[int, list[int]] = {}
        for i, times in taken.items():
            by_times.setdefault(times, []).append(i)
        for times in sorted(by_times, reverse=True):
            added, new_groups = times * lengths[current[0]], {}
            for i in by_times[times]:
                old = group_of[i]
                new = new_groups.get(old)
                if new is None:
                    new = new_groups[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    if above[old] >= 0:
                        below[above[old]] = new
                    above[old] = new
                members[new].append(i)
                group_of[i] = new
                lengths[i] += added
        group = below[group]
    return lengths


class Extensions:
    """How far a sequence repeats from two positions on, to either side.

    Stretches of 1, 2, 4, ... letters are numbered so that equal ones have equal
    numbers; the common part of two positions is put together from these.
    """

    def __init__(self, letters: np.ndarray, longest: int):
        self.names = [letters]
        while 1 << len(self.names) <= longest:
            half, last = 1 << len(self.names) - 1, self.names[-1].astype(np.int64)
            both = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.names.append(np.unique(both, return_inverse=True)[1].astype(np.int32))

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
        """Letters that agree from ``a`` and ``b`` on, or before them."""
        lengths = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            shift = -lengths - size if backwards else lengths
            x, y = a + shift, b + shift
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            lengths[inside] += size * (names[x[inside]] == names[y[inside]])
        return lengths


def runs_of(letters: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """Runs (start, length, period) of sequences that follow each other, each
    ended by the letter 0 and at most ``longest`` long."""
    extensions, found = Extensions(letters, longest), []
    for order in (letters, np.where(letters > 0, letters.max() + 1 - letters, 0)):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        start = np.flatnonzero((letters > 0) & (np.arange(len(letters)) + period < len(letters)))
        period = period[start]
        before = extensions.common(start, start + period, backwards=True)
        length = before + period + extensions.common(start, start + period, backwards=False)
        runs = length >= np.maximum(min_length, 2 * period)
        found.append(np.c_[start - before, length, period][runs])
    return np.unique(np.concatenate(found), axis=0)


def covered_stretches(numbers: np.ndarray, text_of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what is covered by stretches of ``size`` words that
    occur twice or more in their text."""
    n = len(numbers) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed = text_of[:n].astype(np.uint64)
    for i in range(size):
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + numbers[i : n + i].astype(np.uint64)
    places = np.flatnonzero(text_of[:n] == text_of[size - 1 :])
    places = places[np.argsort(hashed[places], kind="stable")]
    same = hashed[places[1:]] == hashed[places[:-1]]
    repeated = np.sort(places[np.r_[same, False] | np.r_[False, same]] if len(places) else places)
    first = np.ones(len(repeated), bool)
    first[1:] = (np.diff(repeated) > size) | (np.diff(text_of[repeated]) > 0)
    return repeated[first], repeated[np.r_[first[1:], True][: len(repeated)]] + size


def find_runs_in(texts: list[list[bytes]], min_length: int) -> np.ndarray:
    """Runs of all texts, given as words: text, start, length, period, in order."""
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for words in texts for w in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    text_of, offsets = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    # The words of a run but its last period come again one period later, and
    # these are at least half of it.
    starts, ends = covered_stretches(numbers, text_of, max(1, min_length // 2))
    long = ends - starts >= min_length
    starts, ends = starts[long], ends[long]
    found, share = [np.zeros((0, 4), np.int64)], np.cumsum(ends - starts) // WORDS_AT_ONCE
    for part in np.unique(share):
        first, last = starts[share == part], ends[share == part]
        at = np.concatenate([np.r_[a:b, -1] for a, b in zip(first, last)])
        letters = np.where(at < 0, -1, numbers[at])
        letters = np.unique(letters, return_inverse=True)[1].astype(np.int32)
        runs = runs_of(letters, int((last - first).max()), min_length)
        start = at[runs[:, 0]]
        found.append(np.c_[text_of[start], start - offsets[text_of[start]], runs[:, 1:]])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words of a text that no run repeats, joined by blanks."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with the runs of each text of at least ``min_length`` words.

    New columns, replacing others of these names: n_words; runs, an array of
    (start, length, period) in words from 0 on, by start and then period; and
    collapsed, the words of the text joined by blanks, with only the first
    period of each run.  Null and empty texts have no words and no runs.
    Rows stay as they are, repeated ones too.
    """

    @F.pandas_udf("struct<n_words:bigint,start:array<bigint>,length:array<bigint>,period:array<bigint>,collapsed:string>")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Bytes are split at the six ASCII characters that part words.
            texts = [text.encode().split() for text in batch]
            runs = find_runs_in(texts, min_length)
            ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            own = [runs[a:b, 1:] for a, b in zip(ends, ends[1:])]
            yield pd.DataFrame({
                "n_words": [len(words) for words in texts],
                **{name: [r[:, i] for r in own] for i, name in enumerate(("start", "length", "period"))},
                "collapsed": [without_repeats(words, r) for words, r in zip(texts, own)],
            })

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    found = in_small_batches(docs).select(*kept, searched(F.coalesce("text", F.lit(""))).alias("_found"))
    runs = F.arrays_zip(*(F.col(f"_found.{c}").alias(c) for c in ("start", "length", "period")))
    return found.select(*kept, "_found.n_words", runs.alias("runs"), "_found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run (of equally long ones
    the first, then the one with the shorter period), and digests of all its
    runs and of the text without their repeats."""
    found = find_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    longest = F.when(F.size("runs") > 0, F.array_max(ranked))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
