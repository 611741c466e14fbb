"""URL allow and block rules, matched all at once by a bit-parallel automaton.

Every rule is a glob over the canonical form ``.host/path`` of a URL.  All
globs are packed into one Shift-And automaton: each glob element owns one bit,
one step per character moves every glob of every URL of a batch forward, and
after the last character the accepting bits say which globs matched.  The bits
are spread over as many 64-bit words as the rules need, so the cost of a
character grows with the number of words and not with the number of rules.

``*`` stands for any run of characters without ``/`` and ``**`` for any run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rules by site: a rule fits its host and all subdomains when the URL's path
# starts with the rule's path; the longest fitting rule decides.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Globs for URLs that no site rule fits: hosts whose name sells gambling,
# pills, adverts or link farms.
HOST_GLOBS = (
    "*casino**",
    "*free-bets**",
    "*cheap-pills**",
    "*ads-track**",
    "*spam-farm**",
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class GlobAutomaton:
    """Globs packed into bit masks; build it with ``compile_globs``."""

    alphabet: np.ndarray  # sorted code points that occur in a glob
    step: np.ndarray  # [character class, word]: bits that this character may enter
    stay: np.ndarray  # [character class, word]: bits that this character may remain on
    start: np.ndarray  # bits that are active before the first character
    first: np.ndarray  # lowest bit of each glob, which no shift may enter
    accept_word: np.ndarray  # word and bit of each glob's last element
    accept_bit: np.ndarray

    def matches(self, texts: list[str]) -> np.ndarray:
        """For each text, a row that says which globs match it as a whole."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        at = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == codes
        classes = np.where(known, at, len(self.alphabet))  # the last class: in no glob
        # Longest texts first, so that the texts still running are a prefix.
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.repeat(self.start[None, :], len(texts), axis=0)
        for position, n in enumerate(running):
            c = classes[offsets[:n] + position]
            s = state[:n]
            moved = s << np.uint64(1)
            moved[:, 1:] |= s[:, :-1] >> np.uint64(63)
            moved &= ~self.first
            state[:n] = (moved & self.step[c]) | (s & self.stay[c])
        found = np.empty((len(texts), len(self.accept_word)), dtype=bool)
        found[order] = (state[:, self.accept_word] >> self.accept_bit) & np.uint64(1) != 0
        return found


def compile_globs(globs: list[str]) -> GlobAutomaton:
    """Pack globs into one automaton.

    A glob of n characters owns n + 1 bits: bit 0 means "nothing read yet",
    bit i "the first i characters read".  A star adds no bit; it lets the bit
    it follows stay active.
    """
    literals: list[str] = []
    loops: list[dict[int, bool]] = []  # position -> whether "/" may be skipped too
    for glob in globs:
        text, loop = "", {}
        for k, part in enumerate(glob.replace("**", "\0").replace("*", "\1")):
            if part in "\0\1":
                loop[len(text)] = loop.get(len(text), False) or part == "\0"
            else:
                text += part
        literals.append(text)
        loops.append(loop)
    alphabet = np.array(sorted({ord(c) for t in literals for c in t} | {ord("/")}), dtype=np.uint32)
    number = {int(c): i for i, c in enumerate(alphabet)}
    bits = sum(len(t) + 1 for t in literals)
    words = max(1, -(-bits // 64))
    step = np.zeros((len(alphabet) + 1, words), dtype=np.uint64)
    stay = np.zeros_like(step)
    start, first = np.zeros(words, dtype=np.uint64), np.zeros(words, dtype=np.uint64)
    ends, base = [], 0
    for text, loop in zip(literals, loops):
        word, bit = divmod(base, 64)
        start[word] |= np.uint64(1 << bit)
        first[word] |= np.uint64(1 << bit)
        for i, char in enumerate(text, start=1):
            word, bit = divmod(base + i, 64)
            step[number[ord(char)], word] |= np.uint64(1 << bit)
        for i, crosses_slash in loop.items():
            word, bit = divmod(base + i, 64)
            stay[:, word] |= np.uint64(1 << bit)
            if not crosses_slash:
                stay[number[ord("/")], word] &= ~np.uint64(1 << bit)
        ends.append(base + len(text))
        base += len(text) + 1
    return GlobAutomaton(
        alphabet, step, stay, start, first,
        np.array([e // 64 for e in ends], dtype=np.int64), np.array([e % 64 for e in ends], dtype=np.uint64),
    )


def url_host(url: Column) -> Column:
    """Host of a URL in lower case: what follows the first ``://`` up to
    ``/``, ``?`` or ``#``.  Empty for null and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL: what follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    site_rules: tuple[tuple[str, str], ...] = SITE_RULES,
    block_globs: tuple[str, ...] = HOST_GLOBS,
) -> DataFrame:
    """Add host, path, rule, verdict and glob to each row.

    ``rule`` is the longest site rule that fits, with its verdict.  Where none
    fits it is null; the URL is then blocked if one of ``block_globs`` matches
    (``glob`` names the first) and allowed if none does.  A null or broken URL
    has an empty host and path and is allowed.  Columns of the input that have
    one of the added names are replaced.
    """
    longest_first = sorted(site_rules, key=lambda r: -len(r[1]))
    automaton = compile_globs([f"*.{rule}**" for _, rule in longest_first] + [f".{g}" for g in block_globs])
    n_rules = len(longest_first)
    rules = np.array([rule for _, rule in longest_first] + [None], dtype=object)
    verdicts = np.array([verdict for verdict, _ in longest_first] + [None], dtype=object)
    globs = np.array([*block_globs, None], dtype=object)

    @F.pandas_udf("rule string, verdict string, glob string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = automaton.matches(texts.tolist())
            # A column of True at the end stands for "none of them".
            by_rule = np.argmax(np.c_[found[:, :n_rules], np.ones(len(found), bool)], axis=1)
            by_glob = np.argmax(np.c_[found[:, n_rules:], np.ones(len(found), bool)], axis=1)
            by_glob[by_rule < n_rules] = len(globs) - 1
            otherwise = np.where(by_glob < len(globs) - 1, "block", "allow")
            yield pd.DataFrame(
                {
                    "rule": rules[by_rule],
                    "verdict": np.where(by_rule < n_rules, verdicts[by_rule], otherwise),
                    "glob": globs[by_glob],
                }
            )

    judgement = judged(F.concat(F.lit("."), url_host(F.col(url)), url_path(F.col(url))))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict", "glob"}]
    return pages.select(
        *kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), judgement.alias("_judgement")
    ).select(*kept, "host", "path", "_judgement.rule", "_judgement.verdict", "_judgement.glob")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "glob")
