"""Alignment of two tokenizers: which tokens of one cover which of the other.

Both tokenizers encode the same bytes.  Where both end a token, a text can be
cut into groups of tokens that cover the same bytes; within a group, tokens
whose byte ranges overlap are linked.  How often two token ids are linked in
the whole corpus tells how well one stands for the other.

Counts are kept in dense vectors.  A first pass finds the distinct pairs of
linked ids.  A minimal perfect hash gives each pair a place of its own in a
vector, so that the counts of all tasks are added place by place, up a tree of
tasks.  A second pass aligns the documents again and looks their pairs up; the
pair stored at a place tells whether a looked-up pair is known.

The number of pairs is bounded by the vocabularies, not by the corpus, and
they are handled in slices of bounded size.  No token runs over a single blank
between two words, so a word is encoded and aligned once and then remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import in_small_batches
from shelfline.session import checkpointed

VOCABULARY_FILE, MODEL_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PAIRS_AT_ONCE = 4_000_000  # pairs of ids whose counts a task holds at a time
MAX_WORDS, MAX_CHARACTERS = 400_000, 20_000_000  # remembered by a task
SEGMENT = 65_536  # places of a count vector that travel together
FAN_IN = 16  # vectors that one task adds

# How byte-level vocabularies cut a text before merging bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
BLANK_BY_BLANK = re.compile(r" (?:(?=\s)|(?<=\s ))")
BLANK = "▁"  # a blank inside pieces

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def vocabulary_bytes(vocabulary: bytes) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary file by the bytes they stand for.

    In such files a printable byte is written as its Latin-1 character, and the
    others, in order, as the characters from 256 on.
    """
    content = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in content.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in text): i for text, i in content["model"]["vocab"].items() if text not in special}


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligned words: counts, links and groups of each word seen so far.

    A word is what stands between two lone blanks, with the blank before it.
    """

    def __init__(self, vocabulary: bytes, model: bytes, with_groups: bool = True):
        import sentencepiece
        import tiktoken

        ranks = vocabulary_bytes(vocabulary)
        self.first = tiktoken.Encoding("first", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(text) for text in ranks]
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.second_sizes = np.array([len(text) for text in self.second_bytes])
        self.cuts_at_blanks = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.with_groups = with_groups
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.characters = 0
        self.sizes = np.zeros((0, 4), np.int64)  # by word: n_a, n_b, n_groups, n_links
        self.lost = np.zeros(0, bool)  # by word: whether its tokens do not give it back
        self.pairs = np.zeros(0, np.int64)  # linked ids of all words
        self.groups: list[str] = []

    def is_full(self) -> bool:
        return len(self.lost) > MAX_WORDS or self.characters > MAX_CHARACTERS

    def words(self, text: str) -> list[str]:
        if not self.cuts_at_blanks:
            return [text]
        odd = text[0].isspace() or text[-1].isspace() or BLANK_BY_BLANK.search(text)
        return LONE_BLANK.split(text) if odd else text.split(" ")

    def number_words(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and where each text ends in them."""
        found, sizes = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                words = self.words(text)
                found.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
                sizes[i] = len(words)
        self.align(list(islice(self.numbers, len(self.lost), None)))
        return np.concatenate(found) if found else np.zeros(0, np.int64), np.cumsum(sizes)

    def align(self, words: list[str]) -> None:
        """Encode new words with both tokenizers and align their tokens.

        All words are laid end to end.  Each place where a token ends ends one
        link as well, that of the two tokens before it.
        """
        if not words:
            return
        bytes_of = self.second_bytes
        tokens = [(self.first.encode_ordinary(" " + w), b) for w, b in zip(words, self.second.encode(words, num_threads=1))]
        lost = np.array([b"".join([bytes_of[t] for t in b]) != b" " + w.encode() for w, (_, b) in zip(words, tokens)])
        for i in np.flatnonzero(lost).tolist():
            tokens[i] = (), ()
        a, b = (np.fromiter(chain.from_iterable(ids[k] for ids in tokens), np.int64) for k in (0, 1))
        n_a, n_b = (np.array([len(ids[k]) for ids in tokens]) for k in (0, 1))
        word_of = np.repeat(np.arange(len(words)), n_a)
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        ends, group_ends = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        left, right = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        n_groups, n_links = (np.bincount(word_of[at], minlength=len(words)) for at in (np.searchsorted(ends_a, group_ends), left))
        self.characters += sum(map(len, words))
        self.lost = np.r_[self.lost, lost]
        self.sizes = np.r_[self.sizes, np.c_[n_a, n_b, n_groups, n_links]]
        self.pairs = np.r_[self.pairs, a[left] << 32 | b[right]]
        if self.with_groups:
            # Each id is written with the mark after it: , in a group, | between
            # its sides, ; between groups, and a line break after a word.
            last_a, last_b = np.isin(ends_a, group_ends), np.isin(ends_b, group_ends).astype(np.int64) * 2
            last_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
            group = np.r_[np.searchsorted(group_ends, ends_a) * 2, np.searchsorted(group_ends, ends_b) * 2 + 1]
            marked = np.r_[a * 4 + last_a, b * 4 + last_b][np.argsort(group, kind="stable")]
            kinds, at = np.unique(marked, return_inverse=True)
            written = np.array([f"{kind >> 2}{',|;\n'[kind & 3]}" for kind in kinds.tolist()], object)
            lines = iter("".join(written[at].tolist()).split("\n"))
            self.groups.extend("" if gone else next(lines) for gone in lost.tolist())


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that end at ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, axis=0)])[np.concatenate([[0], ends])])


def has_tokens(aligner: Aligner, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each text has words and all of them can be given back."""
    return (np.diff(ends, prepend=0) > 0) & (sums_between(aligner.lost[numbers], ends) == 0)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 on without gaps.

    At each level keys are thrown into half as many places again; those alone
    in theirs stay, and the others go on to the next level.  A bit per place
    and a running count per 64 places are all that is stored.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, base = [], 0
        while len(keys):
            size = len(keys) * 3 // 2 + 64 & ~63
            places = self.place(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, base + np.cumsum(counts) - counts))
            base += int(counts.sum())
            keys = keys[~alone[places]]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; keys that were not among the first get any
        number, or -1."""
        numbers, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            places = self.place(keys[left], level, size)
            word, bit = bits[places >> 6], np.uint64(1) << (places & 63).astype(np.uint64)
            here = (word & bit) != 0
            below = np.bitwise_count(word[here] & (bit[here] - np.uint64(1)))
            numbers[left[here]] = before[places[here] >> 6] + below
            left = left[~here]
        return numbers


def count_links(docs: DataFrame, files) -> DataFrame:
    """Linked pairs of ids with their counts, as each task found them."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, times = Aligner(*files.value, with_groups=False), np.zeros(0, np.int64)

        def found() -> Iterator[pd.DataFrame]:
            pairs, place = np.unique(aligner.pairs, return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, np.repeat(times, aligner.sizes[:, 3]))
            pairs, counts = pairs[counts > 0], counts[counts > 0]
            for at in range(0, len(pairs), SEGMENT):
                yield pd.DataFrame({"pairs": [pairs[at : at + SEGMENT]], "counts": [counts[at : at + SEGMENT]]})

        for frame in frames:
            numbers, ends = aligner.number_words(frame["text"])
            counting = np.repeat(has_tokens(aligner, numbers, ends), np.diff(ends, prepend=0))
            new = np.bincount(numbers[counting], minlength=len(aligner.lost))
            new[: len(times)] += times
            times = new
            if aligner.is_full():
                yield from found()
                aligner.forget()
                times = times[:0]
        if len(times):
            yield from found()

    return docs.select("text").mapInPandas(counted, "pairs array<long>, counts array<long>")


def sum_vectors(links: DataFrame, places, n_places: int) -> np.ndarray:
    """Counts by place: every task fills one vector, and groups of vectors are
    added until one is left."""

    def filled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        perfect, keys = places.value
        total = np.zeros(-(-n_places // SEGMENT) * SEGMENT, np.int64)
        for frame in frames:
            for pairs, counts in zip(frame["pairs"], frame["counts"]):
                at = perfect.number(np.asarray(pairs))
                known = (at >= 0) & (keys[at] == pairs)
                np.add.at(total, at[known], np.asarray(counts)[known])
        yield packed(total.reshape(-1, SEGMENT), range(len(total) // SEGMENT), TaskContext.get().partitionId())

    def packed(segments, numbers, part) -> pd.DataFrame:
        rows = [(n, part, s.astype(np.min_scalar_type(s.max())).tobytes()) for n, s in zip(numbers, segments) if s.any()]
        return pd.DataFrame(rows, columns=["segment", "part", "vector"])

    def opened(vector: bytes) -> np.ndarray:
        return np.frombuffer(vector, f"u{len(vector) // SEGMENT}").astype(np.int64)

    def added(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SEGMENT, np.int64)
        for vector in group["vector"]:
            total += opened(vector)
        return packed([total], [group["segment"].iloc[0]], int(group["part"].iloc[0]) // FAN_IN)

    schema = "segment int, part int, vector binary"
    vectors = checkpointed(links.mapInPandas(filled, schema))
    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        vectors = vectors.groupBy("segment", F.floor(F.col("part") / FAN_IN).alias("_next")).applyInPandas(added, schema)
        parts = -(-parts // FAN_IN)
    total = np.zeros((-(-n_places // SEGMENT), SEGMENT), np.int64)
    for row in vectors.collect():
        total[row.segment] = opened(row.vector)
    return total.ravel()[:n_places]


def slices_of(pairs: DataFrame, at_once: int) -> list[tuple[int, int]]:
    """Ranges of second ids (from, to) with about ``at_once`` pairs each; the
    pairs of one id stay together."""
    sizes = pairs.groupBy((F.col("pair").bitwiseAND(2**32 - 1)).alias("b")).count().orderBy("b").collect()
    ranges, start, size = [], 0, 0
    for row in sizes:
        if size and size + row["count"] > at_once:
            ranges.append((start, row["b"]))
            start, size = row["b"], 0
        size += row["count"]
    return [*ranges, (start, 2**32)]


def align_documents(docs: DataFrame, vocabulary_file: str | None = None, model_file: str | None = None, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``docs`` with the alignment of each text.

    The first tokenizer encodes a blank and the text, the second the text, which
    it puts a blank before.  New columns: n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose count is the highest of their second id, ties
    included), count_sum (of the counts of all links) and groups, written
    ``a1,a2|b1;a3|b2,b3``.  They replace columns of the same names.  Null and
    empty texts, and texts that the tokens do not give back, have zeros and no
    groups, and count for nothing.  Rows stay as they are, repeated ones too.

    The files default to those in the folder TOKENIZER_DIR names.
    """
    spark, contents = docs.sparkSession, []
    for path, name in ((vocabulary_file, VOCABULARY_FILE), (model_file, MODEL_FILE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(tuple(contents))
    docs = in_small_batches(docs.drop(*COLUMNS, "groups"))
    links = checkpointed(count_links(docs, files))
    pairs = checkpointed(links.select(F.explode("pairs").alias("pair")).distinct())
    for number, (low, high) in enumerate(slices_of(pairs, pairs_at_once)):
        second = F.col("pair").bitwiseAND(2**32 - 1)
        keys = pairs.where((second >= low) & (second < high)).toArrow()["pair"].to_numpy()
        perfect = PerfectHash(keys)
        ordered = np.empty_like(keys)
        ordered[perfect.number(keys)] = keys
        counts = sum_vectors(links, spark.sparkContext.broadcast((perfect, ordered)), len(keys)) if len(keys) else keys
        highest = np.zeros(int((keys & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, ordered & 0xFFFFFFFF, counts)
        table = spark.sparkContext.broadcast((perfect, ordered, counts, counts == highest[ordered & 0xFFFFFFFF]))
        docs = look_up(docs if number == 0 else checkpointed(docs), files, table, first=number == 0)
    return docs


def look_up(docs: DataFrame, files, table, first: bool) -> DataFrame:
    """Align the texts and add what ``table`` tells about their links."""
    fields = "n_best long, count_sum long" + (", n_a long, n_b long, n_groups long, n_links long, groups string" if first else "")

    @F.pandas_udf(f"struct<{fields}>".replace(" long", ":long").replace(" string", ":string"))
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner, (perfect, keys, counts, best) = Aligner(*files.value, with_groups=first), table.value
        of_word = np.zeros((0, 2), np.int64)  # links that are best, and sum of counts
        for texts in batches:
            if aligner.is_full():
                aligner.forget()
                of_word = of_word[:0]
            n_known, seen_pairs = len(aligner.lost), len(aligner.pairs)
            numbers, ends = aligner.number_words(texts)
            sizes, new = aligner.sizes, aligner.pairs[seen_pairs:]
            at = perfect.number(new)
            known = at >= 0
            known[known] = keys[at[known]] == new[known]
            told = np.zeros((len(new), 2), np.int64)
            told[known] = np.c_[best[at[known]], counts[at[known]]]
            link_ends = np.cumsum(sizes[n_known:, 3])
            of_word = np.r_[of_word, np.c_[sums_between(told[:, 0], link_ends), sums_between(told[:, 1], link_ends)]]
            whole = has_tokens(aligner, numbers, ends)
            frame = {name: sums_between(of_word[numbers, i], ends) * whole for i, name in enumerate(("n_best", "count_sum"))}
            if first:
                frame |= {name: sums_between(sizes[numbers, i], ends) * whole for i, name in enumerate(COLUMNS[:4])}
                groups, starts = aligner.groups, np.concatenate([[0], ends])
                frame["groups"] = [
                    ";".join([groups[n] for n in numbers[starts[i] : starts[i + 1]].tolist()]) if ok else "" for i, ok in enumerate(whole)
                ]
            yield pd.DataFrame(frame)

    with_new = docs.withColumn("_aligned", aligned(F.coalesce("text", F.lit(""))))
    if first:
        return with_new.select(*(F.col(f"`{c}`") for c in docs.columns), *(f"_aligned.{c}" for c in (*COLUMNS, "groups")))
    return with_new.withColumns({c: F.col(c) + F.col(f"_aligned.{c}") for c in COLUMNS[4:]}).drop("_aligned")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents, their groups as a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return align_documents(docs).select("doc_id", *COLUMNS, digest.alias("groups_sha256"))
