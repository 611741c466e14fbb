"""SentencePiece encoding and decoding of texts of any length.

A text is cut into pieces by a Viterbi search: each position keeps the last
piece of the best way to reach it and a pointer back to where that piece
starts.  Pieces are short, so only the last few positions can still matter.
The search therefore runs as a stream: whenever all pointers that are still in
play lead back through one boundary, the ids before it are final and leave the
window.

What "best" means depends on the model.  In a unigram model it is the highest
sum of piece scores.  In a byte-pair model it is the result of its merges; there
a piece may follow another exactly if merging the two texts joined would leave
the same two pieces, and one way to reach each position satisfies that.  Short
words of such a model take a shortcut, see ``PieceModel.walk``.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import in_small_batches

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SPACE = "▁"  # stands for a blank inside pieces
MODEL_FILE = "piece_bpe_32k.model"
WINDOW = 4096  # positions between attempts to commit
MAX_CACHED = 150_000
SHORT = 64  # characters up to which a part counts as short
HEAD = 5  # characters by which the pieces at a position are remembered


class PieceModel:
    """Vocabulary of a SentencePiece model with its search and its decoder."""

    def __init__(self, pieces: list[tuple[str, float, str]], unigram: bool, dummy_prefix: bool):
        """``pieces`` holds text, score and kind (normal, byte or other) by id."""
        self.texts = [text for text, _, _ in pieces]
        self.scores = [score for _, score, _ in pieces]
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == "normal"}
        self.bytes = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == "byte"}
        self.plain = [kind == "normal" for _, _, kind in pieces]
        self.unigram, self.dummy_prefix = unigram, dummy_prefix
        self.longest = max(map(len, self.ids), default=1)
        # Pieces as a tree: by character, the id of the piece that ends there
        # (or None) and the branches that go on.
        self.tree: dict = {}
        for text, piece in self.ids.items():
            branch = self.tree
            for char in text[:-1]:
                branch = branch.setdefault(char, [None, {}])[1]
            branch.setdefault(text[-1], [None, {}])[0] = piece
        self.unknown_score = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10.0
        # No piece runs over these boundaries, so what lies between can be
        # encoded by itself, and what recurs needs to be encoded only once.
        breaks = "".join(c for c in "\n\t\r" if not any(c in text for text in self.ids))
        after_letter = {c for text in self.ids for c in re.findall(f"(?<=[{LETTERS}]).", text)}
        marks = "".join(re.escape(c) for c in ".,;:!?%&$*#|" if c not in after_letter)
        if any(SPACE in text.lstrip(SPACE) for text in self.ids):
            self.part = re.compile(r"(?s).+")
        else:
            word = f"{SPACE}*[{LETTERS}]+(?=[{marks}])|" if marks else ""
            self.part = re.compile(f"{word}{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + (f"|[{breaks}]" if breaks else ""))
        # By piece, which pieces may follow it; the last row is for no piece.
        self.follows: list[dict[int, bool]] = [{} for _ in range(len(pieces) + 1)]
        self.openings: dict[str, tuple[tuple[int, int], ...]] = {}
        self.encoded: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError(f"{path} rewrites texts before encoding; only models that keep them are supported")
        if model.trainer_spec.model_type not in (1, 2):
            raise ValueError(f"{path} is neither a unigram nor a byte-pair model")
        kinds = {1: "normal", 4: "normal", 6: "byte"}
        return cls(
            [(p.piece, p.score, kinds.get(p.type, "other")) for p in model.pieces],
            model.trainer_spec.model_type == 1,
            model.normalizer_spec.add_dummy_prefix,
        )

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by repeated merging, best score first."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.scores[piece] > best[0]):
                    best = self.scores[piece], i
            if best is None:
                return parts
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces apart and whole.  ``left``
        is -1 at the start of a text and after an unknown character."""
        pair = [self.texts[right]] if left < 0 else [self.texts[left], self.texts[right]]
        known = self.follows[left][right] = self.merge("".join(pair)) == pair
        return known

    def opening(self, text: str, start: int, head: str) -> tuple[tuple[int, int], ...]:
        """Lengths and ids of the pieces that begin at ``start``, longest first.  They are
        remembered by the next few characters where these decide them all."""
        found, branch, at = [], self.tree, start
        while at < len(text) and text[at] in branch:
            piece, branch = branch[text[at]]
            at += 1
            if piece is not None:
                found.insert(0, (at - start, piece))
        # A text that ends inside the head, or a way that does, decides them.
        if at - start < HEAD:
            if len(self.openings) > MAX_CACHED:
                self.openings.clear()
            self.openings[head] = tuple(found)
        return tuple(found)

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Pieces of a text: id, start and end, the id -1 for an unknown
        character.  Only a window of positions is held besides the pieces."""
        follows, openings, unigram, scores, n = self.follows, self.openings, self.unigram, self.scores, len(text)
        # By position from the last commit on: last piece, its start, score.
        base, done = 0, []
        piece_at: list = [-1] + [None] * min(n, WINDOW + 2 * self.longest)
        start_at, score_at = [0] * len(piece_at), [0.0] * len(piece_at)
        for start in range(n):
            here = start - base
            if here >= WINDOW + self.longest:
                boundary = self.convergence(piece_at, start_at, base, start)
                done += self.path(piece_at, start_at, base, boundary)
                cut = boundary - base
                for column, empty in ((piece_at, None), (start_at, 0), (score_at, 0.0)):
                    del column[:cut]
                    column += [empty] * cut
                base, here = boundary, start - boundary
                if here + self.longest >= len(piece_at):
                    grow = WINDOW + self.longest
                    piece_at, start_at, score_at = piece_at + [None] * grow, start_at + [0] * grow, score_at + [0.0] * grow
            before, head = piece_at[here], text[start : start + HEAD]
            for length, piece in openings.get(head) or self.opening(text, start, head):
                end = here + length
                if unigram:
                    score = score_at[here] + scores[piece]
                    if piece_at[end] is None or score > score_at[end]:
                        piece_at[end], start_at[end], score_at[end] = piece, start, score
                elif piece_at[end] is None:
                    fits = follows[before].get(piece)
                    if fits is None:
                        fits = self.may_follow(before, piece)
                    if fits:
                        piece_at[end], start_at[end] = piece, start
            if piece_at[here + 1] is None:
                piece_at[here + 1], start_at[here + 1], score_at[here + 1] = -1, start, score_at[here] + self.unknown_score
        return done + self.path(piece_at, start_at, base, n)

    def walk(self, text: str) -> list[int] | None:
        """Ids of a short text under a byte-pair model; None if it holds an
        unknown character.

        One way leads to each position, so none has to be kept for comparison:
        the longest piece that may follow is taken, and where no piece may,
        the last one is given back and its end is closed.
        """
        follows, openings, n = self.follows, self.openings, len(text)
        ids, starts, closed, at, before = [], [], None, 0, -1
        while at < n:
            head = text[at : at + HEAD]
            options = openings.get(head) or self.opening(text, at, head)
            if not options:
                return None
            next_to = follows[before]
            for length, piece in options:
                if closed is not None and at + length in closed:
                    continue
                fits = next_to.get(piece)
                if fits is None:
                    fits = self.may_follow(before, piece)
                if fits:
                    ids.append(piece)
                    starts.append(at)
                    at, before = at + length, piece
                    break
            else:
                closed = closed or set()
                closed.add(at)
                ids.pop()
                at, before = starts.pop(), ids[-1] if ids else -1
        return ids

    def convergence(self, piece_at: list, start_at: list[int], base: int, here: int) -> int:
        """The last boundary that the ways to all open positions share.  Open
        are ``here`` and those after it that a piece has reached."""
        ends = range(here, here + self.longest)
        ways = {end for end in ends if piece_at[end - base] is not None}
        while len(ways) > 1:
            last = max(ways)
            ways.remove(last)
            ways.add(start_at[last - base])
        return ways.pop()

    @staticmethod
    def path(piece_at: list, start_at: list[int], base: int, end: int) -> list[tuple[int, int, int]]:
        found = []
        while end > base:
            start = start_at[end - base]
            found.append((piece_at[end - base], start, end))
            end = start
        found.reverse()
        return found

    def encode_part(self, text: str) -> bytes:
        ids = None if self.unigram or len(text) > SHORT else self.walk(text)
        if ids is not None:
            return array("i", ids).tobytes()
        found = self.search(text)
        ids = [piece for piece, _, _ in found]
        if -1 in ids:
            ids = []
            for piece, start, end in found:
                if piece >= 0:
                    ids.append(piece)
                elif self.bytes:
                    ids.extend(self.bytes[b] for b in text[start:end].encode("utf-8", "replace"))
                else:
                    ids.append(0)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        out, encoded = [], self.encoded
        for part in self.part.findall((SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)):
            ids = encoded.get(part)
            if ids is None:
                ids = self.encode_part(part)
                if len(part) <= SHORT:
                    if len(encoded) >= MAX_CACHED:
                        encoded.clear()
                    encoded[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        if not hasattr(self, "pieces"):
            numbers = {i: bytes([b]) for b, i in self.bytes.items()}
            self.pieces = [
                numbers.get(i, text.replace(SPACE, " ").encode() if self.plain[i] else b"") for i, text in enumerate(self.texts)
            ]
        pieces = self.pieces
        text = b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "pieces"} | {"follows": [{} for _ in self.follows], "openings": {}, "encoded": {}}


def encode_texts(text: Column, model: PieceModel) -> Column:
    """Ids of each text: empty for an empty text, null for null."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else model.encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Text of each array of ids: the encoded text, in which a literal U+2581
    has become a blank.  Null for null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else model.decode(r) for r in rows], dtype=object)

    return decoded(ids)


def default_model() -> PieceModel:
    """The model in the folder that the variable TOKENIZER_DIR names.  It is
    read once here and travels to the executors with the functions."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_documents(docs: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """Documents with their token ids in place of their text; all other columns
    and all rows stay.  A column named ``ids`` is replaced."""
    model = model or default_model()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "ids")]
    return in_small_batches(docs).select(*kept, encode_texts(F.col("text"), model).alias("ids"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, their number, and whether decoding them
    gives the text back."""
    model = default_model()

    @F.pandas_udf("ids array<int>, restored boolean")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [model.encode(t) for t in texts]
            same = [model.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": ids, "restored": same})

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(docs).select("doc_id", checked("text").alias("_p")).select("doc_id", F.size("_p.ids").cast("long").alias("n_ids"), "_p.*")
