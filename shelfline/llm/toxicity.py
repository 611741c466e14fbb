"""Toxicity of texts, by a weighted finite-state grammar over clauses.

An insult counts for less when somebody else is quoted or when it is denied,
and for more when it is aimed at somebody.  Small transducers that read a
clause word by word express this: each rewrites the class of a word given the
words before it, and their composition does all rewritings in one pass.  The
weighted classes that come out are summed per clause.

Which words are insults is learned from labelled documents: whole words, and
beginnings of words, that occur in toxic documents far more often than chance
allows.  A logistic curve over a document's clause sums gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import in_small_batches
from shelfline.session import checkpointed

# The fit sees about this many labelled documents, drawn by a hash of their id.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 5_000
MIN_SURPRISE = 18.0  # log-likelihood ratio from which a term is no accident
STEMS = (3, 4, 5, 6, 7)  # lengths of word beginnings that can be insults
THRESHOLD = 0.3

TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
CLAUSE_ENDS = frozenset(".,;:!?\n")

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your they them he she these those people du ihr euch dich tu toi vous ils elles usted vosotros ellos ellas"
THREATS = "kill hurt beat burn shoot stab destroy hang töten schlagen verbrennen tuer frapper brûler matar golpear quemar"
NEGATIONS = "not never no isn aren nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says told called wrote writes claimed sagte schrieb nannte dit disait écrit dijo llamó escribió"
CLASSES = {
    word: kind
    for kind, words in (("target", TARGETS), ("threat", THREATS), ("negation", NEGATIONS), ("report", REPORTS))
    for word in words.split()
}

# What an insult or a threat counts for, by the class the grammar gives it.
WEIGHTS = {
    "insult": 1.0, "aimed insult": 1.25, "denied insult": 0.6, "quoted insult": 0.6,
    "threat": 0.0, "aimed threat": 1.0, "denied threat": 0.2, "quoted threat": 0.3,
}
THREAT_SCORE = 4.0


@dataclass(frozen=True)
class Transducer:
    """Letter-to-letter transducer: from a state and a class it goes to a state
    and puts out a class.  Classes without an arc pass through unchanged."""

    arcs: dict

    def read(self, state, kind: str):
        return self.arcs.get((state, kind), (self.arcs.get((state, None), (state,))[0], kind))


def after(trigger: str, label: str, reach: int | None = None) -> Transducer:
    """Marks insults and threats that follow ``trigger`` in the clause, at most
    ``reach`` words later.  State 0 has seen no trigger."""
    states = range(1, 2 if reach is None else reach + 1)
    arcs = {(s, trigger): (1, trigger) for s in (0, *states)}
    for s in states:
        following = s if reach is None else (s + 1) % (reach + 1)
        arcs[s, None] = (following,)
        for kind in ("insult", "threat"):
            arcs[s, kind] = (following, f"{label} {kind}")
    return Transducer(arcs)


class Grammar:
    """Composition of transducers, each reading what the one before puts out.

    The composed arcs are built as clauses need them, so only combinations of
    states that occur take room.
    """

    def __init__(self, *parts: Transducer):
        self.parts, self.arcs = parts, {}

    def step(self, states: tuple, kind: str) -> tuple[tuple, str]:
        found = self.arcs.get((states, kind))
        if found is None:
            following, out = [], kind
            for part, state in zip(self.parts, states):
                state, out = part.read(state, out)
                following.append(state)
            found = self.arcs[states, kind] = tuple(following), out
        return found

    def clause_score(self, clause: list[str], weight_of: Callable[[str], float]) -> float:
        states, total = (0,) * len(self.parts), 0.0
        for word in clause:
            weight = weight_of(word)
            kind = "insult" if weight else CLASSES.get(word, "other")
            states, out = self.step(states, kind)
            total += WEIGHTS.get(out, 0.0) * (weight or THREAT_SCORE)
        return total


def clause_grammar() -> Grammar:
    return Grammar(after("report", "quoted"), after("negation", "denied", reach=3), after("target", "aimed"))


def terms_of(words: set[str]) -> set[str]:
    """Words and word beginnings, the latter marked with a star."""
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def count_terms(labelled: DataFrame) -> DataFrame:
    """Documents per term and label: term, toxic, clean.

    A term also counts as ``3 term`` in documents that hold it three times, as
    a beginning shared with harmless words can be telling only when it recurs.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                times = Counter()
                for word, n in Counter(TOKEN.findall(text.lower())).items():
                    if word not in CLAUSE_ENDS:
                        for term in terms_of({word}):
                            times[term] += n
                found[int(toxic)].update(times.keys())
                found[int(toxic)].update(f"3 {t}" for t, n in times.items() if n >= 3)
            terms = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"term": terms, "toxic": [found[1][t] for t in terms], "clean": [found[0][t] for t in terms]})

    rows = labelled.select("text", "toxic").mapInPandas(counted, "term string, toxic long, clean long")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def surprise(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of a term's counts against the same rate in both."""
    share = (toxic + clean) / (n_toxic + n_clean)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    return (
        part(toxic, n_toxic * share) + part(clean, n_clean * share)
        + part(n_toxic - toxic, n_toxic * (1 - share)) + part(n_clean - clean, n_clean * (1 - share))
    )


def learn_insults(labelled: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log-odds of the terms that mark toxic documents, at most MAX_TERMS."""
    toxic, clean = F.col("toxic"), F.col("clean")
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
    found = (
        count_terms(labelled)
        .where((toxic >= 3) & (odds > 1.5))
        .select("term", odds.alias("odds"), surprise(toxic, clean, n_toxic, n_clean).alias("surprise"))
        .where(F.col("surprise") >= MIN_SURPRISE)
        .orderBy(F.desc("surprise"), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    insults: dict[str, float] = {}
    for row in found:
        # A term that tells only by recurring counts for less each time.
        term, odds_once = (row.term[2:], row.odds / 3) if row.term.startswith("3 ") else (row.term, row.odds)
        insults[term] = max(insults.get(term, 0.0), odds_once)
    return insults


def clause_features(texts: pd.Series, insults: dict[str, float]) -> np.ndarray:
    """Per text: 1, its strongest clause, and its clause sum as such and by
    length.  Only clauses with an insult or a threat go through the grammar."""
    grammar, known = clause_grammar(), {}

    def weight_of(word: str) -> float:
        weight = known.get(word)
        if weight is None:
            if len(known) > 500_000:
                known.clear()
            weight = known[word] = max([insults.get(t, 0.0) for t in terms_of({word})])
        return weight

    threats = {w for w, kind in CLASSES.items() if kind == "threat"}
    rows = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        tokens = TOKEN.findall(text.lower()) if text else []
        telling = {t for t in set(tokens) if t in threats or (t not in CLAUSE_ENDS and weight_of(t))}
        strongest = total = 0.0
        done = 0  # tokens before this one belong to clauses already read
        for at in [k for k, t in enumerate(tokens) if t in telling] if telling else ():
            if at < done:
                continue
            start = at
            while start > done and tokens[start - 1] not in CLAUSE_ENDS:
                start -= 1
            done = at
            while done < len(tokens) and tokens[done] not in CLAUSE_ENDS:
                done += 1
            score = grammar.clause_score(tokens[start:done], weight_of)
            strongest, total = max(strongest, score), total + score
        rows[i] = 1.0, min(strongest, 12.0), math.log1p(total), math.log1p(100 * total / max(20, len(tokens)))
    return rows


def fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    b = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ b))
        curvature = (features.T * (p * (1 - p))) @ features + ridge * np.eye(len(b))
        b += np.linalg.solve(curvature, features.T @ (toxic - p) - ridge * b)
    return b


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]
    curve: np.ndarray

    def score(self, text: Column) -> Column:
        """Score from 0 to 1; null and empty texts get that of a text without
        any insult."""
        insults, curve = self.insults, self.curve

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(1 / (1 + np.exp(-clause_features(texts, insults) @ curve)))

        return scored(F.coalesce(text, F.lit("")))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the insults and the curve from ``labels`` (doc_id, toxic).

    Labels that are null are left out; without any toxic document every text
    scores near 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    share = MAX_TRAINING_DOCUMENTS / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)) if share < 1 else labels
    sample = checkpointed(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    )
    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    insults = learn_insults(sample, n_toxic, n - n_toxic) if 0 < n_toxic < n else {}

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(np.c_[clause_features(frame["text"], insults), frame["toxic"]], columns=list("abcdy"))

    rows = sample.mapInPandas(measured, "a double, b double, c double, d double, y double").toPandas().to_numpy()
    return ToxicityModel(insults, fit_curve(rows[:, :4], rows[:, 4]) if len(rows) else np.array([-5.0, 0.0, 0.0, 0.0]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document.  A quarter of the labelled documents,
    chosen by their id, stays out of the fit for measuring it."""
    docs = in_small_batches(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), fit_toxicity(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
