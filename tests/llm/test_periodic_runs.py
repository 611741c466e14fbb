"""Runs of words against a search that tries every start and period."""

import random

import numpy as np

from shelfline.llm import periodic_runs


def plain_runs(words, min_length):
    """Every maximal stretch with its smallest period."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_lyndon(letters):
    """Up to the next smaller suffix."""
    n = len(letters)
    return [next((j for j in range(i + 1, n) if letters[j:] < letters[i:]), n) - i for i in range(n)]


def test_lyndon_lengths():
    draw = random.Random(1)
    for _ in range(400):
        letters = draw.choices(range(draw.choice([1, 2, 3, 8])), k=draw.randrange(1, 40))
        letters = np.unique(letters, return_inverse=True)[1].tolist()
        assert periodic_runs.lyndon_lengths(letters) == plain_lyndon(letters)


def test_runs_equal_plain_search():
    draw = random.Random(2)
    for min_length in (2, 5, 12):
        texts = []
        for _ in range(300):
            words = draw.choices([b"a", b"b", b"c", b"d"][: draw.choice([1, 2, 4])], k=draw.randrange(0, 60))
            if draw.random() < 0.5:
                words = words[:8] + words[8:15] * draw.randrange(1, 6) + words[15:20]
            texts.append(words)
        found = periodic_runs.find_runs_in(texts, min_length).tolist()
        assert found == [[i, *run] for i, words in enumerate(texts) for run in plain_runs(words, min_length)]


def test_documents(spark):
    beat = "one two three "
    texts = [None, "", " \n\t ", "plain text", "start " + beat * 5 + "end", "x " * 200_000, "y" * 300_000, "no break " * 12, "ab " * 11, beat * 4]
    rows = [(i, text, "mine") for i, text in enumerate(texts)] + [(4, texts[4], None)] * 2
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    runs = {i: [tuple(x) for x in r.runs] for i, r in by_id.items() if r.runs}
    assert runs == {4: [(1, 15, 3)], 5: [(0, 200_000, 1)], 7: [(0, 12, 1)], 9: [(0, 12, 3)]}
    assert by_id[4].collapsed == "start one two three end" and by_id[5].collapsed == "x"
    assert by_id[0].collapsed == by_id[2].collapsed == "" and by_id[3].collapsed == "plain text"
    digests = {r.doc_id: r for r in periodic_runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()}
    assert (digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (1, 15, 3, 5000)
    assert digests[3].start is None and digests[3].n_runs == 0


def test_no_documents(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
