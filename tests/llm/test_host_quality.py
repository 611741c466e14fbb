"""Quality measures against plain Python, and the verdict by source."""

import random
import re
from collections import Counter

from shelfline.llm import host_quality

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_python(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "b", "é😀", " ", "\n", "\t", " ", "#", "<>"], k=draw.randint(0, 200))) for _ in range(500)]
    texts += [None, "", "a b c", "a a a", "a a a a", "a b c a b c", " \n \n", "word " * 100_000]
    got = host_quality.measure(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    for row in got:
        assert tuple(row[m] for m in host_quality.MEASURES) == measures(texts[row.id])


def test_soft_failures_go_unless_normal_for_the_source(spark):
    good = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"w#{i}" for i in range(80))
    lines = "\n".join([good] + ["the same line"] * 9)
    rows = [(i, "short", "bad", "x", "y") for i in range(40)] + [(40, good, "bad", "x", "y"), (41, noisy, "bad", "x", "y")]
    rows += [(100 + i, good + str(i), "fine", "x", "y") for i in range(40)] + [(140, noisy, "fine", "x", "y"), (141, good, None, None, None), (141, good, None, None, None), (None, None, None, None, None)]
    rows += [(200 + i, noisy + str(i), "code", "x", "y") for i in range(40)] + [(240, lines, "code", "x", "y"), (241, good, "code", "x", "y")]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "kept", "n_words"]
    assert sorted(r.doc_id for r in kept.collect()) == [40, *range(100, 140), 141, 141, *range(200, 240), 241]


def test_a_failure_is_not_normal_for_a_small_source_by_itself(spark):
    good = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"w#{i}" for i in range(80))
    rows = [(i, noisy if i % 10 == 0 else good, f"site{i}", "x", "y") for i in range(100)]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(100) if i % 10]


def test_no_documents(spark):
    assert host_quality.keep_good_documents(spark.createDataFrame([], SCHEMA)).count() == 0
