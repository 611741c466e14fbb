"""Removal of passages that repeat across made-up documents."""

import random

from shelfline.llm import repeated_passages

SCHEMA = "doc_id long, text string, start string, kept_ranges string"


def sentence(draw, n=12):
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n)).capitalize() + ". "


def test_later_copies_go_and_offsets_stay(spark):
    draw = random.Random(9)
    passage = "".join(sentence(draw) for _ in range(5))
    texts = [sentence(draw) + (passage if i % 3 == 0 else "") + sentence(draw) + "\nThe end." for i in range(30)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    rows += [(40, None, None, None), (41, "", None, None), (None, passage, None, None), rows[1], (42, "x" * 500_000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_passages.find_repeats(docs.select("doc_id", "text")).collect()
    assert {r.doc_id for r in found} == {None, *range(3, 30, 3)}
    assert {r.first_doc_id for r in found} == {0}
    assert all(r.doc_id is None or texts[r.doc_id][r.start : r.end] == passage.strip() for r in found)

    cleaned = repeated_passages.remove_repeats(docs)
    assert cleaned.columns == ["doc_id", "start", "text", "kept_ranges"]
    for row in cleaned.collect():
        original = {i: t for i, t, *_ in rows}[row.doc_id]
        if original is None:
            assert row.text is None
            continue
        assert row.text == "".join(original[r.start : r.end] for r in row.kept_ranges)
        assert (passage.strip() in row.text) == (row.doc_id == 0)
    assert cleaned.count() == len(rows)


def test_short_sentences_may_repeat(spark):
    rows = [(i, f"All rights reserved by us. Text{i} of its own here.") for i in range(5)]
    assert repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_own_short_text_between_repeats_stays(spark):
    draw = random.Random(3)
    header, footer = sentence(draw, 15).strip(), sentence(draw, 15).strip()
    pages = [f"{header}\n{own}\n{footer}" for own in ("Red 1\nBlue 2", "Red 1\nBlue 3", "東京都は日本の首都です", "Red 1\nBlue 2")]
    cleaned = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[0] == pages[0]
    assert "Red 1\nBlue 3" in texts[1] and "東京都は日本の首都です" in texts[2]
    assert texts[3] == ""


def test_short_whole_lines_go_but_sentences_inside_lines_stay(spark):
    notice, pair = "Read our terms of use", "Call us any time today. We are here. Ask for more help now."
    rows = [(i, f"Own text number{i} stands here.\n{notice}\nMore of text{i} follows here. {notice}. And goes{i} on from there.\n{pair}") for i in range(3)]
    cleaned = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in cleaned.collect():
        kept = rows[row.doc_id][1]
        assert row.text == (kept if row.doc_id == 0 else kept.replace(f"\n{notice}\n", "\n\n").replace(pair, ""))
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words) for r in found) == [(1, 5), (1, 13), (2, 5), (2, 13)]


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
