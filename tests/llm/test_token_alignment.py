"""Alignment of two tokenizers against a plain one that looks at every pair."""

import os
import random
from collections import Counter

import numpy as np

from shelfline.llm import token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in (token_alignment.VOCABULARY_FILE, token_alignment.MODEL_FILE)]

ODD_TEXTS = [
    None, "", " ", "  two  blanks ", "tab\tand\nline\r\nends \n x", "don't, can't!! 12345 3.14", "naïve café ﬁne é", "日本語のテキスト и русский 😀",
    "a▁b", "<|endoftext|> <s>x</s>", "\x00 nul", "no break a　b", "x" * 3000, "word " * 3000, "end ",
]


def tokens_of(texts):
    """Ids with their byte ranges, from both libraries themselves."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = token_alignment.vocabulary_bytes(open(FILES[0], "rb").read())
    text_of = {i: text for text, i in letters.items()}
    for text in texts:
        if not text:
            yield [], []
            continue
        a = [(i, text_of[i]) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [
            (i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
            for i in second.encode(text)
        ]
        whole = (" " + text).encode()
        both = []
        for tokens in (a, b):
            ends = np.cumsum([len(t) for _, t in tokens]).tolist()
            both.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends)])
        yield both if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])


def expected(texts):
    links, groups = [], []
    for a, b in tokens_of(texts):
        links.append([(x, y) for x, start, end in a for y, start2, end2 in b if start < end2 and start2 < end])
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        parts = []
        for low, high in zip([0, *cuts], cuts):
            parts.append("|".join(",".join(str(i) for i, _, end in tokens if low < end <= high) for tokens in (a, b)))
        groups.append((len(a), len(b), len(parts), ";".join(parts)))
    counts = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (n_a, n_b, n_groups, len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found), text)
        for (n_a, n_b, n_groups, text), found in zip(groups, links)
    ]


def test_alignment_equals_all_pairs(spark):
    draw = random.Random(12)
    words = ["the", "The", "therefore", "hyphen-ated", "über", "x1y2", "end.", "(so)", "año", "12,5", "unbelievably", "\n", "zzzqqq"]
    texts = ODD_TEXTS[:-4] + ["x" * 40, "end "] + [" ".join(draw.choices(words, k=draw.randrange(1, 30))) for _ in range(40)]
    texts += texts[-3:]
    rows = [(i, text, "mine") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_best string").repartition(5)
    for at_once in (token_alignment.PAIRS_AT_ONCE, 40):
        found = {r.doc_id: tuple(r)[2:] for r in token_alignment.align_documents(docs, *FILES, pairs_at_once=at_once).collect()}
        assert [found[i] for i in range(len(texts))] == expected(texts)


def test_long_texts(spark):
    texts = ODD_TEXTS[-4:] + ["none  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_alignment.align_documents(docs, *FILES).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b) for r in rows] == [(len(a), len(b)) for a, b in tokens_of(texts)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, *FILES).count() == 0
    assert token_alignment.align_documents(spark.createDataFrame([(1, None)], docs.schema), *FILES).first().n_links == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**60, 100_000))
    perfect = token_alignment.PerfectHash(keys)
    assert np.array_equal(np.sort(perfect.number(keys)), np.arange(len(keys)))
    assert len(token_alignment.PerfectHash(keys[:0]).number(keys)) == len(keys)
