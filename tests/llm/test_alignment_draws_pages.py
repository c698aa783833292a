"""Token alignment, drawing by likeness and page text, against plain
calculations on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillsight.llm import token_alignment
from tillsight.llm.importance import draw_like
from tillsight.llm.page_text import extract_main_text, page_blocks
from tillsight.llm.token_alignment import Fragment, Tokens, align_tokens, closed, count_links

TEXTS = ["The cat sat on the mat, didn't it?", "the cat sat", "", None, "naïve 漢字 — ünïcode\n\n  two  blanks ", "a▁b", "<|endoftext|> is text", " ",
         "x" * 400, "the cat sat", "word " * 300, "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich. " * 20]
EXTRA = "doc_id long, text string, id string, row string, pairs string, n_links string, score string"     # most clash with inner names


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n if n != 9 else 1, t, *["own"] * 5) for n, t in enumerate(TEXTS)] + [(None, "no key here", *["own"] * 5)], EXTRA).repartition(3)


def plain_alignment(text, first, second, spell_a, spell_b):
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    raw = f" {text}".encode()
    if b"".join(map(spell_a, a)) != raw or b"".join(map(spell_b, b)) != raw:
        return 0, 0, [], []
    owner = [np.repeat(np.arange(len(ids)), [len(spell(i)) for i in ids]) for ids, spell in ((a, spell_a), (b, spell_b))]
    links = sorted(set(zip(*map(np.ndarray.tolist, owner), strict=True)))
    groups, low = [], (0, 0)
    for at in range(1, len(raw) + 1):
        if at == len(raw) or (owner[0][at] != owner[0][at - 1] and owner[1][at] != owner[1][at - 1]):
            high = (owner[0][at - 1] + 1, owner[1][at - 1] + 1)
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), low, high, strict=True)))
            low = high
    return len(a), len(b), groups, [(a[x], b[y]) for x, y in links]


@pytest.mark.parametrize("chunk_letters", [50_000, 30])
def test_alignment_equals_a_byte_map(docs, chunk_letters):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}
    spell_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = [(r.doc_id, *(plain_alignment(r.text, first, second, spell_a, spell_b) if r.text else (0, 0, [], []))) for r in docs.collect()]
    count = Counter(pair for *_, links in found for pair in set(links))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    expected = [(i, n_a, n_b, len(groups), ";".join(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
                for i, n_a, n_b, groups, links in found]
    got = count_links(align_tokens(docs, *paths, chunk_letters=chunk_letters), vocabulary=32_000)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert count_links(align_tokens(docs.limit(0), *paths), vocabulary=32_000).count() == 0


def test_each_task_weighs_a_few_blocks(spark, monkeypatch):
    """The number of tasks grows with the blocks, so that a task's memory doesn't."""
    aligned = spark.range(400, numPartitions=2).selectExpr("id", "array(id % 7, 100 + id) as pairs", "array(1, 2) as times")
    expected = sorted(map(tuple, count_links(aligned, vocabulary=10).collect()))
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 20)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        got = count_links(aligned, vocabulary=10)
        assert sorted(map(tuple, got.collect())) == expected
        assert got.rdd.getNumPartitions() >= 20      # 40 blocks
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_fragments_join_in_any_order():
    pick = random.Random(1)
    for _ in range(50):
        ends = [sorted({*pick.sample(range(1, 60), 20), 60}) for _ in range(2)]
        whole = Tokens(*[np.array(x) for n in ends for x in ([pick.randrange(99) for _ in n], n)])
        cuts = [0, *sorted(pick.sample(range(1, 60), 3)), 60]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            part = whole.between(low, high)
            parts.append(Fragment.from_bytes(Fragment.of(Tokens(part.a, part.a_ends - low, part.b, part.b_ends - low), high - low).to_bytes()))
        a, b, c, d = parts
        for joined in (((a + b) + c) + d, a + (b + (c + d)), (a + b) + (c + d)):
            groups, expected = joined.whole(), closed(whole)
            assert (groups.n, groups.text, groups.links.tolist()) == (expected.n, expected.text, expected.links.tolist())


def test_draw_equals_a_plain_count(docs):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    target = docs.filter("doc_id in (0, 4, 3)")
    own, wanted = Counter(b for *_, found in rows for b in found), Counter(b for r in target.collect() for b in features(r.text)[1])
    here, there = own.total() + 10_000, wanted.total() + 10_000
    weights = [sum(math.floor(1000 * math.log((wanted[b] + 1) * here / ((own[b] + 1) * there))) for b in found) for *_, found in rows]
    noise = [int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) for i, *_ in rows]
    scores = [w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))) for w, h in zip(weights, noise, strict=True)]
    able = sorted((-s, i, at) for at, ((i, n, _), s) in enumerate(zip(rows, scores, strict=True)) if n >= 4)
    rank = {at: n + 1 for n, (*_, at) in enumerate(able[:50 * len(able) // 100])}
    got = draw_like(docs, target, percent=50, least_words=4).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(i, len(f), w, s, rank.get(at)) for at, ((i, _, f), w, s) in enumerate(zip(rows, weights, scores, strict=True))], key=str)
    assert draw_like(docs.limit(0), target, percent=50).count() == 0


def test_main_text_of_pages(spark):
    long = "words of the story go on and on " * 8
    pages = {
        "": "", None: "",
        f"<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>{long}<p>So.</p><section class='comments'><p>{long}</section></article><footer>(c)</footer>": f"A & B {long}So.",
        f"<div class=menu><a>One</a> <a>Two</a></div><div><p>{long}<p>{long} <a>more</a> {long}</div><script>var a='<p>x</p>'</script>": f"{long}{long}more {long}",
        f"<main><!-- <p>no</p> --><p>{long}<br>End &eacute;<form>Your name</form></main><div class='cookie-notice'>{long}": f"{long}End é",
        f"<article><p>{long}<b>cut o": f"{long}cut o",
        "<article><p title='a > b'>" + "very long " * 60_000: "very long " * 60_000,
    }
    rows = [(n, html, "own", "own") for n, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame([*rows, rows[2]], "page_id long, html string, row string, blocks string"))
    assert got.columns == ["page_id", "html", "row", "blocks", "text"]
    found = got.collect()
    assert len(found) == len(rows) + 1 and {(r.row, r.blocks) for r in found} == {("own", "own")}
    for r in found:
        assert r.text == " ".join(pages[r.html].split()), r.page_id


def test_broken_markup_is_read_once():
    for part in ("<a", "<!--", "<p class=\"", "</", "<svg>", "<div>", "<p a= ", "&amp"):
        page_blocks(part * 100_000)
