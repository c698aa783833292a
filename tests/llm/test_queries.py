"""The queries over a data folder, each against a plain calculation.

All tables are made up for the test: copies, near copies, shared passages,
and null, empty and blank texts.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillsight.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LANGUAGES = {"aa": "kalimo ", "bb": "zurtex "}


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    words = [pick.choice("abcdefgh") + str(n) for n in range(200)]
    fresh = lambda n: [pick.choice(words) for _ in range(n)]
    passage, base = fresh(70), fresh(90)
    texts: list[str | None] = [" ".join(fresh(pick.randint(1, 120))) for _ in range(25)]
    texts += [" ".join(fresh(9) + passage[:49 + n] + fresh(5)) for n in range(8)]
    for n in range(15):
        edited = list(base)
        for at in pick.sample(range(90), n % 6):
            edited[at] = f"New{n}{at}"
        texts.append(" ".join(edited))
    return [*texts, texts[2], texts[2], None, "", " \t\n", "one", "ONE", "é　ß 漢字", " ".join(fresh(6_000))]


@pytest.fixture(scope="module")
def texts():
    return {3 * n + 1: text for n, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, list(LANGUAGES)[i % 2], "s", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, folder, texts):
    found = by_id(queries.sharded_documents(spark, folder))
    assert found.keys() == texts.keys()
    slots = defaultdict(list)
    for i, row in found.items():
        raw = (texts[i] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(raw) + 1, crc32(raw), "rows")
        slots[row["shard"]].append(row["slot"])
    assert set(slots) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_take_whole_documents(spark, folder, monkeypatch):
    taken = []
    real = queries.shuffle_into_shards
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda table, n: taken.append(table.columns) or real(table, n))
    queries.sharded_documents(spark, folder)
    assert taken == [["doc_id", "text", "lang", "source", "n_chars"]]


def test_nearest_embeddings(spark, tmp_path):
    pick = random.Random(3)
    rows = [(n, [pick.choice([-0.3, 0.0, 0.11, 0.52, 1.0]) for _ in range(6)]) for n in range(90)]
    rows += [(90, None), (91, [0.1, None] + [0.2] * 4), (92, [float("nan")] * 6), (100, [float("inf")] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows[:90]}
    expected = {}
    for query in range(0, 90, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    got = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == expected and len(got) == len(expected)


def test_repeated_passages(spark, folder, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    found = by_id(queries.repeated_passages(spark, folder))
    assert found.keys() == texts.keys()
    for i, own in words.items():
        gone = {x for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < i for x in range(at, at + 50)}
        kept = " ".join(w for x, w in enumerate(own) if x not in gone)
        row = found[i]
        assert (row["n_words"], row["n_removed"], row["kept_sha256"]) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        own = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], dtype="<u4")
        assert (r["ids_crc32"], r["doc_tokens"]) == (crc32(own.tobytes()), len(ids[r["doc_id"]]))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))

    def gapless(spans) -> int:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        return end

    assert {i: gapless(spans) for i, spans in pieces.items()} == {i: len(own) for i, own in ids.items()}
    lengths = [gapless(spans) for spans in sequences.values()]
    assert max(lengths) <= 1024 and len(lengths) == -(-sum(lengths) // 1024)


def test_near_duplicate_documents(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at:at + 2]) for at in range(max(1, len(words) - 1))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert max(Counter(component.values()).values()) > 5


def test_document_fingerprints(spark, folder, texts):
    found, order = by_id(queries.document_fingerprints(spark, folder)), sorted(texts)
    prints = defaultdict(set)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, after, row = texts[i] or "", texts[following] or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        prints[text].add(row["fingerprint"])
        prints[edited].add(row["edited_fingerprint"])
        if text and text == after:
            assert row["near_next"] == 1
    assert all(len(own) == 1 for own in prints.values())


@pytest.fixture(scope="module")
def marked(spark, tmp_path_factory):
    """Texts whose language, tone and quality show in their words."""
    path, pick = str(tmp_path_factory.mktemp("marked")), random.Random(8)
    docs, labels = [], []
    for i in range(600):
        lang, toxic, good = pick.choice(list(LANGUAGES)), int(pick.random() < 0.3), int(pick.random() < 0.5)
        words = ["".join(pick.choices(LANGUAGES[lang].strip(), k=5)) for _ in range(40)]
        if toxic:
            words[::4] = pick.choices(["vilely", "scumly", "rotten", "loathe", "despise"], k=10)
        text = ". ".join(w.title() for w in words) if good else " ## ".join(words) + " 0-0 $$ 1-1"
        docs.append((i, text, lang, "s", len(text)))
        labels.append((i, good, toxic))
    docs += [(600, None, None, None, None), (601, "", "aa", None, 0), (602, "12 34 !?", "aa", None, 8)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {d[0]: d[2] for d in docs}, {x[0]: x[1:] for x in labels}


def test_languages_of_held_out_documents(spark, marked):
    path, langs, _ = marked
    found = by_id(queries.document_languages(spark, path))
    assert found.keys() == langs.keys()
    assert all(r["held_out"] == (crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert [found[i]["lang_pred"] for i in (600, 601, 602)] == ["und"] * 3
    held = [i for i in range(600) if found[i]["held_out"]]
    assert sum(found[i]["lang_pred"] == langs[i] for i in held) > 0.97 * len(held)


@pytest.mark.parametrize("query, label, least", [(queries.toxic_documents, 1, 0.5), (queries.document_quality, 0, 0.3)])
def test_labels_of_held_out_documents(spark, marked, query, label, least):
    path, langs, labels = marked
    found = by_id(query(spark, path))
    assert found.keys() == langs.keys()
    for i, r in found.items():
        assert r["held_out"] == (crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)
    held = [i for i in labels if found[i]["held_out"]]
    assert sum(found[i]["predicted"] == labels[i][label] for i in held) > 0.9 * len(held)


def test_mixing_evens_out_languages(spark, tmp_path):
    pick = random.Random(4)
    vocabulary = {lang: [stem + str(n) for n in range(30)] for lang, stem in (("aa", "ka"), ("bb", "zu"))}
    owner = ["bb" if i % 10 == 0 else "aa" for i in range(600)]
    made = [(i, " ".join(pick.choices(vocabulary[lang], k=pick.randint(20, 60))), lang) for i, lang in enumerate(owner)]
    made += [(600, None, "aa"), (601, " \n", "bb"), (602, "", None), (603, "ka1 " * 5_000, None)]
    spark.createDataFrame(made, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(queries.mixed_documents(spark, str(tmp_path)))
    assert {i: row["n_tokens"] for i, row in got.items()} == {i: len(WORD.findall(text or "")) for i, text, _ in made}
    assert all(row["rate"] >= 1 and row["copies"] in (math.floor(row["rate"]), math.ceil(row["rate"])) for row in got.values())
    before, after = Counter(), Counter()
    for i, _, lang in made:
        before[lang or "aa"] += got[i]["n_tokens"]
        after[lang or "aa"] += got[i]["n_tokens"] * got[i]["rate"]
    wanted = before["bb"] ** 0.7 / (before["aa"] ** 0.7 + before["bb"] ** 0.7)
    assert after["bb"] / after.total() == pytest.approx(wanted, abs=0.01)
