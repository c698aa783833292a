"""Each training-data operator against a plain calculation on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import one_of_each_group
from tillsight.llm import bit_slices, fingerprints, near_duplicates, packing, repeated_passages, sharding
from tillsight.llm.components import connected_components
from tillsight.llm.language import identify_languages, train_language_model
from tillsight.llm.mixing import mix_domains, train_domains
from tillsight.llm.quality import score_quality, train_quality
from tillsight.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, id string, shard string, row string"   # the last three clash with inner names
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = [f"{pick.choice('abcdefgh')}{n}" for n in range(300)]
    fresh = lambda n: [pick.choice(words) for _ in range(n)]
    passage, base = fresh(60), fresh(120)
    rows: list[tuple[int | None, str | None]] = [(n, " ".join(fresh(pick.randint(1, 150)))) for n in range(30)]
    rows += [(30 + n, " ".join(fresh(10) + passage[:50 + n % 11] + fresh(7))) for n in range(12)]
    for n in range(25):
        edited = list(base)
        for at in pick.sample(range(120), n % 8):
            edited[at] = f"new{n}{at}"
        rows.append((50 + n, " ".join(edited)))
    rows += [(80, rows[3][1]), (81, rows[3][1]), (82, None), (83, ""), (84, " \n\t"), (85, "one"), (86, "One"), (87, "é　ß 漢字 x\x0by"),
             (None, " ".join(base)), (88, " ".join(fresh(20_000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in texts()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, nothing):
    rows = [(i, t) for i, t in texts() if i is not None]
    sets = []
    for _, text in rows:
        found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(found[k:k + 2]) for k in range(len(found) - 1)} or ({tuple(found)} if found else set()))
    component = {i: i for i, _ in rows}
    for _ in rows:
        for a, (i, _) in enumerate(rows):
            for b, (j, _) in enumerate(rows[:a]):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[i] = component[j] = min(component[i], component[j])
    expected = {i: (len(s), component[i], component[i] == i) for (i, _), s in zip(rows, sets, strict=True)}
    got = near_duplicates.near_duplicates(docs, width=2).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got if r.id is not None} == expected
    assert len(got) == len(texts()) and all(r.kept for r in got if r.id is None)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_links_in_crowded_groups_are_kept(spark, monkeypatch):
    """Made-up texts that share bands with many others but are linked with one:
    a block is far smaller than their group."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "LEADERS", 1)
    pick = random.Random(3)
    base, rows = [f"w{n}" for n in range(200)], []
    for n in range(60):
        changed = pick.sample(range(200), 10)      # the pair differs from the base at the same places
        first, second = ([f"{kind}{n}y{at}" if at in changed else word for at, word in enumerate(base)] for kind in "xz")
        rows += [(n, " ".join(first)), (1000 + n, " ".join(second))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    sets = {i: {*zip(text.split(), text.split()[1:], strict=False)} for i, text in rows}
    component = {i: i for i in sets}
    for i, own in sets.items():
        for j, other in sets.items():
            if component[i] != component[j] and 100 * len(own & other) >= 80 * len(own | other):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    assert len(set(component.values())) > 50
    assert {r.id: r.component_id for r in got} == component


def test_strays_of_any_number_are_compared(spark, monkeypatch):
    """Forty texts share a leader that none is linked to; each is linked with one other."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    pairs = spark.range(2, 42).selectExpr("0L as leader", "id")
    sets = spark.range(42).selectExpr("id", "concat(transform(sequence(0, 9), x -> 1000 * floor(id / 2) + x), array(-id - 1)) as shingles")
    alone = spark.createDataFrame([], "id long, component_id long")
    got = near_duplicates._links_of_strays(pairs, alone, sets, 80).collect()
    assert {(min(r), max(r)) for r in got} == {(n, n + 1) for n in range(2, 42, 2)}


def test_groups_that_fit_a_task_are_settled_there(spark, monkeypatch):
    """Made-up edits of one text, some of them linked with nothing: no second comparison over all tasks."""
    monkeypatch.setattr(near_duplicates, "_links_of_strays", None)
    edited = lambda n, changes: " ".join(f"new{n}x{at}" if at < changes else f"w{at}" for at in range(100))
    rows = [(n, edited(n, (0, 5, 30 + n)[n % 3])) for n in range(30)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.id: r.component_id for r in got} == {n: 0 if n % 3 < 2 else n for n in range(30)}


def test_repeats_equal_a_plain_scan(docs, nothing):
    first: dict[tuple[str, ...], int] = {}
    expected = {}
    for i, text in sorted((i, t) for i, t in texts() if i is not None):
        found = WORD.findall(text or "")
        gone = set()
        for k in range(len(found) - 49):
            if first.setdefault(tuple(found[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    got = repeated_passages.remove_repeats(docs, n_words=50).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got if r.doc_id is not None} == expected
    assert sum(e[1] for e in expected.values()) > 500
    assert got[0].id == "x" and got[0].row == "y"
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_packing_gives_back_every_token(docs, nothing):

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(docs, path, length=128).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.id == i)
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    place = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in place:
        assert (sequence, offset) == divmod(at, 128) and offset + length <= 128
        at += length
    full = packing.sequences(packing.pack(docs, path, length=128)).orderBy("sequence_id").collect()
    assert all(r.n_tokens == 128 == len(r.ids) // 4 for r in full[:-1])
    assert packing.pack(nothing, path).count() == 0


def test_shards_hold_every_row_once(docs, nothing):
    got = sharding.shuffle_into_shards(docs, 4, seed=3)
    assert got.columns == ["doc_id", "text", "lang", "id", "row", "shard", "slot"]
    rows = got.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in texts())
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(rows) // 4 <= len(slots) <= len(rows) // 4 + 1
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_matrix_has_exact_margins_and_the_right_spread():
    lines = [sharding.communication_matrix([30, 0, 70], 3, seed) for seed in range(400)]
    assert all([sum(x) for x in m] == [30, 0, 70] and [sum(c) for c in zip(*m, strict=True)] == [34, 33, 33] for m in lines)
    first = np.array([m[0][0] for m in lines])
    assert abs(first.mean() - 10.2) < 0.5 and abs(first.var() - 30 * .34 * .66 * 70 / 99) < 1.5
    assert 0 <= sharding._drawn(np.random.default_rng(1), 3 * 10 ** 9, 10 ** 9, 1000) <= 1000


def test_top_products_equal_full_scores(spark):
    draw = np.random.default_rng(2)
    vectors = [(n, [float(x) for x in draw.normal(size=6)]) for n in range(150)]
    vectors += [(n, [0.5] * 6) for n in range(150, 200)]                       # ties
    odd = [(200, None), (201, [1.0, None, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>").repartition(3)
    got = bit_slices.top_products(table, table.filter("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    expected = []
    for q in range(0, 200, 20):
        scores = whole @ whole[q]
        order = [n for n in np.lexsort((np.arange(200), -scores)) if n != q][:7]
        expected += [(q, k + 1, int(n), int(scores[n])) for k, n in enumerate(order)]
    assert [tuple(r) for r in got] == expected


def test_fingerprints_estimate_what_texts_share(docs):
    rows = fingerprints.with_next(fingerprints.with_fingerprint(docs.filter("doc_id is not null"), "text", "marks", k=64, width=2), "doc_id", ["text", "marks"])
    got = rows.select("doc_id", "next_text", fingerprints.resemblance(F.col("marks"), F.col("next_marks"), 64).alias("near"),
                      fingerprints.containment(F.col("marks"), F.col("next_marks"), 64).alias("within"),
                      fingerprints.distinct_shingles(F.col("marks"), 64).alias("n")).orderBy("doc_id").collect()
    known = sorted((i, t) for i, t in texts() if i is not None)
    assert [r.next_text for r in got] == [t for _, t in known[1:] + known[:1]]
    pairs = lambda t: {tuple((t or "").split(" ")[k:k + 2]) for k in range(len((t or "").split(" ")) - 1)}
    for r, (i, text), (_, after) in zip(got, known, known[1:] + known[:1], strict=True):
        if i < 80:
            a, b = pairs(text), pairs(after)
            if len(a) > 1 and len(b) > 1:
                assert abs(r.near - len(a & b) / len(a | b)) < 0.25
                assert abs(r.within - len(a & b) / len(a)) < 0.3 and abs(r.n - len(a)) <= 0.5 * len(a)


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (102, 101)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(chain).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in (100, 101, 102)}


def sentences(n: int, letters: str, seed: int) -> list[str]:
    pick = random.Random(seed)
    words = ["".join(pick.choice(letters) for _ in range(pick.randint(2, 6))) for _ in range(80)]
    return [" ".join(pick.choice(words) for _ in range(40)) for _ in range(n)]


def test_languages_on_held_out_texts(spark, nothing):
    made = {"aa": sentences(60, "abcdeé", 1), "bb": sentences(60, "cdefgh", 2)}
    rows = [(100 * k + n, t, lang) for k, (lang, own) in enumerate(made.items()) for n, t in enumerate(own)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.filter("doc_id % 3 != 1"))
    found = identify_languages(table, model).filter("doc_id % 3 = 1").collect()
    assert sum(r.lang == r.language for r in found) >= 0.95 * len(found) and not any(r.rejected for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (4, "漢字" * 50)], "doc_id long, text string")
    assert [(r.language == "und", r.rejected) for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [(True, True)] * 3 + [(False, True)]
    untaught = train_language_model(nothing)
    assert [r.rejected for r in identify_languages(odd, untaught).orderBy("doc_id").collect()] == [True, True, True, False]


def test_languages_keep_every_gram(spark):
    pick = random.Random(7)
    letters = [chr(c) for c in range(0x4E00, 0x9F00)]
    rows = [(n, "".join(pick.choices(letters, k=100_000)), "many") for n in range(32)]      # 3.2 million different grams
    rows += [(100 + n, t, "few") for n, t in enumerate(["a small tongue", "has only these", "words in it"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    assert all(r.lang == r.language for r in identify_languages(table, train_language_model(table)).select("lang", "language").collect())


def test_languages_do_not_depend_on_the_parts(spark):
    made = {"aa": sentences(30, "abcdeé", 1), "bb": sentences(30, "cdefgh", 2), "cc": ["xyz"]}
    rows = [(100 * k + n, t, lang) for k, (lang, own) in enumerate(made.items()) for n, t in enumerate(own)]
    table = spark.createDataFrame([*rows, (900, "new 漢字 zebra", None)], "doc_id long, text string, lang string")
    whole, cut = train_language_model(table), train_language_model(table, part_chances=500)
    assert len(whole.parts) == 1 and len(cut.parts) > 5
    first, second = (identify_languages(table, m).orderBy("doc_id").collect() for m in (whole, cut))
    assert first == second


def test_classifiers_on_held_out_texts(spark, nothing):
    plain, pick = sentences(600, "abcdefgh", 3), random.Random(4)
    rows = []
    for n, text in enumerate(plain):
        toxic, good = int(n % 5 == 0), int(n % 4 != 1)
        if toxic:   # made-up insults
            text += " " + " ".join(pick.sample(["zonk", "quib", "vrax", "wumpf"], 3))
        rows.append((n, text if good else text.upper().replace(" ", "!! "), toxic, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    taught, held = table.filter("doc_id % 3 != 1"), table.filter("doc_id % 3 = 1")
    scored = score_toxicity(held, train_toxicity(taught)).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    scored = score_quality(held, train_quality(taught.filter("good = 1"), table)).collect()
    assert np.mean([(r.score >= 0.3) == r.good for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, train_toxicity(taught)).collect())
    empty = nothing.withColumn("toxic", F.lit(1))
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, train_toxicity(empty)).collect())
    assert all(0 <= r.score <= 1 for r in score_quality(odd, train_quality(empty, empty)).collect())


def test_mixing_reaches_its_targets(spark):
    rows = [(n, t, "aa") for n, t in enumerate(sentences(200, "abcd", 5))] + [(300 + n, t, "bb") for n, t in enumerate(sentences(50, "wxyz", 6))]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", "aa")], "doc_id long, text string, lang string")
    for least in (0, 1):
        got = mix_domains(table, table, "lang", {"aa": 0.5, "bb": 0.5}, least=least).collect()
        tokens = {lang: sum(r.n_tokens * r.rate for r in got if r.lang == lang) for lang in ("aa", "bb")}
        assert abs(tokens["aa"] / sum(tokens.values()) - 0.5) < 0.03
        assert all(r.rate >= least and abs(r.copies - r.rate) < 1 for r in got)
    assert mix_domains(table.limit(0), table, "lang").count() == 0


def test_mixing_knows_rare_domains(spark):
    rows = [(n, t, "aa") for n, t in enumerate(sentences(3000, "abcd", 5))] + [(5000 + n, t, "bb") for n, t in enumerate(sentences(8, "wxyz", 6))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    domains, model = train_domains(table, "lang", rows=100)
    assert domains == ["aa", "bb"] and len(model.ids)


def test_mixing_ignores_domains_without_tokens(spark):
    rows = [(n, t, "aa") for n, t in enumerate(sentences(200, "abcd", 5))] + [(300 + n, t, "bb") for n, t in enumerate(sentences(50, "wxyz", 6))]
    docs = spark.createDataFrame([*rows, *[(400 + n, " ", "blank") for n in range(40)]], "doc_id long, text string, lang string")
    absent = spark.createDataFrame([(500 + n, t, "cc") for n, t in enumerate(sentences(50, "klmn", 7))], docs.schema)
    for labelled in (docs, docs.union(absent)):
        assert all(1 <= r.rate < 3 for r in mix_domains(docs, labelled, "lang", least=1).collect())


def test_limits_cover_every_labelled_text(spark):
    pick = random.Random(9)
    rows = [(n, t, "aa") for n, t in enumerate(sentences(9000, "abcdef", 8))]
    rows += [(9000, "".join(pick.choices("abcdef", k=250)), "aa")]      # unlike the others, but labelled
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert identify_languages(table, train_language_model(table)).filter("rejected").count() == 0


def test_one_row_stays_of_each_group(spark):
    first, second, third = sentences(3, "abcdefgh", 11)
    rows = [(1, first), (1, first), (2, second), (3, first), (3, third)]     # a repeated row, and an id that two texts share
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = one_of_each_group(spark, table, "").collect()
    assert sorted(map(tuple, got)) == [(1, first), (2, second), (3, third)]


def test_top_products_refuse_components_too_large(spark):
    table = spark.createDataFrame([(1, [1e15, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="use a smaller scale"):
        bit_slices.top_products(table, table, k=1).collect()


def test_search_takes_large_components(spark):
    pick = random.Random(2)
    vectors = [(n, [pick.uniform(-1, 1) * 10 ** pick.choice([0, 0, 3, 6]) for _ in range(5)]) for n in range(60)]
    whole = {n: [math.floor(64 * x) for x in v] for n, v in vectors}
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in bit_slices.top_products(table, table.filter("vec_id < 4"), k=7).collect()}
    for q in range(4):
        order = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), n) for n, v in whole.items() if n != q)
        assert [got[q, k + 1] for k in range(7)] == [(n, -score) for score, n in order[:7]]


def test_pipeline_keeps_the_callers_columns(spark):
    """Made-up documents whose extra columns have the names that the operators use."""
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "bcdfgl" for b in ("an", "or", "il", "und")]
    extra = ["language", "row_key", "n_removed", "rate", "copies", "others"]
    rows = [(n, " ".join(pick.choice(words) for _ in range(40)), "xx", *[f"{c}{n}" for c in extra]) for n in range(40)]
    docs = spark.createDataFrame([*rows, rows[5], (90, None, None, *extra)], "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), "")
        assert empty.columns == docs.columns and empty.count() == 0, name
        docs = stage(spark, docs, "").cache()
        assert docs.columns == empty.columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in docs.filter("text is not null").collect() for c in extra), name
    assert docs.select("doc_id").distinct().count() == 40
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), "").count() == 0


def test_mixing_without_labels_changes_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted((r.doc_id, r.n_tokens, r.copies) for r in mix_domains(docs, docs, "lang").collect()) == [(1, 2, 1), (2, 0, 1)]


@pytest.mark.parametrize("blanks", [" " * 1_100_000, "\n" * 1_100_000])
def test_long_runs_of_blanks_are_encoded(blanks):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.load_encoder(file.read())
    text = f"a{blanks}b"
    assert packing.encode_plain(encoder, text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
