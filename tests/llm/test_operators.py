"""Corpus operators on small made-up rows, against brute force or an exact round trip."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm.components import connected_components
from clickscope.llm.fingerprints import fingerprint_documents, winnow
from clickscope.llm.id_codec import decode_ids, encode_ids
from clickscope.llm.language_id import identify_languages, train_languages
from clickscope.llm.mixing import fit_budget, mix_sources, share_targets
from clickscope.llm.near_dup import NearDupParams, near_duplicates
from clickscope.llm.packing import pack_documents
from clickscope.llm.quality import score_quality, train_quality
from clickscope.llm.repeated_text import RepeatParams, remove_repeats
from clickscope.llm.token_files import read_token_files, write_token_files
from clickscope.llm.tokens import TextEncoder, tokenizer_json
from clickscope.llm.top_k import top_inner_products
from clickscope.llm.toxicity import score_toxicity, train_toxicity
from clickscope.runtime import fresh_dir

SCHEMA = "doc_id long, text string, source string, id string, kept string"
ODD = [None, "", " \t\n", "one", "One", "é ü", "a  b \n\n c", "x" * 3000, "word " * 900, "an <|endoftext|> spelt out<|endoftext|>"]


def _texts(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """Random prose with copies and edited copies, made up for these tests."""
    random = np.random.default_rng(seed)
    out: list[str] = []
    for _ in range(n):
        if out and random.random() < 0.5:
            words = out[random.integers(len(out))].split(" ")
            for _ in range(random.integers(0, 6)):
                words[random.integers(len(words))] = f"w{random.integers(vocabulary)}"
        else:
            words = [f"w{k}" for k in random.integers(0, vocabulary, random.integers(1, 60))]
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def rows():
    texts = _texts(1, 150) + ODD
    return [(k * 3, t, (None, "a", "b", "c")[k % 4], "clash", "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "no id " * 40, None, None, None), rows[0]], SCHEMA).repartition(5).cache()


def _least(edges, nodes):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates_equal_brute_force(docs, rows, size):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text or "")
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _least(links, sets)
    found = near_duplicates(docs, NearDupParams(shingle_words=size)).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


@pytest.mark.parametrize("length", [12, 40])
def test_repeats_equal_brute_force(spark, rows, length):
    some = [r for r in rows if r[1] is None or len(r[1]) < 1000] + [(900, "ab" * 60, None, None, None), (901, "éè" * 30, None, None, None)]
    table = spark.createDataFrame(some, SCHEMA).repartition(3)
    found = {r.doc_id: r for r in remove_repeats(table, RepeatParams(length, length // 3), as_text=False).collect()}
    seen = set()
    for doc_id, text, *_ in some:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = True
            seen.add(data[k:k + length])
        assert (found[doc_id].n_bytes, found[doc_id].n_removed) == (len(data), gone.sum())
    assert sum(r.n_removed for r in found.values()) > 0


def test_rows_with_repeated_or_no_ids_are_cut_one_by_one(spark):
    whole, passage = " ".join(f"w{k}" for k in range(60)), " ".join(f"p{k}" for k in range(50))
    own = [" ".join(f"{name}{k}" for k in range(70)) for name in "abc"]
    made = [(5, whole), (5, whole), (7, own[0]), (7, own[1] + passage), (None, passage + own[2]), (None, "z" * 30 + whole[::-1]), (None, whole[::-1])]
    table = spark.createDataFrame([(k, t, str(n), None, None) for n, (k, t) in enumerate(made)], "doc_id long, text string, source string, id string, kept string")
    for parts in (1, 4):
        found = {int(r.source): r.kept for r in remove_repeats(table.repartition(parts), keep=("source",)).collect()}
        assert len(found) == len(made)
        assert sorted([found[0], found[1]]) == ["", whole]
        assert (found[2], found[3], found[4]) == (own[0], own[1], made[4][1])
        assert (found[5], found[6]) in (("z" * 30, whole[::-1]), (made[5][1], ""))


def test_cut_texts_stay_whole_characters(spark):
    table = spark.createDataFrame([(1, "é" * 30 + "x", None, "i", "k"), (2, "è" + "é" * 30, None, "i", "k"), (3, None, None, "i", "k")], SCHEMA)
    found = {r.doc_id: r for r in remove_repeats(table, RepeatParams(21, 7), keep=("id",)).collect()}
    assert found[3].kept is None and found[1].id == "i" and "�" not in found[2].kept


@pytest.mark.parametrize("n", [0, 1, 2, 255, 257, 5000, 70_000])
def test_id_codec_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_257).astype(np.uint32)
    block = encode_ids(ids)
    assert (decode_ids(block) == ids).all()
    if n:
        with pytest.raises(ValueError):
            decode_ids(block[:-1] + bytes([block[-1] ^ 1]))


def _want_ids(text):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = TextEncoder(tokenizer_json())
    texts = ["the word, the word. the word! the word", "word.<|endoftext|>, it's x.y;\n\n. a", "é, 中. 7, a  , b"]
    (_, ids, bounds), = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [_want_ids(t) for t in texts]
    assert b" word" in encoder.units.known and not {b" word,", b" word.", b" word!"} & set(encoder.units.known)


def test_token_files_round_trip(spark, docs, rows):
    path = fresh_dir(spark, "tokens-test")
    write_token_files(docs.where("doc_id > 0"), path, block_ids=700)
    found = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    start = 0
    for doc_id, text, *_ in rows[1:]:
        ids = _want_ids(text)
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_places_every_id_once(docs, rows):
    pieces = pack_documents(docs.where("doc_id > 0"), tiers=(64, 32, 16)).toPandas()
    texts = {r[0]: r[1] for r in rows}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == _want_ids(texts[doc_id])
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own.length.sum()
        assert (own.offset == own.length.cumsum() - own.length).all() and size == own.sequence_tokens.iloc[0]
        assert size <= 64 and size & (size - 1) == 0


def test_shares_and_budgets():
    assert share_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert share_targets([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    lengths, counts = np.array([3, 7, 50]), np.array([4, 5, 9])
    for budget in range(0, 498):
        take = fit_budget(lengths, counts, budget)
        assert (take <= counts).all() and (take >= 0).all() and 0 <= budget - (take * lengths).sum() <= 2


def test_mix_meets_targets_and_repeats_itself(docs):
    once, again = (mix_sources(docs).toPandas().sort_values(["doc_id", "taken"]) for _ in range(2))
    assert once.equals(again) or (once.taken.to_numpy() == again.taken.to_numpy()).all()
    assert (once.taken <= 3 * once["size"]).all()
    for (target, _), own in once.groupby(["target", "source_size"]):
        assert abs(own.taken.sum() - target) <= 3


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = [(k, [float(x) for x in random.integers(-3, 4, 4) / 4]) for k in range(120)]
    odd = [(500, None), (501, [1.0, None, 1.0, 1.0]), (502, [float("nan")] * 4), (None, [9.0] * 4)]
    found = top_inner_products(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=3)
    want = set()
    for q, x in vectors[::10]:
        scores = sorted((-int(np.floor(256 * np.array(x)) @ np.floor(256 * np.array(y))), k) for k, y in vectors if k != q)
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_shared_passages_share_a_fingerprint(docs):
    passage = "a passage of more than fifty characters that two texts have in common"
    a, b = winnow("first text, then " + passage + " and its own end" * 20), winnow("z" * 700 + passage)
    assert set(a >> np.uint64(32)) & set(b >> np.uint64(32))
    found = fingerprint_documents(docs.withColumn("other", F.col("text")), compare=("other",)).collect()
    assert all(r.near_other == 1 and r.fingerprint == r.other_fingerprint for r in found)


def test_classifiers_learn_and_take_odd_texts(spark):
    random = np.random.default_rng(2)
    words = {0: ["stone", "river", "cloud", "maple"], 1: ["nitwit", "dolt", "river", "maple"]}
    made = [(k, " ".join(random.choice(words[k % 2], 30)), k % 2) for k in range(400)]
    train, test = (spark.createDataFrame(part, "id long, text string, label int") for part in (made[:300], made[300:]))
    odd = spark.createDataFrame([(1000 + k, t, None) for k, t in enumerate(ODD)], "id long, text string, label int")
    for fit, score in ((train_toxicity, score_toxicity), (train_quality, score_quality)):
        found = dict(score(test.union(odd), fit(train, train), id_col="id").collect())
        assert np.mean([(found[k] >= 0.5) == label for k, _, label in made[300:]]) > 0.95
        assert all(0 <= s <= 1 for s in found.values())
        assert len(score(test, fit(train, train.limit(0)), id_col="id").collect()) == 100
    named = train.select("id", "text", F.when(F.col("label") == 1, "yy").otherwise("xx").alias("lang"))
    found = {r.id: r for r in identify_languages(test.union(odd), train_languages(named), id_col="id").collect()}
    assert np.mean([found[k].lang_pred == ("xx", "yy")[label] for k, _, label in made[300:]]) > 0.95
    assert [found[1000 + k].lang_pred for k in range(3)] == ["und"] * 3 and found[1005].lang_pred != "und"


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for operator in (near_duplicates, remove_repeats, pack_documents, mix_sources, fingerprint_documents):
        assert operator(none).count() == 0
    assert top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    path = fresh_dir(spark, "tokens-test")
    write_token_files(none, path)
    assert read_token_files(spark, path).count() == 0
