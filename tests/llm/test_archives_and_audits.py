"""Web archives, the filter audit and tokenizer alignment on small made-up rows, against brute force or a round trip."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickscope.llm import alignment, queries
from clickscope.llm.alignment import align_tokenizers
from clickscope.llm.filter_audit import audit_filters
from clickscope.llm.tokens import piece_model, pieces, tokenizer_json
from clickscope.llm.web_archive import ArchiveError, chunked, dechunked, read_archive, sha1_base32, write_archive
from clickscope.runtime import fresh_dir, table_path

NESTED = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nx"  # a page that quotes an archive
PAGES = [(1, "http://a b/é", NESTED), (2, None, None), (3, "u", ""), (None, "u", "x"), (None, "u", "x"), (5, "u", "é" * 9000),
         (6, "u", "é" * 9000), (7, "u", NESTED * 90), (5, "u", "é" * 9000), (9, "u", "\r\nWARC-Segment-Number: 3\r\n")]


@pytest.mark.parametrize("segment_bytes", [300, 1 << 20])
def test_archive_round_trip(spark, segment_bytes):
    path = fresh_dir(spark, "archive-test")
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, record_id string").repartition(3)
    write_archive(pages, path, segment_bytes=segment_bytes)
    found = read_archive(spark, path).collect()
    payload = {page: (html or "").encode() for page, _, html in PAGES}
    assert Counter(r.page_id for r in found) == Counter(p[0] for p in PAGES)
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(payload[r.page_id]), sha1_base32(payload[r.page_id]))
        assert r.html is None if r.record_type == "revisit" else r.html.encode() == payload[r.page_id]
    assert Counter((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == Counter([(3, 2), (None, None), (5, 5), (6, 5)])


def test_records_are_told_apart_wherever_a_read_buffer_ends(spark):
    path = fresh_dir(spark, "archive-test")
    write_archive(spark.range(400).selectExpr("id page_id", "'u' url", "repeat('x', int(id)) html").coalesce(1), path)
    spark.conf.set("io.file.buffer.size", "61")
    try:
        found = read_archive(spark, path).collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert {r.page_id: r.html for r in found} == {i: "x" * i for i in range(400)}


def test_short_payloads_are_not_revisited_and_empty_tables_give_no_rows(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    for rows, want in ((pages, {1: None, 2: None, 3: None, 4: 3}), (pages.limit(0), {})):
        path = fresh_dir(spark, "archive-test")
        write_archive(rows, path, least_bytes=3)
        assert {r.page_id: r.refers_to for r in read_archive(spark, path).collect()} == want


def test_damaged_framing_is_noticed():
    body = chunked(b"some payload " * 50, size=40)
    assert dechunked(body) == b"some payload " * 50
    for broken in (body[:-3], body[5:], b"zz\r\n", b""):
        with pytest.raises(ArchiveError):
            dechunked(broken)


def _want_audit(docs, labels):
    first = defaultdict(lambda: float("inf"))
    for doc_id, text, _ in docs:
        first[text or ""] = min(first[text or ""], float("inf") if doc_id is None else doc_id)
    failing = []
    for doc_id, text, source in docs:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < (float("inf") if doc_id is None else doc_id)}
        failing.append((source or "", {k for k, v in fails.items() if v}, *labels.get(doc_id, (0, 0))))
    want, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        own = [f[1:] for f in failing if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                before = set(order[:step - 1])
                here = [f for f in own if name in f[0] and not f[0] & before]
                shapley[part, name] += len(here)
                want[part, order, step] = (
                    sum(not f[0] & {*before, name} for f in own), len(here), sum(name in f[0] and bool(f[0] & before) for f in own),
                    sum(f[0] == {name} for f in own), sum(f[1] == 1 for f in here), sum(f[2] == 1 for f in here))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_audit_takes_counts_back_when_smaller_ids_arrive(spark):
    long = " ".join(f"w{k}" for k in range(220))
    docs = [(9, long, "a"), (8, long + " #", "a"), (7, "word " * 300, None), (6, long, "b"), (6, long, "b"), (5, long, "a"), (None, long, "a"),
            (4, "SHOUT", ""), (None, None, "b"), (3, "", "b"), (2, long + " #", "b"), (1, long, None), (10, long, "a"), (11, "É" * 5, "a")]
    labels = {1: (1, 0), 5: (1, 1), 6: (0, 1), 9: (1, None), 77: (1, 1)}
    folder, schema = fresh_dir(spark, "audit-test"), "doc_id long, text string, source string"
    for number in range(0, len(docs), 3):  # one file after the other, larger ids first
        spark.createDataFrame(docs[number:number + 3], schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
             for r in audit_filters(stream, marks, states=3).collect()}
    assert found == _want_audit(docs, labels)


TEXTS = [None, "", " ", "  ", "a  b", "a \n b", "x<|endoftext|> y <|endoftext|>z", "é ü", "　 a　 b \xa0 c ", "it's", "x" * 900,
         "▁ a▁b", "word " * 300, " lead", "<s> </s> <unk> <0x41>", "🎉 🎉🎉 \x00 a", "it's", "is it that it is", "as it was, it is"]


def _groups(text, byte_bpe, piece_bpe):
    if not text:
        return None
    vocabulary, whole = pieces(piece_model()), (" " + text).encode()
    found = byte_bpe.encode(" " + text, add_special_tokens=False)
    a_ends, b, b_ends, at = [], piece_bpe.encode(text), [], 0
    spelled = b""
    for token in b:
        start = int(vocabulary.first[token])
        spelled += vocabulary.data[start:start + int(vocabulary.size[token])].tobytes()
        b_ends.append(len(spelled))
    if spelled != whole:
        return None
    for token in found.ids:  # the byte-level vocabulary writes one character for each byte
        at += len(byte_bpe.id_to_token(token))
        a_ends.append(at)
    out, before = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        out.append(tuple([t for t, e in zip(ids, ends, strict=True) if before < e <= end] for ids, ends in ((found.ids, a_ends), (b, b_ends))))
        before = end
    return out


@pytest.mark.parametrize("common", [5, 1 << 16])
def test_alignment_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    byte_bpe = Tokenizer.from_str(tokenizer_json())
    byte_bpe.encode_special_tokens = True
    piece_bpe = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    groups = [_groups(t, byte_bpe, piece_bpe) for t in TEXTS]
    links = [[(x, y) for a, b in g or [] for x in a for y in b] for g in groups]
    held, most = Counter(pair for own in links for pair in set(own)), Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, pair string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    assert len(found) == len(TEXTS)
    for k, (own, pairs) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own or [])
        assert found[k] == (sum(len(a) for a, _ in own or []), sum(len(b) for _, b in own or []), len(own or []), len(pairs),
                            sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs),
                            hashlib.sha256(text.encode()).hexdigest() if own else "")
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_classifier_jobs_hold_their_folds_out(spark):
    """Texts of labelled rows in the held-out fold must not matter to the scores of others."""
    folder = fresh_dir(spark, "fold-test")
    docs = [(k, ("stone river " if k % 2 else "dolt nitwit ") * 20) for k in range(120)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(table_path(folder, "documents"))
    labels = [(k, k % 2, 1 - k % 2) for k, _ in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    for job, folds, out, least, column in ((queries.toxicity_scores, 5, 0, 0.5, 2), (queries.quality_scores, 4, 2, 0.7, 1)):
        rows = job(spark, folder).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == out)
            assert r.predicted == int(r.score >= least) == labels[r.doc_id][column]
