"""Corpus jobs against plain Python versions, on the small tables and on the odd ones."""

import os
import struct
import zlib

import pytest
import tiktoken
from plain import base_secrets, components, contamination, rules, sha256
from tokenizers import Tokenizer

from marketgrid.llm import byte_bpe, jobs

TIKTOKEN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def docs(spark, root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


def rows(df):
    found = {r.doc_id: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_quality_filter(spark, root, docs):
    found = rows(jobs.quality_filter(spark, root))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == rules(docs[i])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.quality is not None}
    judged = [(r.kept, labels[i]) for i, r in found.items() if i in labels and not r.base_failed]
    assert sum(kept == bool(label) for kept, label in judged) >= 0.97 * len(judged)


def test_benchmark_contamination(spark, root, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect() if r.item_id is not None]
    found = rows(jobs.benchmark_contamination(spark, root))
    assert found.keys() == docs.keys() and any(r.contaminated for r in found.values())
    for i, r in found.items():
        n, hit, own = contamination(docs[i], items)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(own), sha256(",".join(own)))
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_document_languages(spark, root, docs):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    found = rows(jobs.document_languages(spark, root))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, docs[i] or "")))
    held = [r.lang_pred == lang[i] for i, r in found.items() if r.held_out and lang[i] and r.lang_pred != "und"]
    assert sum(held) >= 0.97 * len(held)


def test_document_shards(spark, root, docs):
    found = rows(jobs.document_shards(spark, root))
    assert found.keys() == docs.keys()
    slots = {}
    for i, r in found.items():
        raw = (docs[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert slots.keys() == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(r.shard == r.home_shard for r in found.values()) > 0.7 * len(found)


def test_document_token_counts(spark, root, docs):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.TOKENIZER))
    for i, r in rows(jobs.document_token_counts(spark, root)).items():
        n = len(tokenizer.encode(docs[i] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((docs[i] or "").encode()), n, n > 1024)


def test_encoded_documents(spark, root, docs):
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file(jobs.RANKS))
    library = tiktoken.Encoding("test", pat_str=TIKTOKEN_SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, r in rows(jobs.encoded_documents(spark, root)).items():
        ids = library.encode_ordinary(docs[i] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(docs[i] or ""))


def test_near_duplicates(spark, root, docs):
    expected = components(docs)
    found = rows(jobs.near_duplicates(spark, root))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected


def test_document_secrets(spark, root, docs):
    found = rows(jobs.document_secrets(spark, root))
    assert found.keys() == docs.keys() and sum(r.n_hex for r in found.values())
    for i, r in found.items():
        base = base_secrets(docs[i])
        kinds = [kind for _, _, kind, _ in base]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        assert r.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(r.spans.split(",")) | {""}


def test_quality_scores(spark, root, docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.quality is not None}
    found = rows(jobs.quality_scores(spark, root))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    held = [r.predicted == labels[i] for i, r in found.items() if r.held_out and i in labels]
    assert sum(held) >= 0.95 * len(held)
