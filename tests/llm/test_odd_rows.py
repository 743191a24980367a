"""Operators and pipeline stages on small made-up tables: empty ones, nulls, repeated rows, clashing names, very long texts."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from plain import components
from marketgrid.llm import byte_bpe, decontamination, jaccard_join, jobs, line_dedup, quality_classifier, secrets, sharding
from marketgrid.llm.hashed_features import Sample
from marketgrid.llm.setup import prepare

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


ROWS = [
    (1, words(1, 80), "en", "a", 1),
    (2, words(1, 80) + " more", "en", "b", None),
    (3, None, None, None, None),
    (4, "", "en", "a", 0),
    (5, " \n\t", "fr", None, 0),
    (6, words(2, 60_000), "fr", "c", 1),
    (7, "x" * 300_000, "fr", "c", 1),
    (8, words(1, 80), None, "a", 1),
    (9, "12 34 !?", "en", "a", 1),
]


@pytest.fixture
def table(spark, tmp_path):
    prepare(spark)
    spark.createDataFrame([("q1", words(3, 30)), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_results_replace_columns_of_the_same_name(spark):
    prepare(spark)
    docs = spark.createDataFrame([(1, "AKIA" + "Q7" * 8, "old")], "doc_id bigint, text string, secrets string")  # a made-up key
    assert secrets.scan(docs).first().secrets[0].kind == "access"


def test_lines_on_many_sites_stay_in_their_first_document(spark):
    prepare(spark)
    rows = [(i, f"own {i}\nshared notice\n", f"site{i}") for i in range(12)] + [(20, None, "x"), (21, "shared notice", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    left = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert left[0] == rows[0][1] and left[20] is None and left[21] == ""
    assert all(left[i] == f"own {i}\n" for i in range(1, 12))
    assert {r.text for r in line_dedup.remove_boilerplate(docs, min_sites=13).collect()} == {r[1] for r in rows}


def test_long_lines_on_two_sites_stay_in_their_first_document(spark):
    prepare(spark)
    long, short, unspaced = words(21, 51), words(22, 50), "字" * 401
    rows = [(1, f"{long}\none", "a"), (2, f"two\n {long}\t\n{short}", "b"), (3, f"{short}\n{unspaced}", "a"), (4, f"{unspaced}\nfour", "c"), (5, words(23, 60), "a"), (6, words(23, 60), "a")]
    left = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert left == {i: text for i, text, _ in rows} | {2: f"two\n{short}", 4: "four"}


def test_shards_share_out_one_repeated_key(spark):
    prepare(spark)
    rows = spark.range(1000).selectExpr("CASE WHEN id < 700 THEN 1 ELSE id END AS k")
    placed = sharding.assign_shards(rows, ["k"], 7).groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert sorted(r["count(1)"] for r in placed) == [142, 143, 143, 143, 143, 143, 143]
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in placed)
    assert sharding.assign_shards(rows.limit(0), ["k"], 7).count() == 0


def test_large_groups_keep_every_link(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(jaccard_join, "TREE_DOCS", 6)
    base, docs, rng = words(5, 120).split(), {}, random.Random(3)
    for i in range(60):  # a drifting chain: neighbours are alike, its ends are not
        docs[i] = " ".join(base)
        base[rng.randrange(len(base))] = f"new{i}"
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")).collect()}
    assert found == components(docs)


def test_benchmark_in_blocks_and_span_removal(spark, monkeypatch):
    prepare(spark)
    items = spark.createDataFrame([(i, words(100 + i, 20)) for i in range(9)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"Start. {words(103, 20)}; {words(105, 20)}, end."), (2, words(9, 50))], "doc_id bigint, text string")
    whole = decontamination.find_items(docs, items).collect()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    found = decontamination.find_items(docs, items)
    assert found.collect() == whole and whole[0].found["items"] == ["3", "5"]
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(found).collect()}
    assert cut == {1: "Start. , end.", 2: words(9, 50)}


def test_tokens_decode_to_the_text(spark):
    prepare(spark)
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file(jobs.RANKS))
    texts = ["", "añ😀 \x1c\x1d  x", "ab" * 4000, "<|endoftext|>", "\n\n  'll"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = byte_bpe.encode(docs, ranks).drop("text")
    assert [r.text for r in byte_bpe.decode(ids, ranks).orderBy("doc_id").collect()] == texts


def test_secret_structures():
    sequence = bytes([0x30, 6, 2, 1, 5, 2, 1, 7])
    assert secrets.is_asn1_key(sequence) and not secrets.is_asn1_key(sequence + b"x") and not secrets.is_asn1_key(b"")
    assert secrets.is_ssh_key(b"\0\0\0\7ssh-rsa\0\0\0\1a") and not secrets.is_ssh_key(b"\0\0\0\7ssh-rsa\0\0\0\2a")
    token = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2ln"  # made up for the test
    assert secrets.find_secrets(f"see {token} here") == [(4, 4 + len(token), "token")]
    assert not secrets.find_secrets("eyJhbGciOiJIUzI1Nixx.eyJhIjoxfQ.c2ln")


def made_up_keys():
    """Base64 of made-up keys for the test: the structure is real, the numbers are not."""
    number = random.Random(4).randbytes
    sequence = b"".join(b"\x02\x40" + number(64) for _ in range(5))
    fields = [b"ssh-rsa", b"\1\0\1", number(257)]
    public = b"".join(len(f).to_bytes(4) + f for f in fields)
    private = b"openssh-key-v1\0" + b"".join(len(f).to_bytes(4) + f for f in (b"none", b"none", b"")) + b"\0\0\0\1" + b"".join(len(f).to_bytes(4) + f for f in (public, number(300)))
    return {"sequence": b"\x30\x82" + len(sequence).to_bytes(2) + sequence, "public": public, "private": private}


@pytest.mark.parametrize("kind", ["sequence", "public", "private"])
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t"])
def test_keys_in_common_layouts(kind, newline):
    encoded = base64.b64encode(made_up_keys()[kind]).decode()
    for line in (64, 76, 10_000):
        key = newline.join(encoded[i : i + line] for i in range(0, len(encoded), line))
        for before, after in [("-----BEGIN KEY-----", "-----END KEY-----"), ("key:", "Next line of text"), ("a" * 50, "ssh-rsa")]:
            text = f"{before}{newline}{key}{newline}{after}"
            start = len(before + newline)
            assert [span for span in secrets.find_secrets(text) if span[2] == "key"] == [(start, start + len(key), "key")]
    assert not [span for span in secrets.find_secrets(encoded[:60] + "...") if span[2] == "key" and kind != "private"]


def test_no_labels_give_even_odds():
    model = quality_classifier.fit(Sample([]))
    assert not np.any(model.bucket_logits())


def test_texts_of_similar_documents_are_not_stored(spark, tmp_path):
    """Neither copies nor near copies leave their texts in the checkpoint folder."""
    words = [f"quaggaword{i}" for i in range(60)]  # made up for this test
    texts = [" ".join(words)] * 30 + [" ".join([*words[:-1], f"end{i}"]) for i in range(5)]
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        found = {r.component_id for r in jaccard_join.similar_components(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id bigint, text string")).collect()}
        assert found == {1}
        assert not [f for f in tmp_path.rglob("part-*") if b"quaggaword" in f.read_bytes()]
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)


def test_keys_take_little_more_room_in_many_parts():
    """Larger tables compare their keys in more parts, but shuffle no more for each document."""
    docs = pa.record_batch({"doc": pa.array(range(1000, 1400)), "text": [words(i, 300) for i in range(400)]})

    def room(parts: int) -> int:
        rows = pa.Table.from_batches(jaccard_join._spread_keys(parts, 5, 80)(iter([docs])))
        packed = [c for c in rows.columns if c.type == pa.binary()]
        return sum(len(pa.compress(value, "lz4", asbytes=True)) for c in packed for value in c.to_pylist())

    assert room(60) < 1.5 * room(1)
