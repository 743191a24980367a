"""Spelling variants, conversation openings and tree encoding against plain Python versions."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from plain import lower, sha256
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketgrid.llm import conversation_trie, jobs, spelling_variants, tree_bpe
from marketgrid.llm.setup import prepare


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def variants(counts):
    """Rows (word, form, root, n, n_near, form_n) for word counts."""
    near = defaultdict(set)
    without = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            without[word[:i] + word[i + 1 :]].add((word, i))
    for short, longer in without.items():
        for a, i in longer:
            if short in counts:
                near[a].add(short)
                near[short].add(a)
            near[a] |= {b for b, j in longer if a != b and i == j}
    form = {}
    for word, others in ((w, o) for w, o in near.items() if o):
        best = min(others, key=lambda w: (-counts[w], w))
        if counts[best] >= 2 * counts[word]:
            form[word] = best

    def last(word):
        return last(form[word]) if word in form else word

    return {(w, form.get(w), last(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_word_variants(spark, root):
    words = Counter()
    for doc in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", doc.text or ""):
            run = lower(run)
            h = zlib.crc32(f"{'' if doc.doc_id is None else doc.doc_id}:{run}".encode())
            words[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    found = [tuple(r) for r in jobs.word_variants(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == variants({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})


def test_variants_of_odd_words(spark):
    prepare(spark)
    rng = random.Random(2)
    counts = {"".join(rng.choices("aabé", k=rng.randint(1, 6))): rng.randint(1, 40) for _ in range(900)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling_variants.group_variants(words).collect()} == variants(counts)
    assert spelling_variants.group_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.group_variants(words, ratio=1)


def trie(conversations):
    """Rows of the trie for turns (role, text) by conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node], sha256(",".join(map(str, ends[node]))))
        for node, convs in members.items()
    )


def ordered(rows):
    found = defaultdict(list)
    for r in rows:
        if r.conv_id is not None:
            found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in found.items()}


def rows_of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_conversation_openings(spark, root):
    turns = ordered(spark.read.parquet(f"{root}/conversations.parquet").collect())
    rebuilt = {}
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = turns.get(conv - conv % 100, ())[:h] + own[h:]
    assert rows_of(jobs.conversation_openings(spark, root)) == trie(rebuilt)


@pytest.mark.parametrize("band", [2, 3, 8])
def test_deep_tries(spark, monkeypatch, band):
    prepare(spark)
    monkeypatch.setattr(conversation_trie, "BLOCK_BITS", 3)
    monkeypatch.setattr(conversation_trie, "ID_BITS", 1)
    rng = random.Random(5)
    # Made-up turns: short texts that repeat, null roles, texts and turns, and one long conversation.
    rows = [(c, rng.choice([None, t, t, t]), rng.choice([None, "user"]), rng.choice(["", None, "añ", "b"])) for c in [*range(1, 40), 300] for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "same") for c in (50, 51, 52) for t in range(40 + c % 2)] + [(None, 1, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = conversation_trie.order_turns(table)
    kept = conversation_trie.replace_openings(turns, F.col("conv"), F.lit(0), 0)
    assert rows_of(conversation_trie.prefix_trie(kept, band)) == trie(ordered(table.collect()))
    # Everybody takes two turns of conversation 50 or, from 30 on, of one that is absent; some are left without turns.
    opening = F.when(F.col("conv") < 30, 50).otherwise(1000)
    found = conversation_trie.prefix_trie(conversation_trie.replace_openings(turns, opening, F.lit(2), 2), band)
    own = ordered(table.collect())
    assert rows_of(found) == trie({c: (own[50][:2] if c < 30 else ()) + t[2:] for c, t in own.items()})


def test_no_conversations(spark):
    prepare(spark)
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    turns = conversation_trie.replace_openings(conversation_trie.order_turns(table), F.col("conv"), F.lit(1), 1)
    assert conversation_trie.prefix_trie(turns).count() == 0


def test_tokenized_documents(spark, root):
    library = Tokenizer.from_file(jobs.tokenizer_file(jobs.TOKENIZER))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    found = jobs.tokenized_documents(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))


def test_unsplit_texts():
    library = Tokenizer.from_file(jobs.tokenizer_file(jobs.TOKENIZER))
    encoder, rng = tree_bpe.Encoder(tree_bpe.read_vocabulary(jobs.tokenizer_file(jobs.TOKENIZER))), random.Random(1)
    texts = ["", "a" * 70_001, "ab" * 3001, "=" * 777, "<|endoftext|> x<|endoftext|>", "añ😀 \x1c\x1d  x", "\n\n  'll 'l", "漢字" * 999]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 1500))) for parts in ("abcdefghinorst", "aab", ["the", "ing", "er", "an", "in"], "0112") for _ in range(60)]
    for text, packed in zip(texts, encoder.encode(texts)):
        assert memoryview(packed).cast("i").tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_that_are_no_utf8(spark):
    prepare(spark)
    vocabulary = tree_bpe.read_vocabulary(jobs.tokenizer_file(jobs.TOKENIZER))
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text, 'old' AS token_ids UNION ALL SELECT 2, NULL, ''")
    encoded = tree_bpe.encode(vocabulary, docs)
    assert encoded.columns == docs.columns
    assert {r.doc_id: r.text for r in tree_bpe.decode(vocabulary, encoded).collect()} == {1: "a�b", 2: ""}
