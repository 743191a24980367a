"""Corpus jobs: each applies one operator with production parameters to the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrid.llm import byte_bpe, conversation_trie, decontamination, hashed_features, jaccard_join, language_id, line_dedup, quality_classifier, quality_rules, secrets, sharding, spelling_variants, token_counts, tree_bpe
from marketgrid.llm.setup import prepare

SHARDS = 24
TOKEN_LIMIT = 1024
RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(doc_id: str, n: int) -> Column:
    """Remainder of the checksum of an id written as text; splits rows into fixed folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cross_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the boilerplate lines that many sites share."""
    return line_dedup.remove_boilerplate(_table(spark, root, "documents"))


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the calibrated verdict for every document."""
    docs = _table(spark, root, "documents")
    model = quality_rules.fit(hashed_features.labelled_sample(docs, _table(spark, root, "labels"), "quality"))
    return quality_rules.apply_rules(docs.select("doc_id", "text"), model).select("doc_id", "rules.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    found = decontamination.find_items(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    f = F.col("found")
    return found.select(
        "doc_id",
        f.n_words.alias("n_words"),
        decontamination.n_hit(f).alias("n_hit"),
        F.size(f["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(f["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(f).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    known = language_id.identify(docs.select("doc_id", "text"), model)
    return known.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with equal numbers of documents in all shards."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, root, "documents").select("doc_id", (F.octet_length(raw) + 8).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"))
    placed = sharding.assign_shards(docs, ["doc_id", "size", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), F.col("home").alias("home_shard"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds the context length."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(TOKENIZER))
    counted = token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word 5-grams overlap by 80 percent or more."""
    return jaccard_join.similar_components(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS))
    return byte_bpe.round_trip(_table(spark, root, "documents").select("doc_id", "text"), ranks).select("doc_id", "tokens.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern matches, and all spans."""
    found = secrets.scan(_table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("secrets")

    def joined(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex", "token", "key")]
    return found.select("doc_id", *counts[:3], F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"), joined(spans).alias("spans"), *counts[3:])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = _remainder("doc_id", 3) == 1
    model = quality_classifier.fit(hashed_features.labelled_sample(docs, _table(spark, root, "labels"), "quality", ~held_out))
    scored = quality_classifier.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids, special strings included, and of the text decoded from them."""
    vocabulary = tree_bpe.read_vocabulary(tokenizer_file(TOKENIZER))
    encoded = tree_bpe.encode(vocabulary, _table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "token_ids")
    decoded = tree_bpe.decode(vocabulary, encoded)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def conversation_openings(spark: SparkSession, root: str) -> DataFrame:
    """Trie of all conversations, which share openings within each hundred of ids.

    Up to five first turns, as many as a checksum of the id says, are those of the hundred's first conversation.
    """
    conv = F.col("conv")
    turns = conversation_trie.order_turns(_table(spark, root, "conversations")).checkpoint()
    shared = conversation_trie.replace_openings(turns, conv - conv % 100, _remainder("conv", 6), 5)
    return conversation_trie.prefix_trie(shared)


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents with their spelling variants.

    One occurrence in 97 loses a character, as typing errors do: which one, a checksum of document and word says.
    """
    runs = _table(spark, root, "documents").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(spelling_variants.text_runs(F.col("text"))).alias("run"))
    drawn = F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary"))
    at = (F.col("drawn") % F.char_length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    words = runs.withColumn("drawn", drawn).select(F.when(F.col("drawn") % 97 == 0, slipped).otherwise(F.col("run")).alias("word"))
    return spelling_variants.group_variants(spelling_variants.count_words(words))
