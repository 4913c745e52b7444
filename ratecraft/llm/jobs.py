"""Jobs over a folder of tables: each reads whole tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.decontaminate import contaminated
from ratecraft.llm.hard_negatives import hard_negatives
from ratecraft.llm.language_model import pseudo_likelihoods
from ratecraft.llm.main_text import labelled_pages, main_texts, train
from ratecraft.llm.near_copies import near_copies
from ratecraft.llm.packing import packed_sequences
from ratecraft.llm.personal_data import PATTERNS, listed, personal_data
from ratecraft.llm.piece_tokens import coded_texts
from ratecraft.llm.quality import counts, judged
from ratecraft.llm.sharding import shuffled_shards
from ratecraft.llm.storage import stored
from ratecraft.llm.token_alignment import aligned_tokens, with_link_counts
from ratecraft.llm.url_filter import host_of, listed_urls, path_of, rule_of


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return near_copies(table(spark, root, "documents"), words=3, percent=90)


def passage_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark texts as items without an answer of their own."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of the benchmark table."""
    return contaminated(table(spark, root, "documents"), passage_items(table(spark, root, "benchmark")))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed_sequences(table(spark, root, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt in random order to eight shards with row counts at most one apart."""
    dealt = shuffled_shards(table(spark, root, "documents"), 8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and the quality verdict of every document."""
    counted = stored(counts(table(spark, root, "documents")).drop("text"), "text-counts")
    return judged(counted).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(table(spark, root, "documents"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


#: Host, path and verdict of fixed rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Verdict on every page's URL: the longest fitting rule's, else whether the list of URLs has it."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = listed_urls(pages.select("page_id", "url"), listed)
    pages = pages.select("page_id", "listed", host.alias("host"), path.alias("path")).withColumn("_rule", rule_of(F.col("host"), F.col("path"), URL_RULES))
    return pages.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, by a model trained on pages that mark theirs."""
    pages = table(spark, root, "pages")
    return main_texts(pages, train(labelled_pages(pages))).withColumn("n_chars", F.length("text").cast("long"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihoods(table(spark, root, "documents"))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh one has the next label."""
    vectors = table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's sentencepiece ids, and the digest of the text that they decode to."""
    coded = coded_texts(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document alike, with corpus-wide counts of linked ids."""
    byte_tokenizer, piece_model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_tokens(table(spark, root, "documents"), byte_tokenizer, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
