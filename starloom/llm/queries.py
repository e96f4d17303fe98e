"""Named queries over a folder of corpus tables stored as Parquet; each takes ``(spark, data_dir)``.

Where texts or files are the real result of an operator, a query returns their
digests, which are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import alignment, byte_bpe, embeddings, packing, passages, phrases, pii, quality, secrets, simhash, urls, warc
from starloom.session import new_run_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "broken_rules")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), capacity=2048)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(_read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that an earlier document holds too."""
    return passages.repeated_passages(_read(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embeddings.near_duplicate_vectors(_read(spark, data_dir, "embeddings"), least_cosine=0.95)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    base = ("assign", "access", "hex")
    found = secrets.find_secrets(_read(spark, data_dir, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from web archives written for it."""
    files = warc.write_archives(_read(spark, data_dir, "pages"), new_run_dir(spark, "archives"))
    page = lambda urn: F.regexp_extract(urn, "^urn:page:(.*)$", 1).cast("bigint")
    return warc.read_archives(files, with_payload=False).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of what they decode to."""
    path = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = _read(spark, data_dir, "documents").select("doc_id", byte_bpe.encode_column(path)("text").alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode_column(path)("ids"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return urls.filter_urls(_read(spark, data_dir, "pages").select("page_id", "url"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    return alignment.align_tokenizers(_read(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in ten-word phrases of benchmark items, and whose items they are."""
    found = phrases.find_phrases(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "near_items")
