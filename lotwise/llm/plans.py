"""The corpus operators as queries over a folder of tables.

Each function takes (spark, folder) and applies one operator to its whole table,
then derives short digest columns (counts, hashes) from the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate,
    jaccard_join,
    main_text,
    pair_bpe,
    passages,
    quality,
    secret_scan,
    token_files,
    warc,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a hash of the pattern spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    return found.select(
        "doc_id", *(_count(spans, kind) for kind in secret_scan.KINDS[:3]),
        F.sha2(_joined(F.filter(spans, lambda s: s.kind != "literal")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of every document and whether the rules and the classifier keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.score(docs, quality.fit(docs, table(spark, folder, "labels"))).drop("text")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into seekable token files, read them back and digest the ids."""
    files = token_files.write_token_files(table(spark, folder, "documents"),
                                          tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word vocabulary, decode it again and digest both."""
    rules = tokenizer("word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = pair_bpe.encode(docs, rules, decoded="text")
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    return warc.read_archives(warc.write_archives(table(spark, folder, "pages")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and its place."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share, with the document that has the first copy."""
    return passages.repeated_passages(table(spark, folder, "documents"))
