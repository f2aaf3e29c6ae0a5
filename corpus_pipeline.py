"""Documents to training tokens in five stages.

Each stage takes (spark, docs, folder), works on all that the one before it kept and
returns a DataFrame. ``run`` writes every stage as Parquet and reads it back for the
next, so a lost executor never repeats earlier stages. The first four stages return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontaminate, jaccard_join, pair_bpe, quality, secret_scan
from lotwise.llm.plans import table, tokenizer
from lotwise.workspace import write_stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules or the classifier reject."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    return quality.score(docs, model).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Each row counts by itself, also if it repeats an id or has none; a row without an
    id is kept only if no other of its group has one.
    """
    # the key is stored, as a repeated task could number its rows differently
    keyed = write_stage(spark, docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = jaccard_join.near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"))
    rows = groups.select(F.col("doc_id").alias("__row"), "component_id")
    # a group of one keeps its row; only the others need a choice
    several = rows.where("__row != component_id").select("component_id").distinct()
    ranked = (rows.join(several, "component_id").join(keyed.select("__row", "doc_id"), "__row")
              .withColumn("rank", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")))
    kept = ranked.groupBy("component_id").agg(F.min("rank")["__row"].alias("kept"))
    gone = ranked.join(kept, "component_id").where("__row != kept").select("__row")
    return keyed.join(gone, "__row", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.remove_leaks(docs, table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a marker; no document goes."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as unsigned 32-bit bytes, with their number."""
    found = pair_bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer("word_bpe_49k.json"))
    return found.select("doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; the result holds the token ids."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = write_stage(spark, stage(spark, docs, folder))
    return docs
