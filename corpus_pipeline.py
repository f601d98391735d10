"""A training corpus from raw documents, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.language import UNDETERMINED, language_vectors, predicted_language
from retailyard.llm.leaks import benchmark_leaks
from retailyard.llm.packing import pack
from retailyard.llm.personal_data import learn_trees, redacted
from retailyard.llm.simhash import near_duplicates
from retailyard.llm.texts import read
from retailyard.llm.tokens import token_lengths
from retailyard.workspace import new_output_dir


def _whole(docs: DataFrame) -> Column:
    """All columns of the documents as one, ``doc``, so that no name can clash with others."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def _unpacked(rows: DataFrame, **changed: Column) -> DataFrame:
    """The documents in the column ``doc``, with some of their columns changed."""
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in rows.select("doc.*").columns])


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in the language where it is missing (``und`` if none is known).

    Null and empty texts have no letter. Repeated rows and all other columns stay as they are.
    """
    guess = predicted_language(*language_vectors(docs))
    kept = docs.where(F.col("text").rlike(r"\p{L}"))
    kept = kept.select(_whole(docs), guess["lang_pred"].alias("found"))
    return _unpacked(kept, lang=F.coalesce("doc.lang", "found"))


def with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(key, doc): each row under a key of its own, as ids may repeat or be missing.

    They are written, since keys given while reading could differ the next time.
    """
    path = new_output_dir(spark, "corpus/keys")
    docs.select(F.monotonically_increasing_id().alias("key"), _whole(docs)).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: one with the smallest id, if any has an id.

    Texts without words, null ones included, are one group. Repeated rows count as duplicates.
    """
    keyed = with_keys(spark, docs)
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"), shingle_words=3)
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), F.col("key").alias("key"))
    ranked = keyed.select("key", order.alias("order")).join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
    first = ranked.groupBy("component_id").agg(F.min("order").alias("first")).select("first.key")
    extra = keyed.select("key").join(first, "key", "left_anti")
    return _unpacked(keyed.join(extra, "key", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none; repeated rows share their fate."""
    keyed = with_keys(spark, docs)
    texts = keyed.select(F.col("key").alias("doc_id"), "doc.text")
    leaks = benchmark_leaks(texts, read(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("key")).distinct()
    return _unpacked(keyed.join(leaks, "key", "left_anti"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text. Null texts and all other columns stay."""
    clean = docs.withColumn("text", redacted(*learn_trees(docs)))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into padded training batches of one language each; rows without an id or text are dealt too."""
    known = docs.withColumn("lang", F.coalesce("lang", F.lit(UNDETERMINED)))
    return pack(token_lengths(known, keep=("lang",)), apart=("lang",))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
