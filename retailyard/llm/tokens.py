"""Token lengths of documents, and an exact histogram that answers length questions.

Vocabulary files stay outside the library: ``vocabulary`` is the path of a rank file
(one base64 token and its rank per line), by default ``byte_bpe_50k.tiktoken`` in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.texts import on_text, read
from retailyard.operators.ranking import blocked_running_sum
from retailyard.workspace import ensure_checkpoint_dir

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT = WORDS + r"|\s+(?!\S)|\s+"
#: Cuts a text without two white-space characters in a row as SPLIT does, and is faster.
SINGLE_SPACE_SPLIT = WORDS + r"|\s"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def length_counter(vocabulary: str) -> Callable[[str], int]:
    """A function that returns a text's number of tokens."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    exact, fast = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("exact", SPLIT), ("fast", SINGLE_SPACE_SPLIT))
    )
    gap = re.compile(r"\s\s")
    return lambda text: len((exact if gap.search(text) else fast).encode_ordinary(text))


def token_lengths(docs: DataFrame, vocabulary: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_tokens) of every row, and the columns to ``keep``; null and empty texts have 0 tokens."""
    path = vocabulary or vocabulary_path()

    def make() -> Callable[[str], tuple[int]]:
        count = length_counter(path)
        return lambda text: (count(text),)

    return docs.select("doc_id", *keep, on_text(make, "n_tokens long").alias("t")).select("doc_id", "t.n_tokens", *keep)


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, with what a context limit of that length means.

    - ``documents``, ``tokens``: of exactly this length
    - ``documents_from``, ``tokens_from``: suffix sums, over this length and longer
    - ``truncated_tokens``: what is left of all documents if each is cut at this length
    - ``quantile``: the share of documents that are no longer than this

    Null lengths are left out; an empty table gives an empty histogram.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    counts = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("length"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("down", -F.col("length"))
        .checkpoint()  # read three times below; the texts are encoded once
    )
    sums = blocked_running_sum(
        counts, [], "down", {"documents": "documents_from", "tokens": "tokens_from"}, block=4096
    )
    total = counts.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    longer = F.col("documents_from") - F.col("documents")
    return sums.join(F.broadcast(total)).select(  # one row of totals
        "length", "documents", "tokens", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
        (1 - longer / F.col("all_documents")).alias("quantile"),
    )


def at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents, tokens, documents over the limit, tokens left when cut."""
    cut = F.least("length", F.lit(limit)) * F.col("documents")
    return histogram.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("length") > limit, F.col("documents"))), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(cut), F.lit(0)).alias("truncated_tokens"),
    )


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token-length histogram of all documents."""
    return length_histogram(token_lengths(read(spark, data_dir, "documents")))
