"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most three bits are found without comparing
pairs: each emits the fingerprints close to it, and both emit a common one. Only
odd values (an odd number of set bits) serve as meeting points. An even
fingerprint emits the 64 values at distance 1; an odd one emits itself and the
2,016 values at distance 2. Any two fingerprints at distance 1, 2 or 3 then meet,
and all that meet at a value are within three bits of one that lies at distance 0
or 1 from it, so linking them to that one gives the exact groups. A meeting point
has at most 2,081 distinct fingerprints around it, so no group of copies, however
large, makes a hot key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.components import connected_components
from retailyard.llm.texts import on_text, read
from retailyard.workspace import ensure_checkpoint_dir

MAX_DISTANCE = 3
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


ONE_BIT = [_signed(1 << i) for i in range(64)]
NONE_OR_TWO_BITS = [0] + [_signed(1 << i | 1 << j) for i, j in combinations(range(64), 2)]


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of the text's word shingles, repeats included.

    A bit is set if it is set in over half the shingle hashes. Words are split at
    ASCII white space after lower-casing A-Z; a text with fewer words than a shingle
    is one shingle, a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(flat[s:e], seed) for s, e in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > n, bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""
    scan = on_text(lambda: lambda text: (fingerprint(text, shingle_words),), "fingerprint long")
    return docs.select("doc_id", scan.alias("s")).select("doc_id", "s.fingerprint")


def _odd(bits: Column) -> Column:
    return F.bit_count(bits) % 2 == 1


def _partnered(distinct: DataFrame, parts: list[int], differing: int) -> DataFrame:
    """The fingerprints that differ from another one in at most ``differing`` (1 or 2) bits of some part.

    ``parts`` are masks of the compared bits. For two bits, both fingerprints emit the
    part with each single bit flipped and unflipped; for one bit, it is enough that
    odd parts emit themselves and even ones their flips.
    """
    def emitted(part: int) -> Column:
        kept = F.col("fingerprint").bitwiseAND(F.lit(_signed(part)))
        flips = [_signed(1 << i) for i in range(64) if part >> i & 1]
        flip = F.lit([0, *flips]) if differing == 2 else F.when(_odd(kept), F.lit([0])).otherwise(F.lit(flips))
        return F.struct(F.lit(_signed(part)).alias("part"), kept.alias("kept"), flip.cast("array<bigint>").alias("flips"))

    keys = (
        distinct.select("fingerprint", F.explode(F.array(*map(emitted, parts))).alias("e"))
        .select("fingerprint", "e.part", "e.kept", F.explode("e.flips").alias("flip"))
        .select("fingerprint", "part", F.col("kept").bitwiseXOR(F.col("flip")).alias("variant"))
    )
    shared = keys.groupBy("part", "variant").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    found = keys.join(shared.where("a != b"), ["part", "variant"], "left_semi").select("fingerprint").distinct()
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(tasks, "fingerprint").checkpoint()


def _with_partner(distinct: DataFrame) -> DataFrame:
    """A small superset of the fingerprints that have another one within three bits.

    Of two halves, one has at most one of the three bits; of four quarters, leaving
    out the right one leaves at most two. So what these tests leave out has no
    partner, and only the rest needs the large balls. The first test is cheap, the
    second stays selective for billions of fingerprints.
    """
    half, quarter, full = (1 << 32) - 1, (1 << 16) - 1, (1 << 64) - 1
    near = _partnered(distinct, [half, half << 32], 1)
    return _partnered(near, [full ^ (quarter << at) for at in range(0, 64, 16)], 2)


def near_links(distinct: DataFrame) -> DataFrame:
    """(fingerprint, centre) links whose components join all distinct fingerprints within three bits.

    Each meeting point links what it gathers to one centre, so a group of n
    fingerprints gives links in proportion to n, not to its pairs.
    """
    masks = F.when(_odd(F.col("fingerprint")), F.lit(NONE_OR_TWO_BITS)).otherwise(F.lit(ONE_BIT))
    balls = (
        _with_partner(distinct)
        .select("fingerprint", F.explode(masks).alias("mask"))
        .select(
            F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
            "fingerprint",
            F.when(F.bit_count("mask") < 2, F.col("fingerprint")).alias("close"),
        )
    )
    centres = balls.groupBy("variant").agg(
        F.min("close").alias("centre"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    shared = centres.where("a != b and centre is not null").select("variant", "centre")
    return (
        balls.join(shared, "variant")
        .where((F.col("fingerprint") != F.col("centre"))
               & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre"))) <= MAX_DISTANCE))
        .select("fingerprint", "centre")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents linked, directly or
    through others, by fingerprints that differ in at most three bits.

    ``component_id`` is the smallest doc_id of the group. Null and blank texts share
    fingerprint zero and are linked like any other. Repeated rows give repeated
    results; a row without doc_id gets its group's id, null if no member has one.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint")), "fingerprint", "centre")
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
