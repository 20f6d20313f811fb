"""Near-duplicate embeddings: rotated binary codes, a multi-index Hamming search, then cosines.

Iterative quantisation learns a rotation that keeps the signs of the centred vectors close to
the vectors themselves, so that codes differ in few bits exactly where vectors are close. Codes
are cut into five parts. Two codes that differ in at most nine bits have a part that differs in at
most one; looking up each part and its one-bit neighbours finds them all. What the codes don't
rule out is compared by the cosine of the original vectors.

The more vectors share a label, the more of them share a part by chance. Large labels are therefore
searched by wider parts, which overlap and are as many as it takes to miss no more near pairs. The work
per vector then grows far more slowly than their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.llm.components import connected_components
from tixforest.session import ensure_checkpoint_dir

MIN_COSINE = 0.93
TRAINING_VECTORS = 5000
ROUNDS = 30
PARTS = 5
# Codes of vectors 21.6 degrees apart (cosine 0.93) differ in 12% of 64 bits: 7.7 on average, and in
# more than 20 bits for one pair in 100,000.
MAX_BITS = 20
# Share of pairs at the least cosine that wider parts may miss, as many as five parts do.
MAX_MISSED = 0.02

_COPIES = ["label", "vector"]


def link_similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                         training_vectors: int = TRAINING_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding, label``.

    Rows are linked when their labels are equal and the cosine of their vectors, in double
    precision, is at least ``min_cosine``. ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest id reachable. Null labels, and vectors that are null, empty,
    zero or hold a null or non-finite number, link with nothing. The rotation is fitted to at most
    ``training_vectors`` vectors; every vector is searched. Rows with equal label and vector are
    searched once and counted each. Vectors of different lengths don't link. Ids must be
    unique.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy(*_COPIES).agg(
        F.min("vec_id").alias("id"), F.count("vec_id").alias("copies")
    ).checkpoint()
    lengths = [r.n for r in distinct.select(F.size("vector").alias("n")).distinct().collect()]
    if len(lengths) > 1:
        length = F.coalesce(F.size("embedding"), F.lit(-1))
        parts = [vectors.where(length == n) for n in sorted(lengths)] + [vectors.where(~length.isin(lengths))]
        return reduce(DataFrame.union, [link_similar_vectors(p, min_cosine, training_vectors) for p in parts])
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(training_vectors).select("vector").collect()
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    mean, rotation = fit_rotation(np.array([row.vector for row in sample]))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = binary_codes(_matrix(batch.column("vector")), mean, rotation)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes)], ["id", "label", "code"])

    bits = rotation.shape[1]
    label_type = dict(distinct.dtypes)["label"]
    codes = distinct.select("id", "label", "vector").mapInArrow(coded, f"id long, label {label_type}, code long").checkpoint()
    largest = codes.groupBy("label").count().agg(F.max("count")).first()[0]
    pairs = _candidates(codes, code_parts(bits, largest)).join(distinct.select(F.col("id").alias("a"), F.col("vector").alias("of_a"), F.col("copies").alias("copies_a")), "a")
    pairs = pairs.join(distinct.select(F.col("id").alias("b"), F.col("vector").alias("of_b"), F.col("copies").alias("copies_b")), "b")
    links = pairs.mapInArrow(
        lambda batches: _similar(batches, min_cosine), "a long, b long, copies_a long, copies_b long"
    ).checkpoint()
    partners = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a"))
    partners = partners.groupBy("id").agg(F.sum("n").alias("others"))
    components = connected_components(links).withColumnRenamed("node", "id")
    found = distinct.join(partners, "id", "left").join(components, "id", "left").select(
        *_COPIES,
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.withColumn("label", F.when(usable, F.col("label"))).join(found, _COPIES, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def fit_rotation(sample: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of iterative quantisation: principal axes, then rotated so that the
    projected vectors come close to their signs."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((sample - mean).T, ddof=0).reshape(len(mean), -1))
    axes = axes[:, ::-1][:, :bits]
    projected = (sample - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def binary_codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The signs of up to 64 rotated coordinates as the bits of an integer."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = ((vectors - mean) @ rotation >= 0).astype(np.uint64)
    return (signs << np.arange(signs.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def code_parts(bits: int, vectors: int) -> list[list[int]]:
    """The bits of each part by which codes are looked up, for labels of up to ``vectors`` vectors.

    Five parts that make up the code, or any number of wider ones drawn at random: whichever has the
    fewest lookups and chance finds per vector.
    """
    edges = [bits * i // PARTS for i in range(PARTS + 1)]
    best = [list(range(a, b)) for a, b in zip(edges, edges[1:])]
    least = sum((1 + len(part)) * (1 + vectors / 2 ** len(part)) for part in best)
    apart = math.acos(MIN_COSINE) / math.pi
    errors = np.arange(bits + 1)
    likely = np.array([math.comb(bits, n) * apart**n * (1 - apart) ** (bits - n) for n in errors])
    rng = np.random.default_rng(11)
    for width in range(len(best[-1]) + 1, bits // 2 + 1):
        # Chance that a part has two errors or more, by the number of errors in the code.
        missed = np.array([
            1 - (math.comb(bits - width, n) + (width * math.comb(bits - width, n - 1) if n else 0)) / math.comb(bits, n)
            for n in errors
        ])
        lookups = (1 + width) * (1 + vectors / 2**width)
        count = 1
        while count * lookups < least and likely @ missed**count > MAX_MISSED:
            count += 1
        if count * lookups < least:
            best, least = [rng.choice(bits, width, replace=False).tolist() for _ in range(count)], count * lookups
    return best


def _candidates(codes: DataFrame, parts: list[list[int]]) -> DataFrame:
    """Pairs ``a < b`` of equal label with near codes, each found in exactly one part."""
    signed = [_signed(sum(1 << bit for bit in part)) for part in parts]

    def lookups(side: str, flips: list[list[int]]) -> DataFrame:
        """Each code once for every part and each of the part's flips; ``key`` is the flipped part."""
        entries = [
            F.struct(F.lit(i).alias("part"), F.lit(mask).cast("long").alias("mask"), F.lit(own).cast("array<long>").alias("flips"))
            for i, (mask, own) in enumerate(zip(signed, flips, strict=True))
        ]
        dealt = codes.select("label", F.col("id").alias(side), F.col("code").alias(f"code_{side}"), F.inline(F.array(*entries)))
        dealt = dealt.withColumn("flip", F.explode("flips"))
        key = F.col(f"code_{side}").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip"))
        return dealt.select("label", side, f"code_{side}", "part", key.alias("key"))

    held = lookups("b", [[0]] * len(parts))
    asked = lookups("a", [[0, *(_signed(1 << bit) for bit in part)] for part in parts])
    apart = F.col("code_a").bitwiseXOR(F.col("code_b"))
    first = F.coalesce(*[F.when(F.bit_count(apart.bitwiseAND(F.lit(m))) <= 1, F.lit(i)) for i, m in enumerate(signed)])
    near = (F.col("a") < F.col("b")) & (F.bit_count(apart) <= MAX_BITS) & (first == F.col("part"))
    return asked.join(held, ["label", "part", "key"]).where(near).select("a", "b")


def _signed(bits: int) -> int:
    """A 64-bit pattern as the signed number that Spark stores."""
    return bits - (1 << 64) if bits >> 63 else bits


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, without nulls, as rows."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _similar(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        a, b = _matrix(batch.column("of_a")), _matrix(batch.column("of_b"))
        cosine = (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        names = ["a", "b", "copies_a", "copies_b"]
        yield batch.select(names).filter(pa.array(cosine >= min_cosine))
