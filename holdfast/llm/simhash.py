"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within the Hamming radius exactly when they share a variant within half that
radius of each. Every distinct fingerprint is expanded into its variants, which serve as join keys.
"""

from collections.abc import Iterable
from itertools import combinations, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import release_memory, chunk_text, iter_utf8_bytes
from holdfast.llm.components import connected_components
from holdfast.llm.documents import ROW_KEY, apply_dedup_decisions, row_key, row_sort_key
from holdfast.operators.lookup import lookup_join
from holdfast.operators.reshaping import union_all
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import stage

BITS = 64
HASH_SEED = 42

# Limit the per-task hash table size in the variant join, and the size of each shuffle.
_BALL_VARIANTS_PER_TASK = 2_000_000
_TASKS_PER_PASS = 20_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle; null or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text_bytes, shingle_words)
            for text_bytes in iter_utf8_bytes(texts)
        ]
        release_memory()
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text)


def link_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return distinct ``(fingerprint, hub)`` edges that connect all pairs within ``radius`` bits.

    Each input ``fingerprint`` must be unique. A variant's hub is the smallest fingerprint whose
    Hamming ball contains it. All fingerprints that emit the variant are within the radius of the
    hub and link only to it, so a hot variant yields a linear rather than quadratic number of edges.
    If there are too many variants for one shuffle, they are split by hash over multiple passes.
    """
    half_radius = radius // 2
    masks = [mask for bits in range(half_radius + 1) for mask in _bit_masks(bits)]
    ball_mask_indices = range(len(masks))
    masks += _bit_masks(half_radius + 1) if radius % 2 else []
    required_tasks = max(
        1, ceil(fingerprints.count() * len(ball_mask_indices) / _BALL_VARIANTS_PER_TASK)
    )
    num_passes = ceil(required_tasks / _TASKS_PER_PASS)
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, ceil(required_tasks / num_passes))

    # Shuffle each variant as a fingerprint and a mask index, which compresses well.
    mask = F.get(F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})"), "mask_no")
    variant = F.col("fingerprint").bitwiseXOR(mask)
    partitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )

    def explode_variants(mask_indices: range, pass_idx: int) -> DataFrame:
        mask_idx = F.explode(
            F.sequence(F.lit(mask_indices[0]), F.lit(mask_indices[-1]))
        )
        in_pass = F.lit(num_passes == 1) | (
            F.pmod(F.xxhash64(variant), num_passes) == pass_idx
        )
        return partitioned.withColumn("mask_no", mask_idx).where(in_pass)

    def find_edges(pass_idx: int) -> DataFrame:
        probes = ball = explode_variants(ball_mask_indices, pass_idx)
        if radius % 2:
            # An odd distance requires one side to flip an extra bit. One of the two has ones in most
            # of the differing positions, so only the extra variants that just clear bits are needed.
            extra_variants = explode_variants(
                range(len(ball_mask_indices), len(masks)), pass_idx
            )
            probes = ball.union(
                extra_variants.where(F.bitwise_not("fingerprint").bitwiseAND(mask) == 0)
            )
        hubs = (
            ball.repartition(num_partitions, variant)
            .groupBy(variant.alias("variant"))
            .agg(F.min("fingerprint").alias("hub"))
        )
        candidates = probes.repartition(num_partitions, variant).join(
            hubs.hint("shuffle_hash"), variant == F.col("variant")
        )
        distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
        return candidates.where(distance.between(1, radius)).select(
            "fingerprint", "hub"
        )

    staged_edges = (stage(find_edges(pass_idx)) for pass_idx in range(1, num_passes))
    return union_all([*staged_edges, find_edges(0)]).distinct()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` per row.

    Documents are linked when their fingerprints differ in at most ``radius`` bits. Each connected
    component is identified by its smallest id, and that document is kept.

    Null and blank texts have fingerprint zero and link normally; long texts are not truncated. A
    null id is kept only if no member has an id. Duplicate rows get the same result. Empty input
    returns no rows, and other columns are ignored.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprinted = stage(repartition_if_small(docs).select(*row_key(), fingerprint))
    # Deduplicate by fingerprint so that a repeated text emits its variants only once.
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min(row_sort_key()).alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, radius)).toDF(
        "fingerprint", "root"
    )

    with_root = lookup_join(distinct, roots, ["fingerprint"], "left")
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = with_root.groupBy("root").agg(F.min("first").alias("first"))
    components = stage(
        lookup_join(with_root.drop("first"), representatives, ["root"]).drop("root")
    )
    return lookup_join(fingerprinted, components, ["fingerprint"]).select(
        *ROW_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (row_sort_key() == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per component, preserving all columns. See ``find_near_duplicates``."""
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )


def _bit_masks(num_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_bits`` bits set."""
    bit_values = [1 << position for position in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return [sum(combination) for combination in combinations(bit_values, num_bits)]


def _fingerprint(text: bytes, width: int) -> int:
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in chunk_text(text):
        words = words[max(0, len(words) - width + 1) :] + chunk.lower().split()
        if len(words) >= width:
            bit_counts += _count_set_bits(
                map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            )
            num_shingles += len(words) - width + 1
    if words and not num_shingles:
        bit_counts = _count_set_bits([b" ".join(words)])
        num_shingles = 1
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _count_set_bits(shingles: Iterable[bytes]) -> np.ndarray:
    """For each bit position, count the shingle hashes that have it set."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
    return bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
