"""Tests for SimHash fingerprints, near-duplicate edges and connected components."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm import simhash as simhash_module
from holdfast.llm.components import connected_components
from holdfast.llm.simhash import drop_near_duplicates, link_fingerprints, simhash
from tests.llm.support import edge_case_documents, read_fixture_rows, make_df
from tests.support import collect_sorted_rows

UINT64_MASK = 2**64 - 1


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & UINT64_MASK).bit_count()


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def test_near_duplicates_matches_all_pairs_comparison(spark, planted):
    docs = read_fixture_rows(planted, "documents")
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"]) for doc in docs
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    component_ids = find_connected_components(fingerprints, similar_pairs)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
        for n in sorted(fingerprints)
    ]
    assert collect_sorted_rows(jobs.near_duplicates(spark, planted)) == expected


def test_simhash_matches_reference_for_short_blank_and_long_texts(spark):
    texts = [row[1] for row in edge_case_documents()[:5]] + [
        "One",
        "one  TWO",
        "É é x y",
        "a a a a b",
    ]
    result = make_df(spark, enumerate(texts)).select("doc_id", simhash(F.col("text")))
    assert collect_sorted_rows(result) == [
        (n, to_signed_int64(compute_reference_simhash(text)))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_edges_match_fingerprint_pairs_within_hamming_radius(spark, radius):
    rng, fingerprints = Random(radius), set()
    for base in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(150))]:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints |= {
            to_signed_int64(base),
            to_signed_int64(base ^ sum(1 << bit for bit in flipped_bits)),
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df, radius))
    assert similar_pairs and {frozenset(edge) for edge in edges} == {
        frozenset(pair) for pair in similar_pairs
    }


def test_dense_cluster_is_connected_with_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df))
    assert set(find_connected_components(range(1024), edges).values()) == {0}
    assert len(edges) < 1024 * 175 / 4


def test_multi_pass_linking_matches_single_pass(spark, monkeypatch):
    fingerprints_df = spark.range(0, 3000, 7).toDF("fingerprint")
    single_pass_edges = collect_sorted_rows(link_fingerprints(fingerprints_df))
    monkeypatch.setattr(simhash_module, "_BALL_VARIANTS_PER_TASK", 5000)
    monkeypatch.setattr(simhash_module, "_TASKS_PER_PASS", 2)
    multi_pass_df = link_fingerprints(fingerprints_df)
    assert (
        multi_pass_df.inputFiles()
        and collect_sorted_rows(multi_pass_df) == single_pass_edges
    )


def test_connected_components_handles_long_chain_and_star_graph(
    spark, nothing_is_small
):
    chain = Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(100, 3000)),
        (7000, 7000),
    ]
    result = connected_components(
        spark.createDataFrame(edges * 2 + [(1, None)], "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 3000), 5000]
    ]
    assert collect_sorted_rows(result) == expected


def test_deduplicates_edge_case_rows_to_one_per_component(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (n,) for n in (None, -(2**63), 1, 2, 5, 7, 8)
    ]


def test_drop_near_duplicates_handles_empty_input(nothing):
    assert drop_near_duplicates(nothing).count() == 0
