"""Tests for exact BM25 search, compared with a brute-force reference."""

import re
from collections import Counter
from math import log
from random import Random

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm import search as search_module
from holdfast.llm.search import build_index, open_index, search
from holdfast.llm.wand import TopKSearcher, Segment, build_postings
from tests.llm.support import (
    edge_case_documents,
    generate_text,
    read_fixture_rows,
    make_df,
)
from tests.support import collect_sorted_rows


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"\w+", (text or "").lower()))

    term_freqs = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    idf = {
        term: log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    results = []
    for query_id, text in queries:
        query_tf, scores = count_terms(text), []
        for doc_id, tf in term_freqs:
            norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            shared_terms = query_tf.keys() & tf.keys()
            score = sum(
                query_tf[t] * idf[t] * tf[t] * 2.2 / (tf[t] + norm)
                for t in shared_terms
            )
            scores += [(-round(score, 6), doc_id)] if shared_terms else []
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, n, pytest.approx(-neg_score, abs=2e-6))
            for rank, (neg_score, n) in top_k
        ]
    return results


def test_similar_documents_matches_brute_force(spark, small):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_fixture_rows(small, "documents")
    )
    queries = [doc for doc in docs if doc[0] % 20 == 0]
    assert collect_sorted_rows(
        jobs.similar_documents(spark, small)
    ) == brute_force_search(docs, queries, 10)


def test_search_handles_many_shards_small_blocks_and_tied_scores(
    spark, nothing_is_small, monkeypatch, out_dir
):
    monkeypatch.setattr(search_module, "_LISTS_PER_MERGE", 4)
    monkeypatch.setattr(search_module, "_CELLS_PER_SHARD", 80_000)
    rng = Random(0)
    duplicate_text = generate_text(rng, 30)
    docs = [
        (n, generate_text(rng, rng.randint(1, 80)) if n % 3 else duplicate_text)
        for n in range(900)
    ]
    queries = [(n, generate_text(rng, rng.randint(1, 6))) for n in range(60)] + [
        (60, duplicate_text)
    ]
    build_index(make_df(spark, docs).repartition(5), block_documents=8, folder=out_dir)
    index = open_index(spark, out_dir)
    assert index.documents == 900 and index.block_count > 100
    assert collect_sorted_rows(
        search(index, make_df(spark, queries), k=5)
    ) == brute_force_search(docs, queries, 5)


def test_prunes_blocks_and_documents_with_upper_bound_below_threshold():
    def make_segment(docs: dict[int, dict[int, float]]) -> Segment:
        terms = [np.array([*doc]) for doc in docs.values()]
        weights = [np.array([*doc.values()]) for doc in docs.values()]
        return Segment([build_postings([*docs], terms, weights)])

    searcher = TopKSearcher(
        build_postings([0], [np.array([1, 2])], [np.array([1.0, 2.0])]), k=1
    )
    assert searcher.visit(make_segment({9: {1: 1.0, 2: 1.0}})) == (1, 1)
    assert searcher.visit(make_segment({8: {1: 2.9}, 7: {3: 9.0}})) == (0, 0)
    assert searcher.visit(make_segment({4: {1: 2.0}, 5: {2: 1.0}})) == (1, 0)
    assert searcher.visit(make_segment({6: {2: 1.5}, 3: {1: 0.5}})) == (1, 1)
    assert (searcher.doc_ids.tolist(), searcher.scores.tolist()) == ([[6]], [[3.0]])

    seeded_searcher = TopKSearcher(
        build_postings([0], [np.array([1])], [np.array([1.0])]), k=1, floors=3.0
    )
    assert [
        seeded_searcher.visit(make_segment({1: {1: weight}})) for weight in (2.9, 3.0)
    ] == [(0, 0), (1, 1)]


def test_search_handles_edge_case_documents_and_queries(odd):
    docs = [
        (doc_id, text)
        for doc_id, text, *_ in edge_case_documents()
        if doc_id is not None
    ]
    result = search(
        build_index(odd, cluster_by=["lang"]), odd, k=3, cluster_by=["lang"]
    )
    assert collect_sorted_rows(result) == brute_force_search(
        docs, sorted(dict(docs).items()), 3
    )


def test_search_returns_empty_without_documents_terms_or_queries(spark, nothing):
    non_empty_df = make_df(spark, [(1, "some words")])
    for docs, queries in (
        (nothing, non_empty_df),
        (make_df(spark, [(1, "?!")]), non_empty_df),
        (non_empty_df, nothing),
    ):
        assert search(build_index(docs), queries).collect() == []


def test_full_document_queries_need_few_exact_score_evaluations():
    rng = Random(0)
    terms = [
        np.unique([int(2000 ** rng.random()) for _ in range(200)]) for _ in range(600)
    ]
    impacts = [
        np.array([rng.uniform(0.2, 2.2) for _ in term_ids]) for term_ids in terms
    ]
    blocks = [slice(start, start + 200) for start in range(0, 600, 200)]
    segment = Segment(
        [
            build_postings(range(600)[block], terms[block], impacts[block])
            for block in blocks
        ]
    )
    searcher = TopKSearcher(build_postings(range(20), terms[:20], impacts[:20]), k=5)
    _, pivot_count = searcher.visit(segment)
    assert pivot_count < 2 * searcher.scores.size

    matrix = np.zeros((600, 2000))
    for row, term_ids, weights in zip(matrix, terms, impacts):
        row[term_ids] = weights
    assert (searcher.doc_ids == np.argsort(-matrix[:20] @ matrix.T)[:, :5]).all()


@pytest.mark.parametrize("others", [0, 3000])
def test_ranking_preserves_score_differences_below_float32_precision(others):
    terms = [np.array([1])] * 50 + [np.array([2])] * others
    impacts = [np.array([1 + n * 1e-9]) for n in range(len(terms))]
    query = build_postings([0], [np.array([1])], [np.array([5000.0])])
    searcher = TopKSearcher(query, k=2, floors=5000.00024)
    searcher.visit(Segment([build_postings(range(len(terms)), terms, impacts)]))
    assert searcher.doc_ids.tolist() == [[49, 48]]
    assert searcher.scores.tolist() == [[5000.000245, 5000.00024]]


def test_three_round_search_over_mixed_clusters_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search_module, "_BLOCKS_WORTH_A_WAVE", 1)
    rng = Random(1)
    docs = [
        (n, generate_text(rng, rng.randint(1, 60)), f"lang{n % 3}") for n in range(600)
    ]
    index = build_index(make_df(spark, docs), cluster_by=["lang"], block_documents=2)
    sizes = [
        round_df.count()
        for round_df in search_module._split_into_rounds(
            index.blocks, index.block_count
        )
    ]
    assert (
        len(sizes) == 3 and sizes == sorted(sizes) and sum(sizes) == index.block_count
    )
    texts = [doc[:2] for doc in docs]
    result = search(index, make_df(spark, docs[:30]), k=4)
    assert collect_sorted_rows(result) == brute_force_search(texts, texts[:30], 4)


@pytest.mark.parametrize("outlier", [1.0, 400.0])
def test_rarely_queried_posting_lists_skip_matrix_multiplication(outlier, monkeypatch):
    rng = np.random.default_rng(0)
    idf = rng.uniform(0.5, 4, 900)
    impacts = rng.uniform(0.2, 2.2, (600, 900)) * (rng.random((600, 900)) < 0.2)
    impacts[0], impacts[1, 5] = 2.2, outlier
    query_weights = idf * rng.poisson(0.02, (150, 900))
    query_weights[:, 0], query_weights[0] = idf[0], 2 * idf

    def to_postings(matrix: np.ndarray, ids: range):
        terms = [np.flatnonzero(matrix[n]) for n in ids]
        return build_postings(
            ids, terms, [matrix[n, term_ids] for n, term_ids in zip(ids, terms)]
        )

    blocks = [
        to_postings(impacts, range(start, start + 200)) for start in (0, 200, 400)
    ]
    segment = Segment(blocks, dict(enumerate(idf)))
    multiplied_rows = []
    original_products = segment.frequent.products

    def products_spy(rows: np.ndarray, *args: np.ndarray):
        multiplied_rows.extend(rows)
        return original_products(rows, *args)

    monkeypatch.setattr(segment.frequent, "products", products_spy)
    searcher = TopKSearcher(to_postings(query_weights, range(150)), k=5)
    searcher.visit(segment)
    assert multiplied_rows == [segment.rows[0]]
    assert (searcher.doc_ids == np.argsort(-query_weights @ impacts.T)[:, :5]).all()
