"""Test BM25 rankings against brute-force scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from marketloom.llm import postings, queries, queries_sql
from marketloom.llm.lexical_search import (
    Bm25Params,
    build_index,
    rank_documents,
    search,
)
from tests.comparing import assert_same_rows, rows

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_top_k(
    docs: list[tuple], items: list[tuple], k: int, params: Bm25Params = Bm25Params()
) -> list[tuple]:
    doc_tfs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if terms(text) and doc_id is not None
    ]
    n = len(doc_tfs)
    total_terms = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freq = Counter(term for _, tfs in doc_tfs for term in tfs)
    b = params.b_percent

    def score(tfs: Counter, query: list[bytes]) -> int:
        length_norm = params.k1_tenths * (100 - b + b * tfs.total() * n // total_terms)
        weights = (
            (
                math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq[term] + 1))),
                tfs[term],
            )
            for term in query
        )
        return sum(
            idf * (10**9 * tf // (1000 * tf + length_norm)) for idf, tf in weights if tf
        )

    rankings = (
        (i, sorted((-score(tfs, terms(text)), doc_id) for doc_id, tfs in doc_tfs)[:k])
        for i, text in items
    )
    return [
        (i, rank, doc_id, -neg_score)
        for i, top_k in rankings
        for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        if neg_score < 0
    ]


def zipf_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{int(400 ** rng.random())}" for _ in range(num_words))


def test_index_is_reusable_across_query_blocks_and_breaks_ties_by_lowest_id(
    corpus, frame
):
    rng = random.Random(0)
    texts = [zipf_text(rng, rng.randint(1, 60)) for _ in range(400)]
    docs = list(zip(rng.sample(range(-100, 900), 600), texts + [texts[0]] * 200))
    items = list(
        enumerate(
            [
                texts[0],
                "w1",
                "w399 unseen",
                *(zipf_text(rng, num_words) for num_words in range(1, 40)),
            ]
        )
    )
    index = build_index(corpus(docs), segment_bytes=40_000)
    assert index.segments.count() > 8
    assert rows(
        search(index, frame(items, ITEMS_SCHEMA), block_bytes=15_000)
    ) == brute_force_top_k(docs, items, 10)
    assert rows(
        search(index, frame(items, ITEMS_SCHEMA), 1, Bm25Params(20, 100))
    ) == brute_force_top_k(docs, items, 1, Bm25Params(20, 100))


def test_handles_edge_case_rows(corpus, frame):
    long_text = "z " * 500_000 + "B"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "É, a_B-c9"),
        (5, "é a"),
        (5, "é a"),
        (None, "é"),
        (6, long_text),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "é É b B"),
        (3, "é É b B"),
        (4, "c9"),
        (4, "z"),
        (None, "A"),
        (5, "absent"),
    ]
    result_df = rank_documents(
        corpus(docs),
        frame(items, ITEMS_SCHEMA).selectExpr("*", "1 AS term", "1 AS doc_id"),
    )
    assert rows(result_df) == brute_force_top_k(
        docs, [(None, "a"), (3, "é É b b"), (4, "c9 z")], 10
    )


def test_empty_corpus_or_queries_return_no_rows(corpus, frame):
    assert rank_documents(corpus([]), frame([(1, "a")], ITEMS_SCHEMA)).isEmpty()
    assert rank_documents(corpus([(1, "a")]), frame([], ITEMS_SCHEMA)).isEmpty()


def test_length_normalisation_avoids_int64_overflow():
    assert Bm25Params().dampings(
        [10**7], documents=10**11, terms=10**14
    ).tolist() == [8 * (25 + 750_000)]


@pytest.mark.parametrize("seed", range(5))
def test_pruning_skips_most_postings_and_returns_exact_top_k(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    densities = np.array([0.9, 0.8, 0.5, 0.2, 0.02, 0.01, 0.01, 0.001, 0])
    impacts = rng.integers(1, 9, (9, 20_000)) * (
        rng.random((9, 20_000)) < densities[:, None]
    )
    weights = (-100 * np.log(densities + 1e-4)).astype(np.int64)
    doc_ids = rng.permutation(20_000)
    segment = postings.Segment(
        doc_ids, (impacts > 0).sum(axis=1), impacts.nonzero()[1], impacts[impacts > 0]
    )
    scanned = []
    advance = postings.PostingCursor.advance
    monkeypatch.setattr(
        postings.PostingCursor,
        "advance",
        lambda *args: scanned.append(advance(*args)) or scanned[-1],
    )

    segment.search(np.arange(9), weights, top_k := postings.TopKDocuments(10))
    assert (
        list(zip(-top_k.scores, top_k.doc_ids))
        == sorted(zip(-weights @ impacts, doc_ids))[:10]
    )
    assert sum(len(docs) for docs, _ in scanned) < 0.1 * np.count_nonzero(impacts)


def test_query_matches_reference_sql(spark, small_market):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_market}/{name}.parquet").create_view(name)
    expected = connection.sql(queries_sql.CLOSEST_DOCUMENTS).to_arrow_table()
    assert_same_rows(
        queries.closest_documents(spark, small_market).toArrow(), expected, 2
    )
