"""Test exact deduplication against the reference SQL and on edge-case rows."""

import hashlib
import random

import duckdb
import pytest

from marketloom.llm import exact_dedup, queries, queries_sql
from marketloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows, rows

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    *[(1, "Same"), (2, "sAME"), (2, "sAME"), (None, "same"), (3, None), (4, "")],
    *[
        (5, "Éa"),
        (6, "éa"),
        (7, "ÉA"),
        (8, f"{LONG_TEXT}a"),
        (9, f"{LONG_TEXT}b"),
        (None, "alone"),
    ],
]


def test_query_matches_reference_sql(spark, small_market):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_market}/documents.parquet'"
    )
    expected = connection.sql(queries_sql.EXACT_COPIES).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, small_market).toArrow(), expected, 1)


def test_groups_match_brute_force(corpus):
    rng = random.Random(0)
    texts = [
        "same first bytes " * (i % 2)
        + "".join(rng.choices("aAéÉ ", k=rng.randrange(5)))
        for i in range(500)
    ]
    normalized = [text.encode().lower() for text in texts]
    groups = [
        [j for j, other in enumerate(normalized) if other == text]
        for text in normalized
    ]
    assert rows(find_exact_duplicates(corpus(enumerate(texts)), "largest")) == [
        (
            i,
            group[-1],
            len(group),
            i == group[-1],
            hashlib.sha256(normalized[i]).hexdigest(),
        )
        for i, group in enumerate(groups)
    ]


def test_groups_edge_case_rows_and_keeps_one_per_group(corpus):
    actual = rows(find_exact_duplicates(corpus(EDGE_CASE_ROWS)))
    assert [row[:4] for row in actual] == [
        *[
            (None, None, 1, True),
            (None, 1, 4, False),
            (1, 1, 4, True),
            (2, 1, 4, False),
            (2, 1, 4, False),
        ],
        *[
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 5, 2, True),
            (6, 6, 1, True),
            (7, 5, 2, False),
        ],
        *[(8, 8, 1, True), (9, 9, 1, True)],
    ]
    assert actual[7][4] == hashlib.sha256("Éa".encode()).hexdigest()


def test_hot_key_is_split_across_ranges_but_forms_one_group(corpus, monkeypatch):
    captured = []
    materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda runs: captured.append(materialize(runs)) or captured[0],
    )
    result_df = find_exact_duplicates(
        corpus((i, "hot" if i % 2 else f"text {i}") for i in range(2000)), "largest"
    )
    assert rows(result_df.drop("text_sha256")) == [
        (i, 1999, 1000, i == 1999) if i % 2 else (i, i, 1, True) for i in range(2000)
    ]
    assert max(rows(captured[0], "run_size")) < (400,)


def test_drop_keeps_one_row_per_text_and_preserves_schema(corpus):
    docs = corpus([*EDGE_CASE_ROWS, (1, "Same")])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id") == [(1,), (3,), (5,), (6,), (8,), (9,)]


def test_empty_input_returns_no_rows_and_unknown_keep_rule_raises(corpus):
    assert find_exact_duplicates(corpus([])).isEmpty()
    with pytest.raises(ValueError, match="'newest'"):
        find_exact_duplicates(corpus([]), "newest")
