"""Tests for the trained encoder on held-out filings, and for nearest-neighbour search against brute force."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.models.wordings import WordingModel
from marketloom.operators.embeddings import word_vector_encoder
from marketloom.operators.matching import LineMatcher
from marketloom.operators.neighbours import (
    NeighbourSearchConfig,
    find_nearest_neighbours,
)
from marketloom.plans import fundamentals_sql, wordings
from marketloom.sources.inputs import SCHEMAS, Inputs
from tests import made_up
from tests.comparing import connect, rows

ENCODED_SCHEMA = "text string, vector array<double>"


def l2_normalize(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=-1, keepdims=True)


def check_recall_at_k(
    results: list[tuple], query_vectors: dict, index_vectors: dict, k: int
) -> float:
    """Validate the ranks and similarities of (text, place, neighbour, similarity) rows and return recall@k."""
    assert [row[:2] for row in results] == [
        (text, rank) for text in sorted(query_vectors) for rank in range(1, k + 1)
    ]
    assert len({(text, neighbour) for text, _, neighbour, _ in results}) == len(results)
    similarities = np.array([row[3] for row in results])
    cosines = [
        l2_normalize(query_vectors[text]) @ l2_normalize(index_vectors[neighbour])
        for text, _, neighbour, _ in results
    ]
    np.testing.assert_allclose(similarities, cosines, atol=1e-9)
    assert (np.diff(similarities.reshape(-1, k)) <= 0).all()
    exact_similarities = np.sort(
        l2_normalize([query_vectors[text] for text in sorted(query_vectors)])
        @ l2_normalize(list(index_vectors.values())).T
    )
    return (
        similarities.reshape(-1, k) >= exact_similarities[:, -k, None] - 1e-9
    ).mean()


def test_trained_encoder_beats_baselines_on_holdout_and_round_trips_through_store(
    spark, frame, small_market, store
):
    vectors_df = wordings.fit_text_encoder(spark, small_market, store.path)
    lines_sql = f"SELECT line_text, 1 AS n FROM ({fundamentals_sql.LINE_DESCRIPTIONS})"
    texts_sql = f"{lines_sql} UNION ALL SELECT phrase, 0 FROM concepts"
    expected_counts = (
        connect(small_market)
        .sql(f"SELECT line_text, sum(n) FROM ({texts_sql}) GROUP BY 1")
        .fetchall()
    )
    assert rows(vectors_df, "text", "line_count") == sorted(expected_counts)

    metrics, *baselines = store.last_report(wordings.LABEL_ENCODER_MODEL)
    assert metrics["cases"] >= 300
    assert metrics["first_recall"] >= max(
        0.95, *(baseline["first_recall"] for baseline in baselines)
    )
    assert metrics["unknown_word_shortlist_recall"] >= 0.97
    assert metrics["new_wording_cases"] < metrics["cases"] / 10

    encode = wordings.learnt_encoder(store)
    assert rows(encode(vectors_df.select("text"), "text")) == rows(
        vectors_df, "text", "vector"
    )
    inputs = Inputs(spark, small_market)
    matcher = LineMatcher(
        inputs["concepts"],
        encode,
        heading_encoder=word_vector_encoder(inputs["word_vectors"]),
    )
    top_candidates_df = matcher.candidates(
        inputs["filings"].where("year(filing_date) > 2022")
    ).where("place = 1")
    assert top_candidates_df.where("reviewed = concept").count() == round(
        metrics["cases"] * metrics["first_recall"]
    )

    # Deliberate misspellings and synthetic out-of-vocabulary words.
    probes = [
        "Totl liabilites",
        "Total liabilities",
        "Total assets",
        "Qwzx",
        "Vbnm",
        "资产",
        "",
    ]
    vectors_by_text = dict(
        rows(encode(frame([(text,) for text in probes], "text string"), "text"))
    )
    misspelt, liabilities, assets, *oov_vectors = l2_normalize(
        [vectors_by_text[text] for text in probes]
    )
    assert misspelt @ liabilities > 0.7 > 0.3 > misspelt @ assets
    assert len(np.unique(oov_vectors, axis=0)) == 4


def test_holdout_filings_do_not_leak_into_encoder_training(spark, deliver):
    def fit_vectors(filings: list[tuple]) -> dict:
        data_dir = deliver(
            filings=filings,
            concepts=made_up.CONCEPTS,
            word_vectors=made_up.word_vectors(),
        )
        return dict(rows(wordings.fit_text_encoder(spark, data_dir), "text", "vector"))

    mislabelled_statement = made_up.make_statement(
        ("Total of assets", ["1"], "total_equity")
    )
    holdout_filings = [
        made_up.make_filing(
            99, "ABLE", date(2023, 1, 1), mislabelled_statement, mislabelled_statement
        )
    ]
    baseline = fit_vectors(made_up.make_edge_case_filings())
    with_holdout = fit_vectors(made_up.make_edge_case_filings() + holdout_filings)
    assert len(with_holdout) > len(baseline)
    np.testing.assert_allclose(
        [with_holdout[text] for text in baseline], list(baseline.values()), atol=1e-3
    )


def test_new_wording_metrics_ignore_case_and_non_letter_differences(
    spark, deliver, store
):
    # The misspelling is deliberate test data.
    year_by_label = {
        "Total assets": 2022,
        "TOTAL  ASSETS (1)": 2023,
        "Totl asets": 2024,
    }
    statements = [
        made_up.make_statement(("Rent", ["1"], "other"), (label, ["2"], "total_assets"))
        for label in year_by_label
    ]
    filings = [
        made_up.make_filing(year, "A", date(year, 1, 1), statement, statement)
        for year, statement in zip(year_by_label.values(), statements)
    ]
    data_dir = deliver(
        filings=filings, concepts=made_up.CONCEPTS, word_vectors=made_up.word_vectors()
    )
    wordings.fit_text_encoder(spark, data_dir, store.path)
    metrics = store.last_report(wordings.LABEL_ENCODER_MODEL)[0]
    assert (
        metrics["cases"],
        metrics["new_wording_cases"],
        metrics["new_wording_first_recall"],
    ) == (2, 1, 1.0)


@pytest.mark.parametrize("concepts", [0, 1, 3])
def test_embeddings_are_finite_without_training_lines(frame, concepts):
    lines_df = frame([], "line_text string, label string, reviewed string")
    model = WordingModel.fit(
        lines_df, frame(made_up.CONCEPTS[:concepts], SCHEMAS["concepts"]), iterations=3
    )
    vectors = np.array(
        rows(
            model.embed(
                frame([("",), (None,), ("total assets " * 999,)], "text string")
            ),
            "vector",
        )
    )
    assert np.isfinite(vectors).all()


def test_search_reaches_recall_probing_few_cells_and_splits_skewed_cell(frame):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))

    def sample_vectors(prefix: str, count: int) -> dict:
        """Sample skewed vectors: a third cluster around one centroid and a tenth are identical."""
        cluster_ids = np.where(
            rng.random(count) < 1 / 3, 0, rng.integers(40, size=count)
        )
        vectors = centroids[cluster_ids] + rng.normal(0, 0.4, (count, 16))
        vectors[::10] = centroids[1]
        return {f"{prefix}{i}": vector for i, vector in enumerate(vectors.tolist())}

    query_vectors = sample_vectors("q", 1500)
    index_vectors = sample_vectors("i", 3000)
    invalid_rows = [
        ("null", None),
        ("zero", [0.0] * 16),
        ("gap", [None] * 16),
        ("nan", [made_up.NAN] * 16),
    ]
    input_dfs = (
        frame([*vectors.items(), *invalid_rows], ENCODED_SCHEMA)
        for vectors in (query_vectors, index_vectors)
    )
    neighbours_df, metrics = find_nearest_neighbours(
        *input_dfs, 5, NeighbourSearchConfig(0.95, 200, 1000, block_rows=100)
    )
    assert (
        check_recall_at_k(rows(neighbours_df), query_vectors, index_vectors, 5) >= 0.9
    )
    assert metrics["cells_visited"] < metrics["cells"] / 3


def test_index_smaller_than_k_returns_all_rows_and_empty_index_returns_no_rows(frame):
    query_df = frame([("q", [1.0, 0.0])], ENCODED_SCHEMA)
    index_df = frame([(str(x), [x, 1.0]) for x in (-1.0, 0.0, 9.0)], ENCODED_SCHEMA)
    assert rows(
        find_nearest_neighbours(query_df, index_df, 5).rows, "place", "neighbour"
    ) == [(1, "9.0"), (2, "0.0"), (3, "-1.0")]
    assert find_nearest_neighbours(
        query_df, frame([], ENCODED_SCHEMA), 1
    ).rows.isEmpty()


def test_unreviewed_labels_get_nearest_reviewed_labels_with_most_frequent_annotation(
    spark, small_market
):
    conn = connect(small_market)
    annotation_counts = defaultdict(Counter)
    valid_filing_ids = {
        row[0]
        for row in conn.sql(fundamentals_sql.STATEMENT_LINES)
        .select("filing_id")
        .fetchall()
    }
    filings_by_id = {
        row["filing_id"]: row
        for row in pq.read_table(f"{small_market}/filings.parquet").to_pylist()
    }
    for statement in (
        filings_by_id[filing_id][name]
        for filing_id in valid_filing_ids
        for name in ("balance_sheet", "income_statement")
    ):
        for line in statement["lines"] or []:
            if line and line["reviewed"] is not None:
                annotation_counts[line["label"]][line["reviewed"]] += 1
    label_embeddings = [
        row
        for row in conn.sql(fundamentals_sql.LABEL_EMBEDDINGS).fetchall()
        if any(row[3] or ())
    ]
    query_and_index_vectors = [
        {
            row[0]: row[3]
            for row in label_embeddings
            if (row[0] in annotation_counts) == is_reviewed
        }
        for is_reviewed in (False, True)
    ]

    neighbours_df = wordings.search_reviewed_labels(spark, small_market)
    assert (
        check_recall_at_k(
            rows(neighbours_df, "label", "place", "neighbour", "similarity"),
            *query_and_index_vectors,
            3,
        )
        >= 0.95
    )
    assert set(rows(neighbours_df, "label", "line_count")) <= {
        row[:2] for row in label_embeddings
    }
    assert all(
        annotation
        == max(sorted(annotation_counts[text]), key=annotation_counts[text].get)
        for text, annotation in rows(neighbours_df, "neighbour", "mark")
    )
