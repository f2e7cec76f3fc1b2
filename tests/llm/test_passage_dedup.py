"""Test passage deduplication on edited paragraphs, copied word sequences and text that must stay unchanged."""

import random
import textwrap
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import queries
from marketloom.llm.passage_dedup import remove_shared_passages
from marketloom.operators import lookups
from tests.llm.prose import (
    apply_random_edits,
    brute_force_duplicate_groups,
    random_text,
    shingles,
    random_words,
)

PARAGRAPH = random_text(62, 1)
PASSAGE = random_words(51, 2)
# No run of 32 words matches the original, so only paragraph similarity can detect this duplicate.
EDITED_PARAGRAPH = " ".join(
    "other" if pos == 30 else word for pos, word in enumerate(PARAGRAPH.split())
)
LONG_TEXT = random_text(120_000, 3)

TEXTS = {
    1: f"😀 title\n{PARAGRAPH}\n{random_text(70, 10)}",
    2: f"é {random_text(20, 11)}\n{EDITED_PARAGRAPH}\nlast line",
    3: f"{apply_random_edits(PARAGRAPH, 9, 0)}\n{random_text(70, 12)}",
    4: f"{random_text(90, 13)} {' '.join(PASSAGE)} {random_text(90, 14)}",
    5: f"{LONG_TEXT} "
    + "\n".join(
        " ".join(PASSAGE[start : start + 6]).replace("k", "K")
        for start in range(0, 51, 6)
    ),
    6: f"{random_text(60, 15)} {' '.join(PASSAGE[:49])} {random_text(60, 16)}",
    7: f"{random_text(80, 17)}\n{random_text(80, 17)}",
    8: PARAGRAPH,
    9: None,
    10: "",
}


@pytest.fixture(scope="module")
def results(corpus):
    docs = corpus([*TEXTS.items(), (7, TEXTS[7]), (None, TEXTS[6])])
    actual = remove_shared_passages(docs).collect()
    assert sorted(row.doc_id for row in actual) == list(TEXTS)
    return {row.doc_id: row for row in actual}


def test_keeps_near_duplicate_paragraph_only_in_first_document(results):
    original = shingles(PARAGRAPH)
    edited = shingles(EDITED_PARAGRAPH)
    assert 0.75 <= len(original & edited) / len(original | edited) < 0.9
    assert results[1].text == TEXTS[1]
    assert [TEXTS[1][start:end] for start, end in results[1].retained] == [PARAGRAPH]
    assert results[2].text == TEXTS[2].replace(EDITED_PARAGRAPH, "")
    assert results[8].text == ""


def test_finds_passage_within_paragraph_and_across_lines_at_end_of_long_text(results):
    assert results[4].text == TEXTS[4]
    assert [TEXTS[4][start:end].split() for start, end in results[4].retained] == [
        PASSAGE
    ]
    ((start, end),) = results[5].removed
    assert (start, end) == (len(LONG_TEXT) + 1, len(TEXTS[5]))
    assert results[5].text == TEXTS[5][:start] + TEXTS[5][end:]


@pytest.mark.parametrize("doc_id", [3, 6, 7, 9, 10])
def test_ignores_dissimilar_paragraphs_short_matches_intra_document_repeats_and_empty_texts(
    results, doc_id
):
    assert tuple(results[doc_id]) == (doc_id, TEXTS[doc_id] or "", [], [], [])


def test_removes_exactly_the_words_in_windows_seen_in_earlier_documents(
    corpus, monkeypatch
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
    rng = random.Random(0)
    source = random_words(6000, 20)
    common = random_words(55, 21)

    def make_document(doc_id: int) -> list[str]:
        excerpts = [
            source[(start := rng.randrange(5900)) : start + rng.randint(30, 130)]
            for _ in range(2)
        ]
        return [
            *excerpts[0],
            *random_words(rng.randint(0, 9), 100 + doc_id),
            *common * (doc_id % 3 > 0),
            *excerpts[1],
        ]

    documents = {doc_id: make_document(doc_id) for doc_id in range(90)}
    documents |= {
        90: documents[5],
        91: ["la"] * 70,
        92: ["é", *["la"] * 50],
        93: ["la"] * 49,
    }
    expected, seen = {}, set()
    for doc_id, tokens in documents.items():
        windows = {
            start: tuple(tokens[start : start + 50])
            for start in range(len(tokens) - 49)
        }
        removed = {
            start + offset
            for start, window in windows.items()
            if window in seen
            for offset in range(50)
        }
        expected[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
        seen.update(windows.values())

    # Separate words with blank lines so there are no paragraphs to compare.
    result_df = remove_shared_passages(
        corpus((doc_id, "\n\n".join(tokens)) for doc_id, tokens in documents.items())
    )
    assert {row.doc_id: row.text.split() for row in result_df.collect()} == expected


def test_query_paragraph_removal_matches_brute_force_regardless_of_line_wrapping(
    spark, tmp_path
):
    rng = random.Random(0)
    paragraphs = [
        textwrap.fill(
            apply_random_edits(
                random_text(90, rng.randrange(60)), rng.randrange(4), seed
            ),
            rng.choice([60, 75, 9999]),
        )
        for seed in range(450)
    ]
    texts = ["\n\n".join(paragraphs[start : start + 3]) for start in range(0, 450, 3)]
    pq.write_table(
        pa.table({"doc_id": range(150), "text": texts}), tmp_path / "documents.parquet"
    )
    expected = Counter()
    for paragraph_id, canonical_id in brute_force_duplicate_groups(
        dict(enumerate(paragraphs))
    ).items():
        expected[paragraph_id // 3] += len(paragraphs[paragraph_id]) * (
            canonical_id // 3 < paragraph_id // 3
        )

    actual = queries.shared_passages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.paragraph_chars for row in actual} == dict(expected)
    assert len(+expected) > 100
    assert all(
        len(texts[row.doc_id]) - len(row.text)
        == row.removed_chars
        >= row.paragraph_chars
        for row in actual
    )


def test_result_is_unchanged_with_lookup_broadcast_disabled(
    corpus, results, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    result_df = remove_shared_passages(
        corpus([*TEXTS.items(), (7, TEXTS[7]), (None, TEXTS[6])])
    )
    assert sorted(result_df.collect()) == sorted(results.values())


def test_empty_input_returns_no_rows(corpus):
    assert remove_shared_passages(corpus([])).isEmpty()
