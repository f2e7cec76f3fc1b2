"""Test tokenization kernels against Python's split(), and span expressions against slicing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketloom.llm.spans import replace_spans
from marketloom.llm.text import Words, slice_by_bytes
from tests.comparing import rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aA\x00é😀 \n\x1c\xa0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_spans_are_correct_and_hashes_match_iff_words_match(texts):
    words = Words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))

    tokens = sum(expected, [])
    indices = np.arange(len(words))
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )
    spans = zip(words.text_of(indices), *words.spans(indices, indices + 1))
    assert [
        texts[text_index][start:end].encode().lower()
        for text_index, start, end in spans
    ] == tokens
    bigrams = list(zip(tokens, tokens[1:]))
    assert (
        len(set(bigrams))
        == len(set(words.grams(2)))
        == len(set(zip(bigrams, words.grams(2), strict=True)))
    )


def test_slices_cover_every_row_once_without_splitting_texts():
    texts = pa.array(["a" * 5000, None, "b", "c" * 3000, ""])
    assert slice_by_bytes(texts, 2000) == [
        slice(0, 1),
        slice(1, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert slice_by_bytes(texts[:0]) == []


def test_replace_spans_uses_code_point_offsets_and_merges_overlaps(frame):
    cases = [
        (1, "😀a﻿bcdéf", [(1, 2), (4, 6), (5, 7), (5, 6)]),
        (2, "abc", [(0, 1), (1, 3)]),
        (3, "abc", []),
        (4, "abc", None),
    ]
    docs = frame(
        cases, "id int, text string, spans array<struct<start: int, end: int>>"
    )
    result_df = docs.select(
        "id", replace_spans(col("text"), col("spans"), lambda span: lit("_"))
    )
    assert rows(result_df) == [(1, "😀_﻿b_f"), (2, "__"), (3, "abc"), (4, "abc")]
