"""Test benchmark leak detection against a brute-force edit-distance search."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import queries
from marketloom.llm.cgk import WalkHasher
from marketloom.llm.decontamination import LeakSearchConfig, drop_leaks, find_leaks
from tests.comparing import rows
from tests.llm.prose import apply_random_edits, random_text

BENCHMARK_ITEMS = {
    item_id: random_text(length, 100 + item_id)
    for item_id, length in enumerate([5, 9, 15, 16, 24, 40, 60, 150])
}


@pytest.fixture(scope="module")
def benchmark(frame):
    edge_cases = [(2, BENCHMARK_ITEMS[2]), (20, None), (21, ""), (22, "never there")]
    return frame(
        [*BENCHMARK_ITEMS.items(), *edge_cases], "item_id long, text string"
    ).selectExpr("*", "1 AS doc_id")


def min_edit_distance(item_words: list[str], doc_words: list[str]) -> int:
    prev_row = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        row = [i]
        for j, doc_word in enumerate(doc_words):
            row.append(
                min(
                    prev_row[j] + (item_word != doc_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def test_finds_edited_copies_at_target_recall_with_exact_distances(corpus, benchmark):
    texts, expected = {}, set()
    for doc_id in range(480):
        item_id = doc_id % len(BENCHMARK_ITEMS)
        max_edits = len(BENCHMARK_ITEMS[item_id].split()) // 5
        edited_item = apply_random_edits(
            BENCHMARK_ITEMS[item_id],
            random.Random(doc_id).choice([0, max_edits, max_edits, 2 * max_edits + 1]),
            doc_id,
        )
        texts[doc_id] = (
            f"{random_text(doc_id % 7 * 9, 1000 + doc_id)} {edited_item} {random_text(doc_id % 5 * 9, 2000 + doc_id)}"
        )
        if (
            distance := min_edit_distance(
                BENCHMARK_ITEMS[item_id].split(), texts[doc_id].split()
            )
        ) <= max_edits:
            expected.add((doc_id, item_id, distance))
    actual = set(
        rows(find_leaks(corpus(texts.items()), benchmark).drop("item_words", "end"))
    )
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 300


def test_handles_edge_case_rows_and_multi_block_benchmark(corpus, benchmark):
    uppercase_text = (
        f"😀 {BENCHMARK_ITEMS[2].replace('ßu', 'ẞU').upper().replace(' ', ',\n')}"
    )
    long_text = f"{random_text(200_000, 1)} {BENCHMARK_ITEMS[4]}"
    halves = " ".join(BENCHMARK_ITEMS[5].split()[:20]), " ".join(
        BENCHMARK_ITEMS[5].split()[20:]
    )
    repeated_item = f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[3]}"
    docs = corpus(
        [
            (1, uppercase_text),
            (2, long_text),
            (3, None),
            (4, ""),
            (5, halves[0]),
            (6, halves[1]),
            (7, repeated_item),
            (7, repeated_item),
            (None, BENCHMARK_ITEMS[0]),
        ]
    )
    docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    assert rows(
        find_leaks(docs, benchmark, LeakSearchConfig(block_bytes=1500)).drop(
            "item_words"
        )
    ) == [
        (None, 0, 0, len(BENCHMARK_ITEMS[0])),
        (1, 2, 0, len(uppercase_text)),
        (2, 4, 0, len(long_text)),
        *[(7, 3, 0, len(BENCHMARK_ITEMS[3]))] * 2,
    ]
    clean_df = drop_leaks(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df, "doc_id") == [(3,), (4,), (5,), (6,)]


def test_query_finds_short_cjk_and_very_long_items(spark, tmp_path):
    question = "请问下列哪一座城市是这个国家历史最悠久而且人口最多的港口𠀀？"
    long_item = random_text(5000, 7)
    every_fifth_changed = " ".join(
        word if pos % 5 else "other" for pos, word in enumerate(long_item.split(), 3)
    )
    items = ["Who wrote Moby Dick?", question, long_item, "Ishmael"]
    texts = [
        "Quiz: who wrote MOBY-DICK, and who is Ishmael",
        f"第一题{question}答案",
        f"{question[:9]}某{question[11:]}",
        f"{random_text(900, 8)} {every_fifth_changed} {random_text(900, 9)}",
        *(
            " ".join(long_item.split()[:3999]),
            "who wrote moby",
            "dick who wrote a moby dick ishmaels",
            question[:15],
            None,
        ),
    ]
    for table_name, id_column, values in (
        ("benchmark", "item_id", items),
        ("documents", "doc_id", texts),
    ):
        pq.write_table(
            pa.table({id_column: range(len(values)), "text": values}),
            tmp_path / f"{table_name}.parquet",
        )
    assert rows(queries.benchmark_leaks(spark, str(tmp_path))) == [
        (0, True, 2, "0,3", 0, 4),
        (1, True, 1, "1", 0, len(question)),
        (2, True, 1, "1", 2, len(question)),
        (3, True, 1, "2", 1000, 5000),
        *((doc_id, False, 0, "", None, None) for doc_id in range(4, 9)),
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(corpus, benchmark):
    assert find_leaks(corpus([]), benchmark).isEmpty()
    assert find_leaks(corpus([(1, BENCHMARK_ITEMS[2])]), benchmark.limit(0)).isEmpty()


def test_embedding_keeps_shifted_sequence_close_in_hamming_distance():
    symbols = np.random.default_rng(0).integers(1, 1 << 32, 601, dtype=np.uint32)
    original, shifted, unrelated = np.moveaxis(
        WalkHasher(200, 50).embed(symbols, np.array([0, 1, 400])), 2, 0
    )
    assert np.median((original != shifted).sum(axis=0)) < 20
    assert (original != unrelated).sum(axis=0).min() > 300
