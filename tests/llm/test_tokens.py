"""Exact round-trip tests for tokenization, sequence packing and token counting."""

import random
import zlib
from collections import Counter, defaultdict
from os import environ
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from marketloom.llm import queries, token_counts, tokens
from marketloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    bin_pack_sum_of_squares,
)
from marketloom.llm.token_counts import (
    arrow_uri,
    count_tokens,
    count_tokens_at,
    list_token_files,
    token_totals,
)
from marketloom.llm.tokens import Vocabulary
from tests.comparing import rows
from tests.llm.prose import random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's 12 o'clock!!\xa0ΟΔΟΣ é ́x\x1c😀\x00",
    "a<|endoftext|>b <|startoftext|>",
    "w" * 3000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    vocabulary = Vocabulary.load(f"{environ['TOKENIZER_DIR']}/{name}")
    batches = [
        EDGE_CASE_TEXTS,
        [random_text(300, 1), random_text(300, 2)],
        [None],
        [random_text(300, 1), *EDGE_CASE_TEXTS],
    ]
    encoded = vocabulary.encode(
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for texts in batches
        for text in texts
    ]
    assert [ids for _, chunk in encoded for ids in chunk.to_pylist()] == expected


def test_bin_packing_minimizes_sum_of_squares_at_each_step():
    capacity, free_space = 20, {}
    lengths = random.Random(0).choices(range(1, 21), k=400)

    def placement_cost(bin_no: int, length: int) -> int:
        counts = Counter(
            (free_space | {bin_no: free_space.get(bin_no, capacity) - length}).values()
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for length, assigned_bin, offset in zip(
        lengths, *bin_pack_sum_of_squares(lengths, capacity)
    ):
        candidate_bins = [
            len(free_space),
            *(bin_no for bin_no, gap in free_space.items() if gap >= length),
        ]
        assert assigned_bin in candidate_bins
        assert placement_cost(assigned_bin, length) == min(
            placement_cost(bin_no, length) for bin_no in candidate_bins
        )
        assert offset == capacity - free_space.get(assigned_bin, capacity)
        free_space[assigned_bin] = capacity - offset - length


def test_packed_sequences_are_dense_and_round_trip_all_documents(corpus):
    vocabulary, capacity = Vocabulary.load(), 128
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    sized_texts = [
        "a " * 127,
        "a " * 128,
        random_text(20_000, 0),
        *(random_text(seed % 37, seed) for seed in range(600)),
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *sized_texts]))
    docs_df = corpus([*texts.items(), (7, texts[7]), (None, "no id")])
    packed_df = pack_documents(
        docs_df, vocabulary, 1, capacity, shard_pieces=500, with_ids=True
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for doc_id, piece, start, length, checksum, sequence_id, offset in rows(
        packed_df.drop("ids")
    ):
        ids = sequences[sequence_id][offset : offset + length]
        assert start == piece * capacity == len(restored[doc_id])
        assert checksum == zlib.crc32(np.array(ids, "<u4"))
        restored[doc_id] += ids
    assert restored == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for i, text in texts.items()
    }
    total_tokens = sum(map(len, restored.values()))
    assert max(map(len, sequences.values())) == capacity
    assert (
        sum(map(len, sequences.values()))
        == total_tokens
        > 0.98 * capacity * len(sequences)
    )


def test_packed_pieces_breaks_length_ties_by_lowest_doc_id(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [9, 2, 5], "text": ["a " * 1999] * 3}),
        tmp_path / "documents.parquet",
    )
    packed_df = queries.packed_pieces(spark, str(tmp_path))
    assert rows(packed_df, "doc_id", "length", "sequence_id", "offset") == [
        (2, 2000, 0, 0),
        (5, 2000, 0, 2000),
        (9, 2000, 1, 0),
    ]


def test_pack_documents_handles_empty_corpus(corpus):
    assert pack_documents(corpus([]), Vocabulary.load(), 1).isEmpty()


def mount_folder(spark: SparkSession, folder: Path) -> str:
    """Mount the folder in ViewFS and return a URI that only Spark's Hadoop file systems can resolve."""
    mount_table = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./tokens", folder.as_uri()
    )
    return f"viewfs://{mount_table}/tokens"


def test_arrow_uri_converts_hadoop_schemes():
    assert (
        arrow_uri("s3a://bucket/a b/c%20d")
        == arrow_uri("s3n://bucket/a b/c d")
        == "s3://bucket/a%20b/c%20d"
    )
    assert [arrow_uri(path) for path in ("hdfs://host:9000/a", "/a b")] == [
        "hdfs://host:9000/a",
        "/a b",
    ]


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), (">u4", 1 << 20)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    doc_lengths = {
        "a b.bin": [0, 5, 0, 0, 6, 300, 1, 13],
        "open.bin": [6, 20],
        "none.bin": [30],
        "empty.bin": [],
    }
    expected = []
    for name, counts in sorted(doc_lengths.items()):
        is_terminated = name == "a b.bin"
        stream = [
            token for count in counts for token in [*range(1000, 1000 + count), 9]
        ]
        (tmp_path / name).write_bytes(
            np.array(stream if is_terminated else stream[:-1], dtype).tobytes()
            + b"\x09" * is_terminated
        )
        for ordinal, count in enumerate(counts):
            start = sum(counts[:ordinal]) + ordinal
            is_last = ordinal == len(counts) - 1
            expected.append(
                (
                    name.replace(" ", "%20"),
                    ordinal,
                    start,
                    count,
                    is_terminated or not is_last,
                )
            )
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), 9, dtype, block_tokens
    )
    assert [
        (path.rpartition("/")[2], *rest) for path, *rest in rows(counts_df)
    ] == expected
    assert rows(token_totals(counts_df))[0][1:] == (8, 325, 3, 300)
    for folder in (str(tmp_path), mount_folder(spark, tmp_path)):
        counts_df = count_tokens_at(spark, folder, 9, dtype, block_tokens)
        assert [
            (path.rpartition("/")[2], *rest) for path, *rest in rows(counts_df)
        ] == expected


def test_large_file_counts_are_merged_across_sections_and_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_SECTION", 4)
    lengths = random.Random(0).choices([0, 3, 15, 16, 64, 300], k=2000)
    starts = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    stream = np.ones(starts[-1], "<u2")
    stream[starts[1:] - 1] = 9
    stream.tofile(tmp_path / "tokens.bin")
    counts_df = count_tokens(list_token_files(spark, str(tmp_path)), 9, block_tokens=16)
    actual = rows(
        counts_df.withColumn("task", spark_partition_id()),
        "ordinal",
        "start",
        "n_tokens",
        "task",
    )
    assert [row[:3] for row in actual] == list(
        zip(range(len(lengths)), starts.tolist(), lengths)
    )
    assert max(Counter(task for *_, task in actual).values()) < 0.6 * len(lengths)


def test_count_tokens_handles_duplicate_null_and_empty_listings(frame, tmp_path):
    path = tmp_path / "tokens.bin"
    np.array([4, 4, 9], "<u2").tofile(path)
    listing_df = frame(
        [(str(path), 6, 1), (str(path), 6, 2), (None, 6, 3), ("lost", None, 4)],
        "path string, length long, first int",
    )
    assert rows(count_tokens(listing_df, 9)) == [(str(path), 0, 0, 2, True)]
    assert count_tokens(listing_df.limit(0), 9).isEmpty()
