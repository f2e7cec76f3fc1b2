"""Test the pipeline end to end on a small corpus with an injected case for each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import rows
from tests.llm.prose import apply_random_edits, random_text

BENCHMARK_ITEM = random_text(30, 500)


@pytest.fixture
def write_corpus(corpus, tmp_path):
    def write(
        docs: list[tuple], labels: dict[int, int | None], items: list[str | None]
    ) -> str:
        corpus(docs).write.parquet(str(tmp_path / "documents.parquet"))
        label_columns = {
            "doc_id": pa.array(labels, pa.int64()),
            "quality": pa.array(labels.values(), pa.int32()),
        }
        benchmark = {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": pa.array(items, pa.string()),
        }
        pq.write_table(pa.table(label_columns), tmp_path / "labels.parquet")
        pq.write_table(pa.table(benchmark), tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, write_corpus, tmp_path
):
    clean = {i: random_text(200, i) for i in range(40)} | {40: random_text(60_000, 40)}
    # Synthetic text, deliberately corrupted for this test.
    corrupted = {i: random_text(80, i).replace(" ", "$$$ ") for i in range(100, 130)}
    injected = {
        200: clean[0].replace("k", "K"),
        201: apply_random_edits(clean[1], 2, 0),
        202: f"{random_text(150, 202)} {apply_random_edits(BENCHMARK_ITEM, 2, 0)}",
    }
    texts = clean | corrupted | injected | {300: None, 301: ""}
    labels = (
        dict.fromkeys([*range(5, 40), 300, 301], 1)
        | dict.fromkeys(range(105, 130), 0)
        | {2: None}
    )
    data_dir = write_corpus(
        [*texts.items(), (2, texts[2]), (None, random_text(200, 999))],
        labels,
        [BENCHMARK_ITEM, None],
    )

    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    remaining_ids = [None, 2, *texts]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [corrupted, [None, 2, 0, 300], [201], [202]]
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == input_dtypes
        assert sorted(map(str, remaining_ids)) == sorted(
            str(doc_id) for (doc_id,) in rows(stage_df, "doc_id")
        )
    assert rows(packed_df.where("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(remaining_ids)
    ]


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("quality", [None, 1, 2, 3, 3, 4, 5, 5, 6]),
        ("exact_dedup", [2, 4, 5, 6]),
        ("near_dedup", [1, 2, 3, 5, 6]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("packing", [1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, write_corpus, name, left
):
    duplicate_text = random_text(60, 3)
    edge_cases = [
        (None, random_text(60, 0)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (5, BENCHMARK_ITEM),
        (5, random_text(60, 5)),
    ]
    data_dir = write_corpus(
        [*edge_cases, (6, f"{random_text(60_000, 6)} {BENCHMARK_ITEM}")],
        dict.fromkeys(range(7), 1),
        [BENCHMARK_ITEM, None, ""],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    actual = (
        result_df.where("piece = 0") if name == "packing" else result_df
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(left)
    assert name == "packing" or Counter(actual) <= Counter(docs.collect())


def test_empty_tables_pass_through_all_stages(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], {}, [])).isEmpty()


def test_restart_skips_completed_stages_and_ignores_partial_output(
    spark, write_corpus, tmp_path, monkeypatch
):
    data_dir = write_corpus([(1, "one text"), (2, "another")], {}, [])
    output_dir = tmp_path / "out"
    calls = []

    def passthrough_stage(spark, docs, data_dir):
        calls.append(docs)
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), corpus_pipeline.STAGES[-1]],
    )
    (output_dir / "sequences").mkdir(parents=True)
    # Simulate an interrupted write with a deliberately invalid Parquet file.
    (output_dir / "sequences" / "part-0.parquet").write_text("cut off")
    for _ in range(2):
        (sequence,) = corpus_pipeline.run(
            spark, data_dir, str(output_dir), with_ids=True
        ).collect()
    assert (len(calls), sequence.doc_ids, sequence.ids.count(1)) == (1, [1, 2], 2)
