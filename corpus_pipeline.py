"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit corpus_pipeline.py <data folder> <output folder>

The data folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage reads the
previous stage's output, and all but the last return a subset of `documents`.

Stages use only `doc_id` and `text`, so other columns may have any name and contain nulls. Texts are
never truncated, and empty input produces empty output.
"""

import sys
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import queries
from marketloom.llm.corpus import read_documents, read_table
from marketloom.llm.decontamination import drop_leaks
from marketloom.llm.exact_dedup import drop_exact_duplicates
from marketloom.llm.near_dedup import drop_near_duplicates
from marketloom.llm.packing import assemble_sequences, pack_documents
from marketloom.llm.quality import drop_low_quality
from marketloom.llm.tokens import Vocabulary
from marketloom.session import get_session
from marketloom.sources.files import Location
from marketloom.sources.scratch import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a nearest-neighbour vote over the labelled examples.

    Null text is scored as empty, and documents scoring exactly the threshold are kept. Scores depend
    only on the text, so ids may be null or duplicated.
    """
    return drop_low_quality(
        docs, queries.quality_model(spark, docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids resolve to max(text).
    """
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Texts that are null or contain no words never match and are kept. Rows with a null id are dropped,
    and duplicate ids resolve to max(text).
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of any length.

    Null and empty texts are kept. Rows with a null id are dropped, and rows sharing an id are kept or
    dropped together.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences.

    Null or empty text yields only the end-of-document token. Chunks of equal length are placed in
    ascending id order. Rows with a null id are dropped, and duplicate ids resolve to max(text).
    """
    return pack_documents(
        docs, Vocabulary.load(), queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS
    )


def pack_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like `pack`, but return one row per sequence with its token ids."""
    chunks = pack_documents(
        docs,
        Vocabulary.load(),
        queries.END_OF_DOCUMENT,
        queries.SEQUENCE_TOKENS,
        with_ids=True,
    )
    return assemble_sequences(chunks)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Run all stages on `documents` and return the chunk-to-sequence assignments of the remaining documents.

    If `with_ids` is set, the last stage is `sequences` instead, which outputs each sequence's token ids.
    Each stage writes to a directory named after it under `out_dir`, which defaults to the application's
    shared scratch space. Rerunning with the same `out_dir` skips completed stages.

    Null text is treated as empty. From the second stage on, ids are non-null and unique. If there are no
    labels, the quality filter keeps every document. Empty input produces empty output.
    """
    output_root = Location(spark, out_dir or scratch_path(spark))
    docs = read_documents(spark, sf_dir)
    for name, stage in [*STAGES[:-1], ("sequences", pack_ids)] if with_ids else STAGES:
        # Partial output from an interrupted attempt is left in place; each retry writes to a new directory.
        attempt_dirs = (
            output_root / (f"{name}-retry{retry}" if retry else name)
            for retry in count()
        )
        stage_dir = next(
            path
            for path in attempt_dirs
            if not path.exists() or (path / "_SUCCESS").exists()
        )
        if not stage_dir.exists():
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session(), *sys.argv[1:], with_ids=True)
