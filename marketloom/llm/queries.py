"""Queries that run each operator with its production settings on a data directory and return flat columns.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text)
and `pages` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from marketloom.functions.columns import aggregate
from marketloom.llm.corpus import read_documents, read_table
from marketloom.llm.decontamination import find_leaks
from marketloom.llm.exact_dedup import find_exact_duplicates
from marketloom.llm.language import fit_language_model, identify_languages
from marketloom.llm.lexical_search import rank_documents
from marketloom.llm.licenses import CORE_NOTICES, scan_licenses
from marketloom.llm.near_dedup import find_near_duplicates
from marketloom.llm.packing import pack_documents
from marketloom.llm.passage_dedup import remove_shared_passages
from marketloom.llm.pii import (
    PII_KINDS,
    RULE_BASED_KINDS,
    find_personal_data,
    fit_span_model,
)
from marketloom.llm.pii_examples import generate_synthetic_examples
from marketloom.llm.quality import QualityModel, fit_quality_model, score_quality
from marketloom.llm.tokens import Vocabulary
from marketloom.llm.url_filter import ALLOW, BLOCK, UrlRuleMatcher
from marketloom.sources.scratch import create_local_df

QUALITY_THRESHOLD = 0.3
# Among exact duplicates, keep the most recently delivered document, which has the largest id.
DEDUP_KEEP_POLICY = "largest"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]
DOCUMENTS_PER_ITEM = 10


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, minimum edits and longest item in words."""
    leaks = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    leak_stats = aggregate(
        leaks,
        ["doc_id"],
        items="collect_set(item_id)",
        min_edits="min(edits)",
        longest_item="max(item_words)",
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("min_edits").isNotNull().alias("contaminated"),
            zeroifnull(array_size("items")).cast("long").alias("n_items"),
            concat_ws(",", sort_array("items").cast("array<string>")).alias("items"),
            "min_edits",
            "longest_item",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII span counts and hash, plus all spans including the tree model's."""
    detections = find_personal_data(
        read_documents(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(format_spans(RULE_BASED_KINDS), 256).alias("base_sha256"),
        format_spans(PII_KINDS).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-match positions for the four core notices, all licences found and the best score."""
    core_phrases = [notice.phrase for notice in CORE_NOTICES]
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(core_phrases),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )

    def format_labels(column: str) -> Column:
        return concat_ws(",", sort_array(array_distinct(f"{column}.label")))

    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", exact_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.word").alias("first_word"),
            array_max("base.word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("notices").alias("labels"),
            zeroifnull(array_max(similarities)).alias("score"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in its packed training sequence."""
    return pack_documents(
        read_documents(spark, data_dir),
        Vocabulary.load(),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled rows of `docs`, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted class. A fifth of the ids are held out for testing."""
    model = quality_model(spark, read_table(spark, data_dir, "documents"), data_dir)
    return score_quality(read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document shares a long passage with another, the removed spans and the remaining text.

    `paragraph_chars` counts the removed characters that paragraph-level matching found.
    """

    def count_chars(column: str) -> Column:
        return F.aggregate(
            column,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    formatted_spans = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return remove_shared_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        (size("removed") + size("retained") > 0).alias("has_repeats"),
        size("removed").cast("long").alias("n_removed"),
        count_chars("removed").alias("removed_chars"),
        count_chars("paragraphs").alias("paragraph_chars"),
        concat_ws(",", formatted_spans).alias("removed_spans"),
        "text",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), DEDUP_KEEP_POLICY)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A quarter of the ids are held out for testing."""
    held_out = _assign_fold(4) == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    matcher = UrlRuleMatcher(
        create_local_df(spark, URL_RULES, "verdict string, host string, path string")
    )
    return matcher.judge(read_table(spark, data_dir, "pages"))


def closest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents by BM25 score for each benchmark item, to trace the source of its wording."""
    return rank_documents(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        DOCUMENTS_PER_ITEM,
    )


def _is_quality_holdout() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
