"""Jobs that use manually reviewed line labels to train a text encoder and suggest annotations for new labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.columns import aggregate
from marketloom.models import sentences
from marketloom.models.wordings import WordingModel
from marketloom.operators import embeddings, resolution
from marketloom.operators.embeddings import Encoder
from marketloom.operators.lookups import Lookup
from marketloom.operators.matching import LineMatcher
from marketloom.operators.neighbours import (
    NeighbourSearchConfig,
    find_nearest_neighbours,
)
from marketloom.operators.statements import get_annotated_filings, split_statements
from marketloom.plans.fundamentals import build_line_matcher
from marketloom.plans.resolvers import HOLDOUT_START_DATE
from marketloom.session import run_concurrently
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import Store

LABEL_ENCODER_MODEL = "wording_model"
LABEL_EMBEDDINGS = "wording_vectors"
LABEL_SUGGESTIONS = "label_suggestions"


def fit_text_encoder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_since: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a text encoder on pre-holdout filings and write an embedding for every line text and concept phrase.

    The encoder is saved and can be loaded with `learnt_encoder`. Its recall on annotated holdout filings is
    reported alongside the word vector and character trigram baselines. Companies mostly reuse their labels,
    so recall is also reported separately for labels not seen in training.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    concepts = inputs["concepts"]
    holdout_filter = f"filing_date >= DATE '{held_out_since}'"
    lines = materialize(
        build_line_matcher(inputs)
        .described_lines(inputs["filings"])
        .where("line_no IS NOT NULL")
    )
    train_lines = lines.where(f"NOT {holdout_filter}")
    model = WordingModel.fit(train_lines, concepts)
    model.save(store.table(LABEL_ENCODER_MODEL))

    texts = lines.selectExpr("line_text AS text", "line_no").union(
        concepts.selectExpr("phrase", "NULL")
    )
    vectors = store.table(LABEL_EMBEDDINGS).replace(
        model.embed(aggregate(texts, ["text"], line_count="count(line_no)"))
    )
    encoders = {
        "learnt": embeddings.stored_vector_encoder(vectors),
        "word_vectors": embeddings.word_vector_encoder(inputs["word_vectors"]),
        "letter_trigrams": sentences.sentence_encoder(sentences.char_trigram_model),
    }
    test_lines = lines.where(holdout_filter).join(
        get_annotated_filings(inputs["filings"].where(holdout_filter)),
        "filing_id",
        "semi",
    )
    store.report(
        LABEL_ENCODER_MODEL,
        _compute_encoder_recall(encoders, materialize(test_lines), train_lines, inputs),
    )
    return vectors


def learnt_encoder(store: Store) -> Encoder:
    """Load the encoder saved by `fit_text_encoder`. It can embed arbitrary text."""
    return WordingModel.load(store.table(LABEL_ENCODER_MODEL)).encoder


def _compute_encoder_recall(
    encoders: dict[str, Encoder],
    lines: DataFrame,
    train_lines: DataFrame,
    inputs: Inputs,
) -> list[dict]:
    """Compute each encoder's recall on all annotated cases and on the unknown and new subsets.

    A case is unknown if a ground-truth label has an out-of-vocabulary word. It is new if none of its
    ground-truth labels appears in `train_lines`, ignoring case and non-letter characters.
    """
    concepts = inputs["concepts"]
    normalized_label = r"lower(regexp_replace(label, r'\P{L}', '')) AS letters"
    seen_labels = Lookup.store(
        train_lines.selectExpr(normalized_label, "true AS is_seen").distinct()
    )
    ground_truth = lines.withColumnRenamed("reviewed", "concept").join(
        concepts, ["concept", "statement"], "semi"
    )
    labels = seen_labels.join_skewed(
        ground_truth.selectExpr(
            "filing_id", "concept", "label AS text", normalized_label
        ),
        "left",
    )
    label_tokens = embeddings.with_word_vectors(labels, inputs["word_vectors"])
    subset_flags = {
        "is_unknown": "bool_or(word IS NOT NULL AND vector IS NULL)",
        "is_new": "count(letters) > 0 AND count(is_seen) = 0",
    }
    cases = materialize(
        aggregate(label_tokens, ["filing_id", "concept"], **subset_flags)
    )

    def evaluate_encoder(name: str) -> dict:
        candidates = LineMatcher(
            concepts, encoders[name], heading_encoder=encoders["word_vectors"]
        ).rank(lines)
        return {"encoder": name} | resolution.measure_recall(
            cases, candidates
        ).first().asDict()

    return run_concurrently(
        inputs.spark, *(lambda name=name: evaluate_encoder(name) for name in encoders)
    )


def search_reviewed_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    neighbours: int = 3,
    search: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Suggest annotations for each unreviewed label from its nearest neighbours among the reviewed labels.

    Each reviewed label uses its most frequent annotation. Labels with no in-vocabulary word are excluded.
    The suggestions are written for review, and the measured recall of the search is reported.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    lines = (
        split_statements(inputs["filings"])
        .selectExpr("inline(lines)")
        .where("label IS NOT NULL")
    )
    annotation_counts = aggregate(
        lines.withColumnRenamed("label", "text"), ["text", "reviewed"], lines="count(*)"
    )
    mode_expr = "min_by(reviewed, if(reviewed IS NULL, NULL, struct(-lines, reviewed)))"
    label_stats = aggregate(
        annotation_counts, ["text"], line_count="sum(lines)", mark=mode_expr
    )
    labels = materialize(
        embeddings.average_word_vectors(label_stats, inputs["word_vectors"])
    )

    reviewed = labels.where("mark IS NOT NULL")
    unreviewed = labels.where("mark IS NULL")
    matches, metrics = find_nearest_neighbours(unreviewed, reviewed, neighbours, search)
    store.report(LABEL_SUGGESTIONS, [metrics])
    annotated_matches = Lookup.measure(
        reviewed.selectExpr("text AS neighbour", "mark")
    ).join_skewed(matches)
    suggestions = annotated_matches.join(
        unreviewed.select("text", "line_count"), "text"
    ).selectExpr(
        "text AS label", "place", "line_count", "neighbour", "mark", "similarity"
    )
    return store.table(LABEL_SUGGESTIONS).replace(suggestions)
