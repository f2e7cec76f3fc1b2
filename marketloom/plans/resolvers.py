"""Resolve concepts to statement lines with models, and evaluate resolver accuracy."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.columns import aggregate
from marketloom.models import answering, line_ranker, sentences
from marketloom.operators import resolution
from marketloom.operators.embeddings import Encoder, stored_vector_encoder
from marketloom.operators.matching import (
    DESCRIPTION_PHRASE,
    SHARES,
    LineMatcher,
    filter_shortlisted_lines,
)
from marketloom.operators.statements import get_annotated_filings, split_statements
from marketloom.plans.fundamentals import (
    candidates,
    build_line_matcher,
    resolve_concepts,
    store_filing_measures,
)
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import Store

HOLDOUT_START_DATE = date(2023, 1, 1)


def list_concept_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label variants matched to each concept, to help spot incorrect matches."""
    lookups = resolution.resolve_by_rule(candidates(Inputs(spark, data_dir)))
    return resolution.with_concept_shares(
        materialize(resolution.count_wordings(lookups))
    )


def estimate_shortlist_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of prompts in an LLM run and how much context shortlisting saves."""
    inputs = Inputs(spark, data_dir)
    matcher = build_line_matcher(inputs)
    filings = inputs["filings"]
    return resolution.measure_context_savings(
        matcher.described_lines(filings), matcher.candidates(filings)
    )


def evaluate_resolver_accuracy(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Measure the accuracy of the top match, the shortlist and the rule-based resolver on annotated filings."""
    inputs = Inputs(spark, data_dir)
    filings = get_annotated_filings(inputs["filings"])
    shortlist = materialize(
        build_line_matcher(inputs, encoder=encoder)
        .candidates(filings)
        .drop("line_text", "phrase")
    )
    cases = resolution.get_annotated_cases(split_statements(filings))
    return resolution.measure_accuracy(
        cases, shortlist, resolution.resolve_by_rule(shortlist), inputs["concepts"]
    )


def fit_concept_resolver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_since: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a ranker on annotated filings before `held_out_since`, and select the best lines for all filings.

    Saves the ranker and reports its accuracy on the annotated filings in the holdout period.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    is_holdout = f"filing_date >= DATE '{held_out_since}'"
    shortlist = materialize(filter_shortlisted_lines(candidates(inputs)).drop("phrase"))
    ranker = line_ranker.fit_ranker(shortlist.where(f"NOT {is_holdout}"))
    line_ranker.save_ranker(store, ranker)

    selected = store.table("ranked_lines").replace(
        line_ranker.select_best_lines(shortlist, ranker)
    )
    cases = resolution.get_annotated_cases(
        split_statements(get_annotated_filings(inputs["filings"]).where(is_holdout))
    )
    store.report(
        "line_ranker_accuracy", line_ranker.evaluate_selected_lines(selected, cases)
    )
    return selected.selectExpr(
        "filing_id", "concept", "line_no", "confidence", f"{is_holdout} AS held_out"
    )


def build_ranker_fundamentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every filing's measures, using a ranker instead of the rule-based resolver to select lines.

    The ranker is trained on all annotated filings and saved for later runs.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    matcher = build_line_matcher(inputs)
    filings = inputs["filings"]
    ranker = line_ranker.fit_ranker(matcher.candidates(get_annotated_filings(filings)))
    line_ranker.save_ranker(store, ranker)
    return store_filing_measures(
        store,
        filings,
        resolve_concepts(matcher, filings, line_ranker.ranker_resolver(ranker)),
    )


def resolve_with_llm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: answering.LanguageModel = answering.DRY_RUN_MODEL,
) -> DataFrame:
    """Use an LLM to select each concept's line from its shortlist and extract the share count.

    Replies are cached in `out_dir` across runs. A failed call, a non-integer reply or a line
    outside the shortlist yields 0, with the reason in `status`.
    """
    store = Store(spark, out_dir)
    resolve = answering.model_resolver(model, store)
    return _store_lookups(
        store, "model_lookups", resolve(candidates(Inputs(spark, data_dir)))
    )


def resolve_from_reply_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each filing's amounts and share count from logged LLM replies, without calling the model.

    Replies are validated as in `resolve_with_llm`. Replies for filings that weren't retained are ignored.
    """
    inputs = Inputs(spark, data_dir)
    resolve = answering.logged_resolver(inputs["model_replies"])
    return _store_lookups(
        Store(spark, out_dir), "logged_lookups", resolve(candidates(inputs))
    )


def evaluate_reply_log_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of logged LLM replies on annotated filings, to compare with the rule-based resolver.

    Returns the same columns as `evaluate_resolver_accuracy`. The share count is excluded because
    its reply does not identify a line.
    """
    inputs = Inputs(spark, data_dir)
    filings = get_annotated_filings(inputs["filings"])
    amount_concepts = inputs["concepts"].where(f"concept != '{SHARES}'")
    shortlist = materialize(
        build_line_matcher(inputs).candidates(filings).drop("line_text", "phrase")
    )
    lookups = answering.logged_resolver(inputs["model_replies"])(shortlist)
    selected = shortlist.join(lookups, ["filing_id", "concept", "line_no"], "left_semi")
    return resolution.measure_accuracy(
        resolution.get_annotated_cases(split_statements(filings)),
        shortlist,
        selected,
        amount_concepts,
    )


def _store_lookups(store: Store, name: str, lookups: DataFrame) -> DataFrame:
    stored = store.table(name).replace(lookups)
    store.report(name, aggregate(stored, ["status"], lookups="count(*)"))
    return stored.selectExpr(
        "filing_id", "concept", "line_no", "amount", "shares", "status"
    )


def build_sentence_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_model: sentences.SentenceModelLoader = sentences.char_trigram_model,
) -> DataFrame:
    """Write a sentence embedding for every distinct search phrase, heading and line text.

    Pass the result to `stored_vector_encoder` to use it for line matching. Phrases and headings are
    encoded first, because they determine which cell goes into a line's text.
    """
    inputs = Inputs(spark, data_dir)
    filings = inputs["filings"]
    concepts = inputs["concepts"]
    short_texts = [
        spark.range(1).selectExpr(f"'{DESCRIPTION_PHRASE}' AS text"),
        concepts.select("phrase"),
        split_statements(filings).selectExpr("explode(array_compact(headings))"),
    ]
    base_embeddings = materialize(
        sentences.encode_texts(
            reduce(DataFrame.union, short_texts).distinct(), load_model
        )
    )
    lines = LineMatcher(
        concepts, stored_vector_encoder(base_embeddings)
    ).described_lines(filings)
    texts = (
        lines.where("line_no IS NOT NULL").selectExpr("line_text AS text").distinct()
    )
    embeddings = base_embeddings.unionByName(
        sentences.encode_texts(
            texts.join(base_embeddings, "text", "left_anti"), load_model
        )
    )
    return Store(spark, out_dir).table("sentence_embeddings").replace(embeddings)
