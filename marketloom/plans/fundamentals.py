"""Fundamentals pipeline: match statement lines in quarterly filings to concepts and derive daily measures."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.columns import aggregate
from marketloom.operators import coverage, measures, resolution, statements
from marketloom.operators.bars import BAR_KEY, get_latest_bars
from marketloom.operators.embeddings import (
    Encoder,
    average_word_vectors,
    label_reusing_encoder,
    word_vector_encoder,
)
from marketloom.operators.lookups import Lookup
from marketloom.operators.matching import SHARES, LineMatcher, filter_shortlisted_lines
from marketloom.operators.resolution import Resolver
from marketloom.operators.statements import STATEMENT_KEY
from marketloom.plans import prices
from marketloom.plans.audit import AUDIT, report_audit
from marketloom.session import run_concurrently
from marketloom.settings import FILINGS_START_DATE, FUNDAMENTALS_PERIOD, Period
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import Store

FILING_MEASURES = "filing_measures"
FAILED_LOOKUPS = "failed_lookups"
UNREADABLE_FILINGS = "unreadable_filings"
LABEL_EMBEDDINGS = "label_embeddings"


def build_line_matcher(
    inputs: Inputs,
    since: date = FILINGS_START_DATE,
    encoder: Encoder | None = None,
    heading_encoder: Encoder | None = None,
) -> LineMatcher:
    """Build a matcher for the input concepts, using the input word vectors if no `encoder` is given."""
    encoder = encoder or word_vector_encoder(inputs["word_vectors"])
    return LineMatcher(inputs["concepts"], encoder, since, heading_encoder)


def candidates(inputs: Inputs, encoder: Encoder | None = None) -> DataFrame:
    return build_line_matcher(inputs, encoder=encoder).candidates(inputs["filings"])


def resolve_concepts(
    matcher: LineMatcher,
    filings: DataFrame,
    resolver: Resolver = resolution.resolve_by_rule,
) -> DataFrame:
    """Resolve each concept in each filing and materialize the lookups to avoid recomputation."""
    return materialize(resolver(matcher.candidates(filings)).drop("label", "reviewed"))


def filing_measures(
    filings: DataFrame, lookups: DataFrame, since: date = FILINGS_START_DATE
) -> DataFrame:
    return measures.derive_measures(
        statements.list_filings(filings, since).where("is_readable"), lookups
    )


def compute_filing_measures(inputs: Inputs) -> DataFrame:
    """Compute measures for all input filings using the rule-based resolver."""
    return filing_measures(
        inputs["filings"], resolution.resolve_by_rule(candidates(inputs))
    )


def _load_statement_lines(inputs: Inputs) -> DataFrame:
    return statements.explode_lines(statements.split_statements(inputs["filings"]))


def _get_filings_for_tickers(inputs: Inputs, tickers: DataFrame) -> DataFrame:
    return Lookup.measure(tickers.select("ticker")).join_skewed(
        inputs["filings"], "semi"
    )


def statements_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the numbered statement lines of readable quarterly filings and record unreadable filings."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    store.table(UNREADABLE_FILINGS).replace(
        statements.get_unreadable_filings(inputs["filings"])
    )
    return store.table("statement_lines").replace(_load_statement_lines(inputs))


def approx_label_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct label and company counts per statement and year, to size the matching workload."""
    return statements.estimate_cardinality(
        _load_statement_lines(Inputs(spark, data_dir))
    )


def label_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an embedding for each distinct statement label: the mean of its in-vocabulary word vectors.

    `concept_shortlist` reuses them from the same `out_dir`, as does any job given `label_reusing_encoder`.
    """
    inputs = Inputs(spark, data_dir)
    labels = (
        _load_statement_lines(inputs)
        .where("label IS NOT NULL")
        .selectExpr("label AS text")
    )
    embeddings = average_word_vectors(
        aggregate(labels, ["text"], line_count="count(*)"), inputs["word_vectors"]
    )
    return (
        Store(spark, out_dir)
        .table(LABEL_EMBEDDINGS)
        .replace(embeddings.withColumnRenamed("text", "label"))
    )


def description_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each statement's description column, whose heading varies by company."""
    inputs = Inputs(spark, data_dir)
    return build_line_matcher(inputs).description_columns(inputs["filings"])


def line_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text used to match each statement line and extract the line's value."""
    inputs = Inputs(spark, data_dir)
    lines = (
        build_line_matcher(inputs)
        .described_lines(inputs["filings"])
        .where("line_no IS NOT NULL")
    )
    return lines.selectExpr(*STATEMENT_KEY, "line_no", "line_text", "value_text")


def concept_shortlist(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the top three lines per filing and concept, ranked by similarity to the concept's phrase.

    If no `encoder` is given, any label embeddings stored in `out_dir` are reused.
    """
    inputs = Inputs(spark, data_dir)
    if (
        encoder is None
        and out_dir
        and (embeddings_table := Store(spark, out_dir).table(LABEL_EMBEDDINGS)).exists()
    ):
        encoder = label_reusing_encoder(embeddings_table.read(), inputs["word_vectors"])
    shortlist = filter_shortlisted_lines(candidates(inputs, encoder))
    return shortlist.selectExpr(
        "filing_id", "concept", "place", "line_no", "similarity"
    )


def candidate_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM question and its context of shortlisted lines for each filing and concept."""
    questions = resolution.build_questions(candidates(Inputs(spark, data_dir)))
    return questions.selectExpr("filing_id", "concept", "question", "context")


def _resolve_selected_concepts(
    inputs: Inputs, store: Store, concept_filter: str, failures_table_name: str
) -> DataFrame:
    matcher = LineMatcher(
        inputs["concepts"].where(concept_filter),
        word_vector_encoder(inputs["word_vectors"]),
    )
    lookups = resolve_concepts(matcher, inputs["filings"])
    store.table(failures_table_name).replace(resolution.get_failed_lookups(lookups))
    return lookups


def concept_resolve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each amount from the top-ranked shortlisted line that has a value, and record failed lookups."""
    lookups = _resolve_selected_concepts(
        Inputs(spark, data_dir),
        Store(spark, out_dir),
        f"concept != '{SHARES}'",
        "failed_amounts",
    )
    return lookups.selectExpr("filing_id", "concept", "line_no", "amount", "status")


def shares_outstanding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each filing's share count, which often appears in the label text, and record failed lookups."""
    inputs = Inputs(spark, data_dir)
    lookups = _resolve_selected_concepts(
        inputs, Store(spark, out_dir), f"concept = '{SHARES}'", "failed_share_counts"
    )
    filings = statements.list_filings(inputs["filings"]).where("is_readable")
    return filings.join(lookups, "filing_id", "left").selectExpr(
        "filing_id",
        "line_no",
        "coalesce(shares, 0) AS shares",
        "coalesce(status, 'no_line') AS status",
    )


def store_filing_measures(
    store: Store,
    filings: DataFrame,
    lookups: DataFrame,
    since: date = FILINGS_START_DATE,
) -> DataFrame:
    """Write measures derived from any resolver's materialized lookups, plus unreadable filings and failed lookups."""
    stored_measures, *_ = run_concurrently(
        store.spark,
        lambda: store.table(FILING_MEASURES).replace(
            filing_measures(filings, lookups, since)
        ),
        lambda: store.table(UNREADABLE_FILINGS).replace(
            statements.get_unreadable_filings(filings, since)
        ),
        lambda: store.table(FAILED_LOOKUPS).replace(
            resolution.get_failed_lookups(lookups)
        ),
    )
    return stored_measures


def filing_fundamentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ten measures, such as leverage and return on invested capital, for each quarterly filing."""
    inputs = Inputs(spark, data_dir)
    filings = inputs["filings"]
    return store_filing_measures(
        Store(spark, out_dir),
        filings,
        resolve_concepts(build_line_matcher(inputs), filings),
    )


def daily_fundamentals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tickers: DataFrame | None = None,
    days: Period = FUNDAMENTALS_PERIOD,
    since: date = FILINGS_START_DATE,
    backfill: bool = True,
    encoder: Encoder | None = None,
    resolver: Resolver = resolution.resolve_by_rule,
    heading_encoder: Encoder | None = None,
) -> DataFrame:
    """Write daily measures for `tickers`, which defaults to those with sufficient price history.

    With `backfill`, dates before a measure's first value are filled from a later filing; disable it
    for point-in-time values. Unreadable filings, failed lookups and measures without a value are
    written to separate tables. By default, lines are matched using the input word vectors and resolved
    by rule; pass a sentence embedding model as `encoder` or an LLM as `resolver` to override this.
    The same encoder identifies description columns unless `heading_encoder` is given.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    if tickers is None:
        tickers = materialize(
            coverage.get_accepted_tickers(prices.screen_ticker_coverage(inputs))
        )
    filings = _get_filings_for_tickers(inputs, tickers)
    lookups = resolve_concepts(
        build_line_matcher(inputs, since, encoder, heading_encoder), filings, resolver
    )
    intervals = measures.measure_stretches(
        store_filing_measures(store, filings, lookups, since), days, backfill
    )
    store.table("measures_without_value").replace(
        measures.measures_without_value(intervals)
    )
    return store.table("daily_fundamentals").replace(
        measures.spread_over_days(intervals)
    )


def bars_with_fundamentals(
    spark: SparkSession, data_dir: str, days: Period = FUNDAMENTALS_PERIOD
) -> DataFrame:
    """As-of join each bar to the latest measures filed strictly before its date."""
    inputs = Inputs(spark, data_dir)
    bars = get_latest_bars(inputs["daily_quotes"].where(days.holds())).selectExpr(
        *BAR_KEY, "adj_close"
    )
    return measures.join_known_measures(bars, compute_filing_measures(inputs))


def run_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an audit table of rejected tickers, processed filings, failed lookups and measures without a value.

    The audit report also counts the files, lines and records quarantined by jobs writing to the same store.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    ticker_coverage = materialize(prices.screen_ticker_coverage(inputs))
    filings = _get_filings_for_tickers(
        inputs, coverage.get_accepted_tickers(ticker_coverage)
    )
    lookups = resolve_concepts(build_line_matcher(inputs), filings)
    intervals = measures.measure_stretches(filing_measures(filings, lookups))

    filing_columns = ["ticker", "filing_id", "filing_date AS date"]
    event_dfs = [
        ticker_coverage.where("status != 'accepted'").selectExpr(
            "'prices' AS stage", "ticker", "status AS reason"
        ),
        statements.list_filings(filings).selectExpr(
            "'filings' AS stage",
            *filing_columns,
            "if(is_readable, 'seen', 'unreadable') AS reason",
        ),
        resolution.get_failed_lookups(lookups).selectExpr(
            "'concepts' AS stage", *filing_columns, "concept AS item", "reason"
        ),
        measures.measures_without_value(intervals).selectExpr(
            "'fill' AS stage", "ticker", "measure AS item", "'no_value' AS reason"
        ),
    ]
    all_events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )
    audit = store.table(AUDIT).replace(
        all_events.selectExpr("stage", "ticker", "filing_id", "date", "item", "reason")
    )
    if (corrupt_records := inputs.broken_records()) is not None:
        store.table(prices.BROKEN_RECORDS).append_new(corrupt_records, ["file"])
    report_audit(store)
    return audit
