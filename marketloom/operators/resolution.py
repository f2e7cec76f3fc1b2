"""Resolve each concept to one of its candidate lines and parse the numeric value.

A lookup row has the filing columns, `concept`, `line_no`, `status`, and the result in `amount` (or `shares`
for the share count). A failed lookup yields 0 with the reason in `status`; it never blocks other filings.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate
from marketloom.functions.numbers import parse_decimal, parse_integer, ratio
from marketloom.operators.embeddings import ascii_lower
from marketloom.operators.lookups import Lookup
from marketloom.operators.matching import SHARES, filter_shortlisted_lines
from marketloom.operators.statements import FILING_COLUMNS

# Transforms candidates into lookup results.
Resolver = Callable[[DataFrame], DataFrame]

LOOKUP_COLUMNS = ["filing_id", "statement", "concept", "ticker", "filing_date"]
SUCCESS_STATUSES = ("ok", "label", "cell")

# Matches a share count embedded in a label, e.g. "... 82,944,531 shares issued and outstanding".
SHARE_COUNT_PATTERN = (
    r"(?i)(?<![0-9,]),*+([0-9][0-9,]*+) shares (?:issued and )?outstanding"
)


def resolve_by_rule(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked line that has a value. For shares, prefer lines whose label contains the count."""
    extracted = candidates.selectExpr(
        "*",
        f"if(concept = '{SHARES}', nullif(regexp_extract(label, r'{SHARE_COUNT_PATTERN}'), ''), NULL) AS mention",
        "nullif(trim(value_text), '') AS cell",
    )
    priority = (
        "if(coalesce(mention, cell) IS NULL, NULL, struct(mention IS NULL, place))"
    )
    selected = aggregate(
        extracted,
        LOOKUP_COLUMNS,
        line=f"min_by(struct(line_no, label, reviewed, mention, cell), {priority})",
    )
    answers = selected.selectExpr(
        *LOOKUP_COLUMNS,
        "line.line_no",
        "line.label",
        "line.reviewed",
        "coalesce(replace(line.mention, ','), line.cell) AS answer",
        f"""CASE WHEN line IS NULL THEN 'no_line'
                 WHEN concept != '{SHARES}' THEN 'ok'
                 WHEN line.mention IS NULL THEN 'cell' ELSE 'label' END AS status""",
    )
    return parse_answers(answers)


def parse_answers(answers: DataFrame) -> DataFrame:
    """Parse each `answer` as a number, marking otherwise successful lookups as 'bad_value' if parsing fails."""
    parsed = answers.selectExpr(
        "*",
        f"if(concept = '{SHARES}', NULL, {parse_decimal('answer')}) AS amount",
        f"if(concept = '{SHARES}', {parse_integer('answer')}, NULL) AS shares",
    )
    return parsed.selectExpr(
        "* EXCEPT (answer, amount, shares, status)",
        "coalesce(amount, 0D) AS amount",
        "coalesce(shares, 0L) AS shares",
        f"if(status IN {SUCCESS_STATUSES} AND amount IS NULL AND shares IS NULL, 'bad_value', status) AS status",
    )


def get_failed_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.where(f"status NOT IN {SUCCESS_STATUSES}").selectExpr(
        *FILING_COLUMNS, "concept", "status AS reason"
    )


def build_questions(candidates: DataFrame) -> DataFrame:
    """Build the `question`, its `context` and the `offered` candidate lines for each filing and concept."""
    is_shares = f"concept = '{SHARES}'"
    index_prefix = f"if({is_shares}, '', concat('index = ', line_no, ' -> '))"
    text_expr = f"concat({index_prefix}, 'description = ', line_text, '; Value = ', coalesce(value_text, ''), '.')"
    entries = filter_shortlisted_lines(candidates).selectExpr(
        *LOOKUP_COLUMNS,
        f"concat(if({is_shares}, 'What is the ', 'What is the index of the '), phrase, '?') AS question",
        f"struct(place, line_no, value_text, {text_expr} AS text) AS entry",
    )
    questions = aggregate(
        entries,
        [*LOOKUP_COLUMNS, "question"],
        entries="sort_array(collect_list(entry))",
    )
    return questions.selectExpr(
        *LOOKUP_COLUMNS,
        "question",
        r"array_join(entries.text, '\n') AS context",
        "transform(entries, entry -> struct(entry.line_no AS line_no, entry.value_text AS value_text)) AS offered",
    )


def measure_context_savings(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare the character count of each concept's shortlists with that of the full statements."""
    char_count_expr = "sum(length(line_text) + coalesce(length(value_text), 0))"
    statement_sizes = aggregate(
        lines, ["statement"], statement_characters=char_count_expr
    )
    shortlist_sizes = aggregate(
        filter_shortlisted_lines(candidates),
        ["concept", "statement"],
        questions="count_if(place = 1)",
        characters=char_count_expr,
    )
    return shortlist_sizes.join(statement_sizes, "statement").selectExpr(
        "concept",
        "questions",
        "characters AS shortlist_characters",
        "statement_characters",
        "1 - characters / statement_characters AS saved_share",
    )


def count_wordings(lookups: DataFrame) -> DataFrame:
    """Count filings, distinct tickers and bad values per concept and normalised label, excluding share counts."""
    wording_expr = rf"""trim(regexp_replace({ascii_lower("coalesce(label, '')")}, r'[\s\xA0]+', ' '))"""
    matched = lookups.where(
        f"concept != '{SHARES}' AND line_no IS NOT NULL"
    ).selectExpr("*", f"{wording_expr} AS wording")
    return aggregate(
        matched,
        ["concept", "wording"],
        filing_count="count(*)",
        ticker_count="count(DISTINCT ticker)",
        bad_values="count_if(status = 'bad_value')",
    )


def with_concept_shares(wordings: DataFrame) -> DataFrame:
    """Add each wording's `share` of its concept's filings. Scans `wordings` twice."""
    totals = Lookup.store(aggregate(wordings, ["concept"], total="sum(filing_count)"))
    return totals.join_skewed(wordings).selectExpr(
        *wordings.columns, "filing_count / total AS share"
    )


def get_annotated_cases(statements: DataFrame) -> DataFrame:
    """Return (filing_id, statement, concept) for each distinct manual annotation on a statement's lines."""
    return statements.selectExpr(
        "filing_id", "statement", "explode(array_distinct(lines.reviewed)) AS concept"
    )


def measure_accuracy(
    annotations: DataFrame,
    candidates: DataFrame,
    lookups: DataFrame,
    concepts: DataFrame,
) -> DataFrame:
    """Measure, per concept, how often the top match, the shortlist and the lookup agree with manual annotations."""
    case_counts = aggregate(annotations, ["concept", "statement"], cases="count(*)")
    best_ranks = aggregate(
        candidates.where("reviewed = concept"), LOOKUP_COLUMNS, place="min(place)"
    )
    candidate_hits = aggregate(
        best_ranks,
        ["concept"],
        first_right="count_if(place = 1)",
        shortlist_right="count(*)",
    )
    lookup_hits = aggregate(
        lookups.where("reviewed = concept"), ["concept"], resolved_right="count(*)"
    )
    count_cols = ["cases", "first_right", "shortlist_right", "resolved_right"]
    return (
        concepts.join(case_counts, ["concept", "statement"], "left")
        .join(candidate_hits, "concept", "left")
        .join(lookup_hits, "concept", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "concept", *count_cols, f"{ratio('resolved_right', 'cases')} AS accuracy"
        )
    )


def measure_recall(cases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute top-1 and shortlist recall over all (filing_id, concept, is_unknown, is_new) cases.

    The same metrics are reported separately for cases flagged with an unknown word or a new wording.
    """
    best_ranks = aggregate(
        candidates.where("reviewed = concept"),
        ["filing_id", "concept"],
        place="min(place)",
    )
    metrics = {}
    for prefix, condition in (
        ("", "true"),
        ("unknown_word_", "is_unknown"),
        ("new_wording_", "is_new"),
    ):
        metrics[f"{prefix}cases"] = count_expr = f"count_if({condition})"
        metrics[f"{prefix}first_recall"] = ratio(
            f"count_if({condition} AND place = 1)", count_expr
        )
        metrics[f"{prefix}shortlist_recall"] = ratio(
            f"count_if({condition} AND place > 0)", count_expr
        )
    return aggregate(
        cases.join(best_ranks, ["filing_id", "concept"], "left"), [], **metrics
    )
