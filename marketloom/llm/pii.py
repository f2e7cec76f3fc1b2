"""PII detection and redaction using only built-in Spark SQL functions.

High-recall regexes generate candidate spans, which may overlap. Boosted trees score each candidate on
its format and context, and per-kind thresholds tuned on held-out formats select the spans to redact.
Spans that pass a strict rule, such as a card's Luhn check, are redacted regardless of the model. The
trees are compiled into a SQL expression, so texts are scanned without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marketloom.llm.boosting import Ensemble
from marketloom.llm.corpus import select_texts
from marketloom.llm.spans import let, running_max_end, replace_spans, prefix_scan

_CONTEXT_CHARS = 32
_NUM_FOLDS = 5
# Higher than any probability, so it disables redaction.
_NEVER_REDACT_THRESHOLD = 2.0
_MARKER = "\x01"
# Every pattern requires one of these characters, so a single search rules out most prose.
_PREFILTER_PATTERN = r"[0-9@:(\[]"

_DIGITS_SQL = "regexp_replace(c.value, '[^0-9]', '')"
_LUHN_SQL = (
    f"aggregate(transform(split(reverse({_DIGITS_SQL}), ''), (d, i) -> ascii(if(i % 2 = 0, d, "
    "translate(d, '0123456789', '0246813579'))) - 48), 0, (total, d) -> total + d) % 10 = 0"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for candidate spans of one kind. If set, `rule` (a SQL predicate on `c.value`) replaces the model."""

    kind: str
    pattern: str
    rule: str | None = None


# Lookbehinds and possessive quantifiers keep matching linear in the text length for any input.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(c.value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS_SQL}) BETWEEN 16 AND 19 AND {_LUHN_SQL}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS_SQL}) BETWEEN 8 AND 15"
    ),
    CandidateGenerator("number", r"[(0-9](?<![\w+].)(?:[ ().-]{0,2}[0-9]){6,18}(?!\w)"),
    CandidateGenerator(
        "secret", r"(?<![\w/+-])(?=[\w/+-]{16})(?=[A-Za-z_/+-]*+[0-9])[\w/+-]++"
    ),
    CandidateGenerator(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[](?i:at)[)\]] ?[\w-]++(?:(?:\.| ?[(\[](?i:dot)[)\]] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "device", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
)
PII_KINDS = tuple(generator.kind for generator in CANDIDATE_GENERATORS)
RULE_BASED_KINDS = tuple(
    generator.kind for generator in CANDIDATE_GENERATORS if generator.rule
)

# Context keywords before a span that indicate whether it is PII.
_PERSONAL_CUES = (
    "call|phone|tel|fax|mobile|cell|ssn|social|card|account|iban|contact|mail|address"
)
_SECRET_CUES = "key|token|secret|passw|bearer|auth|credential"
_NON_PII_CUES = "order|invoice|isbn|serial|version|build|commit|sha|md5|checksum|total|page|ref|ticket"

# Common formats for dates, year sequences, decimals, numbers with thousands separators and ISBNs.
_DATE_AND_NUMBER_PATTERNS = (
    "(19|20)[0-9]{2}[.-][01]?[0-9][.-][0-3]?[0-9]( [0-9]{1,2})?",
    "[0-3]?[0-9][.-][0-3]?[0-9][.-](19|20)[0-9]{2}",
    "(1[5-9]|20)[0-9]{2}([ -](1[5-9]|20)[0-9]{2})++",
    "[0-9]++[.][0-9]++",
    "[0-9]{1,3}([ .][0-9]{3})++",
    "97[89](-[0-9]++){4}",
)

_CHAR_COUNT_PATTERNS = {
    "digits": "[0-9]",
    "upper": "[A-Z]",
    "lower": "[a-z]",
    "dashes": "-",
    "dots": "[.]",
    "spaces": " ",
    "colons": ":",
}
FEATURES = {
    **{
        f"is_{kind}": f"c.kind = '{kind}'"
        for kind in PII_KINDS
        if kind not in RULE_BASED_KINDS
    },
    "length": "length(c.value)",
    **{
        name: f"regexp_count(c.value, '{pattern}')"
        for name, pattern in _CHAR_COUNT_PATTERNS.items()
    },
    "groups": "regexp_count(c.value, '[0-9A-Za-z]+')",
    "first_group": "length(regexp_extract(c.value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9A-Za-z]+', 0))",
    "switches": "regexp_count(c.value, '[0-9][A-Za-z]|[a-z][A-Z]')",
    # Random strings tend to have long alphanumeric runs, frequent character class transitions and no real words.
    "longest_group": "array_max(transform(split(c.value, '[^0-9A-Za-z]'), part -> length(part)))",
    "switch_share": "regexp_count(c.value, '[0-9][A-Za-z]|[a-z][A-Z]') / length(c.value)",
    "word_share": "1 - length(regexp_replace(c.value, '[A-Z]?[a-z]{3,}+', '')) / length(c.value)",
    "vowel_share": "regexp_count(c.value, '(?i)[aeiou]') / greatest(regexp_count(c.value, '[A-Za-z]'), 1)",
    "shortest_group": "array_min(transform(regexp_extract_all(c.value, '[0-9A-Za-z]+', 0), part -> length(part)))",
    "group_widths": "size(array_distinct(transform(split(c.value, '[^0-9A-Za-z]+'), part -> length(part))))",
    "like_date_or_figure": f"c.value RLIKE '^({'|'.join(_DATE_AND_NUMBER_PATTERNS)})$'",
    "like_hardware_address": "contains(c.value, '::') OR regexp_count(c.value, ':') IN (5, 7)",
    "leading_zero": "startswith(c.value, '0')",
    "bracketed": "startswith(c.value, '(')",
    "hexadecimal": "c.value RLIKE '^[0-9a-fA-F-]++$'",
    "has_year": "c.value RLIKE '(?<![0-9])(19|20)[0-9]{2}(?![0-9])'",
    "personal_cue": f"c.before RLIKE '(?i)(?<![a-z])({_PERSONAL_CUES})'",
    "secret_cue": f"c.before RLIKE '(?i){_SECRET_CUES}'",
    "harmless_cue": f"c.before RLIKE '(?i)(?<![a-z])({_NON_PII_CUES})(?![a-z])'",
    "assigned": "c.before RLIKE '[=:] ?.?$'",
    "after_dotted_name": "c.before RLIKE '[A-Za-z0-9][.]$'",
    "before_extension_or_call": "c.after RLIKE '^([.][a-z]|[(])'",
    "has_unit": "c.after RLIKE '(?i)^ ?(%|usd|eur|km|kg|bytes|people)'",
}


@dataclass(frozen=True)
class SpanModel:
    """A calibrated tree ensemble and the minimum probability for redaction of each kind without a rule."""

    ensemble: Ensemble
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    miss_cost: float = 1.0,
    max_candidates: int = 50_000,
    num_trees: int = 30,
    depth: int = 4,
) -> SpanModel:
    """Train a span classifier on rows with a `text` and the `spans` (start, end) of all PII in it.

    Up to `max_candidates` candidate spans are sampled by hash. Real text contains formats missing from
    the examples, so each span also gets an out-of-fold score, with folds grouped by `format` (or by text
    if that column is absent). These scores calibrate the probabilities and select each kind's
    lowest-cost threshold of at least 0.5, where a false negative costs as much as `miss_cost` false
    positives. A kind with no positive examples is never redacted.
    """
    group_key = col("format" if "format" in examples.columns else "text").alias(
        "format"
    )
    candidates_df = examples.select(
        "text",
        "spans",
        group_key,
        explode(_candidates(coalesce("text", lit("")))).alias("c"),
    )
    labeled_df = candidates_df.where(~col("c.kind").isin(*RULE_BASED_KINDS)).selectExpr(
        "xxhash64(text, c) AS draw",
        f"pmod(xxhash64(format), {_NUM_FOLDS}) AS fold",
        "c.kind",
        f"{_feature_array_sql()} AS features",
        "coalesce(exists(spans, s -> s.start = c.start AND s.end = c.end), false) AS label",
    )
    sample = labeled_df.orderBy("draw").limit(max_candidates).collect()
    features = np.array([row.features for row in sample], float).reshape(
        -1, len(FEATURES)
    )
    kinds = np.array([row.kind for row in sample], str)
    labels = np.array([row.label for row in sample], bool)
    folds = np.array([row.fold for row in sample], int)
    margins = np.zeros(len(sample))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        margins[held_out] = Ensemble.fit(
            features[~held_out], labels[~held_out], num_trees, depth
        ).margins(features[held_out])
    ensemble = Ensemble.fit(features, labels, num_trees, depth).calibrated(
        margins, labels
    )
    probs = ensemble.probabilities(margins)
    kind_masks = {
        kind: kinds == kind for kind in PII_KINDS if kind not in RULE_BASED_KINDS
    }
    return SpanModel(
        ensemble,
        {
            kind: _select_threshold(probs[mask], labels[mask], miss_cost)
            for kind, mask in kind_masks.items()
        },
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return doc_id, `spans` sorted by start and the `redacted` text for each input row.

    Each span has a start and exclusive end in code points, a kind and a probability (1 for rule-based
    matches). Model-detected spans nested in another span are dropped. In `redacted`, each span is
    replaced by its kind in brackets, and overlapping spans collapse into the first one's placeholder.

    Texts are scanned in full regardless of length, and null texts become empty strings. Ids are passed
    through, so they may be null or duplicated. Empty input returns no rows.
    """
    rule_cases = " ".join(
        f"WHEN '{gen.kind}' THEN double({gen.rule})"
        for gen in CANDIDATE_GENERATORS
        if gen.rule
    )
    model_sql = (
        f"transform(array({_feature_array_sql()}), x -> {model.ensemble.sql('x')})[0]"
    )
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold!r}D"
        for kind, threshold in model.thresholds.items()
    )
    probability_sql = f"CASE c.kind {rule_cases} ELSE {model_sql} END"
    scored_sql = f"transform(candidates, c -> struct(c.start, c.end, c.kind, {probability_sql} AS probability))"
    pii_spans = expr(
        f"filter({scored_sql}, s -> s.probability >= CASE s.kind {threshold_cases} ELSE 1 END)"
    )
    candidates_df = select_texts(docs).withColumn(
        "candidates", _candidates(col("text"))
    )
    detected_df = candidates_df.select(
        "doc_id", "text", _drop_nested_spans(pii_spans).alias("spans")
    )
    redacted = replace_spans(
        col("text"), col("spans"), lambda span: concat(lit("["), span["kind"], lit("]"))
    )
    return detected_df.select("doc_id", "spans", redacted.alias("redacted"))


def _feature_array_sql() -> str:
    return f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})"


def _candidates(text: Column) -> Column:
    """Return the matches of all generators, each with kind, start, end, value and before/after context."""
    candidates = let(
        replace(text, lit(_MARKER), lit("\x02")),
        lambda sanitized: concat(
            *(_matches(sanitized, generator) for generator in CANDIDATE_GENERATORS)
        ),
    )
    return when(text.rlike(_PREFILTER_PATTERN), candidates).otherwise(array())


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's matches as candidate spans.

    Wrapping each match in markers and splitting on them yields alternating gaps and matches, whose
    cumulative lengths give the offsets.
    """

    def build_candidate(segments: Column, ends: Column, i: Column) -> Column:
        return struct(
            lit(generator.kind).alias("kind"),
            ends[i - 1].alias("start"),
            ends[i].alias("end"),
            segments[i].alias("value"),
            right(segments[i - 1], lit(_CONTEXT_CHARS)).alias("before"),
            left(segments[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    def build_spans(segments: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(0), size(segments) - 1), lambda i: i % 2 == 1
        )
        offsets = prefix_scan(
            transform(segments, lambda segment: length(segment)), lambda a, b: a + b
        )
        return let(
            offsets,
            lambda ends: transform(
                match_indices, lambda i: build_candidate(segments, ends, i)
            ),
        )

    return let(
        split(
            regexp_replace(text, generator.pattern, f"{_MARKER}$0{_MARKER}"), _MARKER
        ),
        build_spans,
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start (ties: longest, then rule-based) and drop model-detected ones nested in an earlier span."""

    def is_rule_based(span: Column) -> Column:
        return span["kind"].isin(*RULE_BASED_KINDS)

    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: is_rule_based(s) | (s["end"] > max_ends[i])
            ),
        )

    keyed_spans = transform(
        spans,
        lambda s: struct(s["start"], -s["end"], ~is_rule_based(s), s.alias("span")),
    )
    return let(sort_array(keyed_spans)["span"], drop_nested)


def _select_threshold(probs: np.ndarray, labels: np.ndarray, miss_cost: float) -> float:
    """Return the lowest threshold of at least 0.5 that minimizes misclassification cost.

    Only thresholds just above a negative example's probability can improve on 0.5.
    """
    if not labels.any():
        return _NEVER_REDACT_THRESHOLD
    positives = np.sort(probs[labels])
    negatives = np.sort(probs[~labels])
    thresholds = np.append(
        0.5, np.nextafter(negatives[negatives >= 0.5], _NEVER_REDACT_THRESHOLD)
    )
    costs = (
        miss_cost * positives.searchsorted(thresholds)
        + len(negatives)
        - negatives.searchsorted(thresholds)
    )
    return float(thresholds[costs.argmin()])
