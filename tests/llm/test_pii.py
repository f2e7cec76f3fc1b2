"""Test PII detection against reference regexes and held-out examples. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import queries
from marketloom.llm.pii import find_personal_data, fit_span_model
from marketloom.llm.pii_examples import generate_synthetic_examples
from marketloom.sources.scratch import materialize
from tests.comparing import rows
from tests.llm.prose import random_text


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a.b@c.de",
        "@",
        "_",
        "x",
        ".",
        " ",
        "-",
        "😀",
        "\x01",
        "1",
        "0255",
        "256",
        "10.0.0.1",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=i % 25)) for i in range(600)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )

    result_df = queries.personal_data(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in result_df.collect():
        spans = {
            kind: [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, texts[row.doc_id] or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in RULES.items()
        }
        serialized_spans = ",".join(sum(spans.values(), []))
        assert row[1:6] == (
            *map(len, spans.values()),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)


def test_model_recall_and_precision_on_held_out_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 1000, seed=1).selectExpr(
        "size(spans) AS doc_id", "text"
    )
    outcomes = rows(
        find_personal_data(holdout_df, model).selectExpr(
            "doc_id = 1", "size(spans) > 0"
        )
    )
    true_positives = outcomes.count((True, True))
    assert (
        true_positives > 0.97 * (true_positives + outcomes.count((True, False))) > 300
    )
    assert true_positives > 0.97 * (true_positives + outcomes.count((False, True)))


def test_model_recall_and_precision_on_held_out_formats(spark):
    train_df = materialize(generate_synthetic_examples(spark))
    test_df = materialize(generate_synthetic_examples(spark, 4000, seed=1))
    outcomes = []
    for fold in range(4):
        holdout_filter = f"crc32(format) % 4 = {fold}"
        holdout_df = test_df.where(holdout_filter).selectExpr(
            "size(spans) AS doc_id", "text"
        )
        result_df = find_personal_data(
            holdout_df, fit_span_model(train_df.where(f"NOT {holdout_filter}"))
        )
        outcomes += rows(result_df.selectExpr("doc_id = 1", "size(spans) > 0"))
    true_positives = outcomes.count((True, True))
    assert (
        true_positives > 0.8 * (true_positives + outcomes.count((True, False))) > 1000
    )
    assert true_positives > 0.9 * (true_positives + outcomes.count((False, True)))


def test_redacts_secrets_and_pii_but_preserves_urls_paths_and_identifiers(
    corpus, model
):
    non_pii_texts = [
        "see https://example.org/questions/11227809/why-is-sorting-faster",
        "built with x86_64-linux-gnu-gcc-12",
        "uses Base64EncoderFactoryImpl here",
        "cipher TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256 was chosen",
        "copy it to /opt/python3/site-packages/numpy",
        "call convertUtf8ToUtf16String first",
        "the ISO-8859-1-encoded-files are old",
        "photo DSC_20190704_183022_HDR.jpg",
        "pi is 3.14159265 and the population 12 345 678",
    ]
    redactions = {
        "my key is q7Xp2LmZ9vRt4KbW8nYc3HdF6s": "my key is [secret]",
        "pasted R8tK2mQx7LpZ4vNc9WbY3hFd6JsG1aEu5o by mistake": "pasted [secret] by mistake",
        "https://example.org/a?token=Qm4Tx7Lp2Vb8Nc5Rd1Kf6Hg3": "https://example.org/a?token=[secret]",
        "mobile 0151 2345678": "mobile [number]",
        "adapter 3C:5A:B4:01:9E:7F": "adapter [device]",
        "reached from 2001:db8:0:1:1:1:1:1 today": "reached from [device] today",
        "peer 2001:db8:85a3:0:0:8a2e:370:7334": "peer [device]",
    } | {text: text for text in non_pii_texts}
    result_df = find_personal_data(corpus(list(enumerate(redactions))), model)
    assert rows(result_df, "doc_id", "redacted") == list(enumerate(redactions.values()))


def test_redaction_uses_context_and_handles_edge_case_rows(corpus, model):
    digest = "9f2c4e6a8b0d1f3e5a7c9b1d2f4a6c8e0b2d4f61"
    long_text = random_text(200_000, 1)
    non_pii_texts = [
        f"commit {digest} of 2021-03-14 at 12:30:45",
        "order 5550104477",
        "a" * 200_000 + " 1",
        "1 " * 100_000,
        "",
    ]
    redactions = {
        f'😀 token = "{digest}"': '😀 token = "[secret]"',
        "Please call 5550104477 or +1 (555) 010-9999.": "Please call [number] or [phone].",
        "write to kim [at] example [dot] org or 10.0.0.1@example.org": "write to [mailbox] or [email]",
        f"{long_text} kim@example.org": f"{long_text} [email]",
        "a@b.c " * 20_000: "[email] " * 20_000,
    } | {text: text for text in non_pii_texts}
    result_df = find_personal_data(
        corpus([*enumerate(redactions), (None, None), (None, None)]), model
    )
    assert rows(result_df, "doc_id", "redacted") == [
        (None, ""),
        (None, ""),
        *enumerate(redactions.values()),
    ]


def test_untrained_model_applies_only_rules_and_empty_input_returns_no_rows(
    spark, corpus
):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert rows(
        find_personal_data(corpus([(1, "call 5550104477, a@b.c")]), untrained_model),
        "redacted",
    ) == [("call 5550104477, [email]",)]
    assert find_personal_data(corpus([]), untrained_model).isEmpty()
