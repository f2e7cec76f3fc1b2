"""Answer each filing's shortlist questions with a user-supplied language model.

Calls are slow and cost money, so prompts are deduplicated and replies are checkpointed after each
slice. A restart sends only prompts with no cached reply, which retries the failed calls. If
another system has already made the calls, its log can be used instead of the model.
"""

import math
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate
from marketloom.functions.numbers import parse_integer
from marketloom.operators.matching import SHARES
from marketloom.operators.resolution import (
    LOOKUP_COLUMNS,
    SHARE_COUNT_PATTERN,
    Resolver,
    parse_answers,
    resolve_by_rule,
    build_questions,
)
from marketloom.sources.scratch import ZSTD_OPTIONS, materialize
from marketloom.sources.tables import Store, Table

_INSTRUCTION = "Reply with a single integer and nothing else."
_REPLY_SCHEMA = "prompt_id string, reply string, error string"


@dataclass(frozen=True)
class LanguageModel:
    # Part of the cache key: replies are reused only for the same model name.
    name: str
    # Called once per task on the executors. Returns a function that maps a prompt to its reply.
    connect: Callable[[], Callable[[str], str]]
    # Concurrency is capped at `tasks` * `calls_per_task`; size both to the service's quota.
    tasks: int = 8
    calls_per_task: int = 1
    # Checkpoint interval: roughly this many replies can be lost if the job is interrupted.
    prompts_per_slice: int = 100_000


def model_resolver(model: LanguageModel, store: Store) -> Resolver:
    """Build a resolver that calls the model and caches replies in `store`. Concepts with no lines get no prompt."""

    def resolve(candidates: DataFrame) -> DataFrame:
        candidates = materialize(candidates)
        prompts = materialize(
            _with_prompts(build_questions(candidates), model).drop(
                "question", "context"
            ),
            **ZSTD_OPTIONS,
        )
        replies = _fetch_missing_replies(
            prompts, model, store.table("model_replies", **ZSTD_OPTIONS)
        )
        with_replies = prompts.join(replies, "prompt_id", "left")
        resolved = _parse_replies(
            with_replies, failure="if(reply IS NULL, 'call_failed', NULL)"
        )
        return resolved.unionByName(
            resolve_by_rule(candidates.where("line_no IS NULL")).select(
                resolved.columns
            )
        )

    return resolve


def logged_resolver(call_log: DataFrame) -> Resolver:
    """Build a resolver that replays a log of (filing_id, concept, replied_at, reply, error) without calling a model.

    The latest call for each question is used, even if it failed after an earlier success. Partial replies
    from failed calls are ignored. Questions with no call get the status 'not_asked'. Repeated calls are
    deduplicated map-side, before the shuffle.
    """
    question_keys = ["filing_id", "concept"]
    latest_calls = aggregate(
        call_log, question_keys, last_call="max_by(struct(reply, error), replied_at)"
    )
    failure = """CASE WHEN size(offered) = 0 THEN 'no_line'
                      WHEN last_call IS NULL THEN 'not_asked'
                      WHEN last_call.error IS NOT NULL THEN 'call_failed' END"""

    def resolve(candidates: DataFrame) -> DataFrame:
        shortlist_sql = "collect_list(struct(line_no, value_text)) FILTER (WHERE line_no IS NOT NULL)"
        # Force a sort-merge join: the log grows with the filings but compresses so well that Spark would broadcast it.
        with_replies = aggregate(
            candidates, LOOKUP_COLUMNS, offered=shortlist_sql
        ).join(latest_calls.hint("merge"), question_keys, "left")
        return _parse_replies(with_replies.selectExpr("*", "last_call.reply"), failure)

    return resolve


def _with_prompts(questions: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `prompt` column and `prompt_id`, the cache key for this model's reply."""
    prompts = questions.selectExpr(
        "*", rf"concat_ws('\n', '{_INSTRUCTION}', question, context) AS prompt"
    )
    return prompts.selectExpr(
        "*", f"sha2(concat('{model.name.encode().hex()} ', prompt), 256) AS prompt_id"
    )


def _fetch_missing_replies(
    prompts: DataFrame, model: LanguageModel, reply_cache: Table
) -> DataFrame:
    """Call the model for prompts with no cached reply, then return all successful replies as (prompt_id, reply)."""
    spark = prompts.sparkSession

    def read_successful_replies() -> DataFrame:
        return reply_cache.read().where("error IS NULL").drop("error")

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call_model = model.connect()

        def try_call_model(prompt: str) -> tuple[str | None, str | None]:
            try:
                return str(call_model(prompt)), None
            except Exception as error:
                return None, repr(error)

        with ThreadPoolExecutor(model.calls_per_task) as pool:
            for batch in batches:
                results = zip(*pool.map(try_call_model, batch["prompt"].to_pylist()))
                columns = [
                    batch["prompt_id"],
                    *(pa.array(column, pa.string()) for column in results),
                ]
                yield pa.record_batch(columns, names=["prompt_id", "reply", "error"])

    pending = prompts.select("prompt_id", "prompt").distinct()
    if reply_cache.exists():
        pending = pending.join(read_successful_replies(), "prompt_id", "left_anti")
    num_slices = max(math.ceil(prompts.count() / model.prompts_per_slice), 1)
    queue = Store(spark).table(
        "pending", part_by=f"pmod(xxhash64(prompt_id), {num_slices})", **ZSTD_OPTIONS
    )
    queue.replace(pending)
    for partition in queue.parts() or [None]:
        reply_cache.append(
            queue.read([partition])
            .repartition(model.tasks, "prompt_id")
            .mapInArrow(run_inference, _REPLY_SCHEMA)
        )
    return read_successful_replies()


def _parse_replies(replies: DataFrame, failure: str) -> DataFrame:
    """Parse each `reply` into a lookup row. A reply is an `offered` line number or, for shares, the count itself.

    `failure` is a SQL expression that returns the status of a question with no usable reply, and null otherwise.
    """
    trimmed = replies.selectExpr("*", f"{failure} AS failure").selectExpr(
        *LOOKUP_COLUMNS,
        "offered",
        "failure",
        r"if(failure IS NULL, regexp_replace(reply, r'^\s+|\s+$', ''), NULL) AS reply",
    )
    parsed = trimmed.selectExpr("*", f"{parse_integer('reply')} AS number").selectExpr(
        "*",
        f"get(filter(offered, entry -> entry.line_no = number AND concept != '{SHARES}'), 0) AS line",
    )
    return parse_answers(
        parsed.selectExpr(
            *LOOKUP_COLUMNS,
            "line.line_no",
            f"if(concept = '{SHARES}', reply, trim(line.value_text)) AS answer",
            f"""CASE WHEN failure IS NOT NULL THEN failure
                     WHEN number IS NULL THEN 'bad_reply'
                     WHEN concept != '{SHARES}' AND line IS NULL THEN 'off_list'
                     ELSE 'ok' END AS status""",
        )
    )


def _dry_run_reply(prompt: str) -> str:
    if index_match := re.search(
        r"^index = (\d+) -> .*; Value = .*\S.*\.$", prompt, re.MULTILINE
    ):
        return index_match[1]
    if "What is the index of" in prompt:
        return "none"
    count_match = re.search(SHARE_COUNT_PATTERN, prompt) or re.search(
        r"; Value = *(\S.*)\.$", prompt, re.MULTILINE
    )
    return count_match[1].replace(",", "") if count_match else "none"


# Stub model that derives replies from the prompt, to test a run and count its calls before paying for them.
DRY_RUN_MODEL = LanguageModel("dry-run", lambda: _dry_run_reply)
