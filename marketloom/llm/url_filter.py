"""Filter pages by URL host and path against allow/block rule lists of any size.

Rules are stored as arrays sorted by their 64-bit xxHash. Each executor fetches those files once and
its tasks memory-map them, so they share one copy and load only the memory pages that they probe.
Each URL is expanded into all candidate rule keys, whose hashes are looked up by binary search.
Matches are verified against the full rule text. The input pages are not shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftright,
    transform,
    when,
    xxhash64,
)

from marketloom.functions.columns import aggregate
from marketloom.llm.corpus import join_by_id
from marketloom.llm.shipping import distribute_as_files
from marketloom.llm.text import counts_to_offsets, concat_texts, ranges
from marketloom.operators.embeddings import ascii_lower
from marketloom.operators.lookups import Lookup
from marketloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_VERDICT_SCHEMA = "page_id long, host string, path string, rule string, blocks boolean"


class UrlRuleMatcher:
    """Matches URLs against a table of (host, path, verdict) rules.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match takes precedence, with ties broken by the longer host. A null path is treated as empty and
    matches every path; other paths get a leading slash if missing. A rule listed with both verdicts blocks.
    Rules without a host, or with a verdict other than 'allow' or 'block', are ignored.

    Rule lists larger than `mapped_bytes` are joined on the candidate keys instead of being distributed
    to the executors, with the same result. Lowering `digest_bits` only adds hash collisions to filter out.
    """

    def __init__(
        self,
        rules: DataFrame,
        mapped_bytes: int = 4 << 30,
        file_bytes: int = 64 << 20,
        digest_bits: int = 64,
    ) -> None:
        self._rules = Lookup.store(_normalise_rules(rules))
        self._digest_bits = digest_bits
        # Both lists are small enough to collect: n distinct lengths require about n^2/2 bytes of rules.
        self._labels, self._path_lengths = self._rules.table.agg(
            collect_set("labels"), collect_set("path_length")
        ).first()
        self._files = (
            self._distribute(file_bytes) if self._rules.size <= mapped_bytes else None
        )

    def judge(self, pages: DataFrame, otherwise: Verdict = ALLOW) -> DataFrame:
        """Return page_id, host, path, rule and verdict for each row of `pages` (page_id, url).

        The host runs from the first '://' to '/', '?' or '#', with A-Z lower-cased; the path runs from
        there to '?' or '#'. Both are empty if the URL is null or has no '://'. If no rule matches, `rule`
        is null and the verdict is `otherwise`. URLs are never truncated, null and duplicate ids are
        preserved, other columns are ignored, and empty input produces an empty result.
        """
        host, path = (
            f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', {group})"
            for group in (1, 2)
        )
        urls = pages.selectExpr(
            "bigint(page_id) AS page_id",
            f"{ascii_lower(host)} AS host",
            f"{path} AS path",
        )
        if self._files is None:
            results = self._by_join(urls)
        else:
            hashed = urls.withColumn(
                "digests", transform(self._forms(), lambda key: self._digest(key))
            )
            results = hashed.mapInArrow(
                partial(_match_url_batches, self._files), _VERDICT_SCHEMA
            )
        verdict = (
            when(col("blocks"), BLOCK).when(~col("blocks"), ALLOW).otherwise(otherwise)
        )
        return results.select(
            "page_id", "host", "path", "rule", verdict.alias("verdict")
        )

    def allowed(self, pages: DataFrame, otherwise: Verdict = ALLOW) -> DataFrame:
        """Return the rows of `pages` whose id is non-null and has no blocked URL, keeping all columns."""
        blocked_ids = (
            self.judge(pages, otherwise)
            .where(col("verdict") == BLOCK)
            .select("page_id")
            .distinct()
        )
        return join_by_id(
            pages.where("page_id IS NOT NULL"), Lookup.store(blocked_ids), "anti"
        )

    def _digest(self, text: Column) -> Column:
        return shiftright(xxhash64(text), 64 - self._digest_bits)

    def _forms(self) -> Column:
        """Build a URL's candidate rule keys, limited to the host label counts and path lengths in the rule list."""
        label_counts = F.filter(
            _int_array_literal(self._labels),
            lambda count: count <= _count_host_labels(col("host")),
        )
        path_lengths = F.filter(
            _int_array_literal(self._path_lengths),
            lambda length: length <= F.length("path"),
        )

        def build_domain_keys(label_count: Column) -> Column:
            domain = call_function(
                "substring_index", col("host"), lit("."), -label_count
            )
            return transform(
                path_lengths, lambda length: concat(domain, left("path", length))
            )

        return flatten(transform(label_counts, build_domain_keys))

    def _distribute(self, file_bytes: int) -> list[str]:
        """Distribute the rules as files range-partitioned by digest, so each lookup searches only one file."""
        hashed = self._rules.table.withColumn("digest", self._digest(col("rule")))
        scaled_digest = col("digest") / 2.0**self._digest_bits + 0.5
        grouped = hashed.withColumn(
            "file", floor(scaled_digest * (self._rules.size // file_bytes + 1))
        ).groupBy("file")
        return distribute_as_files(
            grouped.applyInArrow(_serialize_sorted_rules, "content binary")
        )

    def _by_join(self, urls: DataFrame) -> DataFrame:
        indexed_urls = materialize(
            urls.withColumn("row", monotonically_increasing_id())
        )
        matches = self._rules.join_skewed(
            indexed_urls.select("row", explode(self._forms()).alias("rule"))
        )
        best_matches = aggregate(
            matches,
            ["row"],
            rule="max_by(rule, precedence)",
            blocks="max_by(blocks, precedence)",
        )
        return indexed_urls.join(best_matches, "row", "left")


def _int_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(sorted(values))), "array<int>")


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Normalise the valid rules and deduplicate them by `rule`, the concatenation of host and path."""
    path = "CASE WHEN coalesce(path, '') = '' THEN '' WHEN startswith(path, '/') THEN path ELSE concat('/', path) END"
    valid_rules = rules.where(
        f"host != '' AND NOT contains(host, '/') AND verdict IN ('{ALLOW}', '{BLOCK}')"
    )
    normalised = valid_rules.selectExpr(
        f"{ascii_lower('host')} AS host", f"{path} AS path", "verdict"
    )
    return aggregate(
        normalised, ["host", "path"], blocks=f"bool_or(verdict = '{BLOCK}')"
    ).select(
        concat("host", "path").alias("rule"),
        "blocks",
        expr(
            "shiftleft(bigint(length(host) + length(path)), 32) + length(host) AS precedence"
        ),
        octet_length("host").alias("host_bytes"),
        _count_host_labels(col("host")).alias("labels"),
        F.length("path").alias("path_length"),
    )


def _serialize_sorted_rules(rules: pa.Table) -> pa.Table:
    """Sort the rules by digest and serialise them as an Arrow IPC stream, which supports zero-copy reads."""
    sorted_rules = rules.select(
        ["digest", "rule", "host_bytes", "precedence", "blocks"]
    ).sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_rules.schema) as writer:
        writer.write_table(sorted_rules.combine_chunks())
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _match_url_batches(
    files: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rule_batches = [
        pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
        for name in files
    ]
    for urls in batches:
        rule = pa.nulls(len(urls), pa.string())
        is_blocked = pa.nulls(len(urls), pa.bool_())
        if rule_batches:
            best_matches = _select_best_matches(
                _verify_matches(
                    _find_digest_matches(rule_batches, urls["digests"]), urls
                ),
                len(urls),
            )
            rule = best_matches["rule"]
            is_blocked = best_matches["blocks"]
        yield urls.drop_columns("digests").append_column("rule", rule).append_column(
            "blocks", is_blocked
        )


def _find_digest_matches(
    rule_batches: list[pa.RecordBatch], digests: pa.ListArray
) -> pa.RecordBatch:
    """Return every rule matching one of a URL's digests, with that URL's row index in the `url` column."""
    probes, url_indices = (
        digests.flatten().to_numpy(),
        pc.list_parent_indices(digests).to_numpy(),
    )
    # Sort the probes so that each memory-mapped file is accessed in a single forward pass.
    order = np.argsort(probes)
    probes, url_indices, match_batches = probes[order], url_indices[order], []
    for rules in rule_batches:
        rule_digests = rules["digest"].to_numpy()
        in_range = slice(
            probes.searchsorted(rule_digests[0]),
            probes.searchsorted(rule_digests[-1], "right"),
        )
        starts, stops = (
            rule_digests.searchsorted(probes[in_range], side)
            for side in ("left", "right")
        )
        matches = rules.take(ranges(starts, stops - starts))
        match_batches.append(
            matches.append_column(
                "url", pa.array(url_indices[in_range].repeat(stops - starts))
            )
        )
    return pa.concat_batches(match_batches)


def _verify_matches(matches: pa.RecordBatch, urls: pa.RecordBatch) -> pa.RecordBatch:
    """Filter out hash collisions: '.<rule>' must occur in '.<host><path>' with both hosts ending at the same offset."""
    rows = matches["url"].to_numpy()
    url_bytes, url_offsets = concat_texts(
        pc.binary_join_element_wise(".", urls["host"], urls["path"], "")
    )
    starts = (
        url_offsets[rows]
        + pc.binary_length(urls["host"]).to_numpy()[rows]
        - matches["host_bytes"].to_numpy()
    )
    lengths = pc.binary_length(matches["rule"]).to_numpy() + 1
    lengths = np.where(
        (starts >= url_offsets[rows]) & (starts + lengths < url_offsets[rows + 1]),
        lengths,
        0,
    )
    buffers = (
        counts_to_offsets(lengths),
        np.frombuffer(url_bytes, np.uint8)[ranges(starts, lengths)],
    )
    substrings = pa.Array.from_buffers(
        pa.large_binary(), len(matches), [None, *map(pa.py_buffer, buffers)]
    )
    return matches.filter(
        pc.equal(
            substrings,
            pc.binary_join_element_wise(".", matches["rule"], "").cast(
                pa.large_binary()
            ),
        )
    )


def _select_best_matches(matches: pa.RecordBatch, num_urls: int) -> pa.RecordBatch:
    """Return the highest-precedence matching rule for each URL, or a row of nulls if none matches."""
    order = np.argsort(-matches["precedence"].to_numpy())
    url_indices, first_positions = np.unique(
        matches["url"].to_numpy()[order], return_index=True
    )
    best_indices = np.full(num_urls, -1)
    best_indices[url_indices] = order[first_positions]
    return matches.take(pa.array(best_indices, mask=best_indices < 0))
