"""Detection of short licence notices using fuzzy matching.

If a phrase is split into k + 1 seeds, any match with at most k edits contains one of them unchanged.
A single Aho-Corasick pass finds exact matches of all seeds; the `regex` library's fuzzy matching then
verifies only a small window around each seed hit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marketloom.llm.corpus import select_texts
from marketloom.llm.text import BY_PUNCTUATION_LOWER, SPACE, Words, chunk_batches

_RESULT_SCHEMA = (
    "doc_id long, n_words long, "
    "notices array<struct<label: string, phrase: string, edits: int, word: long, start: int, end: int>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a licence, written as lower-case words separated by single spaces.

    `name` must match exactly, because it is so short that one edit would turn it into a different word.
    A notice marked `is_generic` is suppressed when a more specific one starts at the same word.
    """

    label: str
    phrase: str
    name: str = ""
    is_generic: bool = False

    def __post_init__(self) -> None:
        words = self.phrase.encode().translate(BY_PUNCTUATION_LOWER).split()
        if not words or b" ".join(words).decode() != self.phrase:
            raise ValueError(
                f"{self.phrase!r} must be lower-case words without punctuation"
            )

    @property
    def max_edits(self) -> int:
        """Maximum edit distance: one edit per ten characters, capped at three."""
        return min(len(self.phrase) // 10, 3)

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into `max_edits + 1` seeds, each paired with its end offset."""
        offsets = (
            np.linspace(0, len(self.phrase), self.max_edits + 2)
            .round()
            .astype(int)
            .tolist()
        )
        return ((self.phrase[start:end], end) for start, end in pairwise(offsets))

    def patterns(self) -> "list[regex.Pattern]":
        """Compile space-delimited patterns allowing 0, 1, ... edits, so the first to match has the fewest edits."""
        return [
            regex.compile(f" (?:{regex.escape(self.phrase)}){{e<={edits}}} ")
            for edits in range(self.max_edits + 1)
        ]


CORE_NOTICES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", name="mit"),
)
NOTICES = (
    *CORE_NOTICES,
    Notice("agpl", "affero general public license"),
    Notice("lgpl", "lesser general public license"),
    Notice("gfdl", "gnu free documentation license"),
    Notice("mpl", "mozilla public license"),
    Notice("epl", "eclipse public license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("cc-by", "creative commons attribution", is_generic=True),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
    Notice("cc-by-nd", "creative commons attribution noderivs"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "public domain dedication"),
    Notice("reserved", "all rights reserved"),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return doc_id, n_words and the matched `notices`, ordered by position, for each row of `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match
    covers whole words and has label, phrase, edits, word (0-based index of its first word), and start and
    end as code point offsets in the original text. Every exact match is reported; a fuzzy match is dropped
    if it overlaps a match of the same phrase with fewer edits, or an earlier one with as many. Texts are
    never truncated, and null texts have no words. IDs are passed through, so they may be null or
    duplicated. Empty input returns an empty result. No shuffle is required.
    """
    if not notices:
        raise ValueError("there are no notices to look for")
    return select_texts(docs).mapInArrow(
        partial(_scan_batches, tuple(notices)), _RESULT_SCHEMA
    )


class _NoticeMatch(NamedTuple):
    edits: int
    first: int
    stop: int
    notice: int


class _NoticeScanner:
    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        for notice_id, notice in enumerate(notices):
            for seed, end in notice.seeds():
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice_id, end)])
        self.seeds.make_automaton()
        self.patterns = [notice.patterns() for notice in notices]

    def finds(self, words: Words) -> list[_NoticeMatch]:
        """Return the notice matches in `words`, ordered by position."""
        keep_mask = words.data != SPACE
        keep_mask[words.ends] = True
        # Every word is delimited by single spaces, so the i-th space precedes word i.
        normalised = " " + words.data[keep_mask].tobytes().decode(errors="replace")
        candidates = {
            (notice_id, seed_pos + 1 - end, seed_pos)
            for seed_pos, entries in self.seeds.iter(normalised)
            for notice_id, end in entries
        }
        if not candidates:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalised.encode("utf-32-le"), "<u4") == SPACE
        )
        text_offsets = space_offsets[words.bounds]
        matches = {
            match
            for candidate in candidates
            for match in self._verify(
                normalised, space_offsets, text_offsets, *candidate
            )
        }
        specific_starts = {
            match.first
            for match in matches
            if not self.notices[match.notice].is_generic
        }
        matches = {
            match
            for match in matches
            if not (
                self.notices[match.notice].is_generic and match.first in specific_starts
            )
        }
        return sorted(
            _drop_overlapping_matches(matches),
            key=lambda match: (match.first, match.notice),
        )

    def _verify(
        self,
        normalised: str,
        space_offsets: np.ndarray,
        text_offsets: np.ndarray,
        notice_id: int,
        expected_start: int,
        seed_pos: int,
    ) -> list[_NoticeMatch]:
        """Return a notice's matches with the fewest edits near `expected_start`, within the text containing the seed."""
        notice = self.notices[notice_id]
        text_index = max(text_offsets.searchsorted(seed_pos) - 1, 0)
        start = max(expected_start - notice.max_edits - 1, text_offsets[text_index])
        end = (
            min(
                expected_start + len(notice.phrase) + notice.max_edits,
                text_offsets[text_index + 1],
            )
            + 1
        )
        for edits, pattern in enumerate(self.patterns[notice_id]):
            candidates = pattern.finditer(normalised[start:end], overlapped=True)
            if matches := [
                match for match in candidates if f" {notice.name}" in match[0]
            ]:
                word_spans = space_offsets.searchsorted(
                    [
                        (start + match.start(), start + match.end() - 1)
                        for match in matches
                    ]
                )
                return [
                    _NoticeMatch(edits, first, stop, notice_id)
                    for first, stop in word_spans.tolist()
                ]
        return []


def _drop_overlapping_matches(matches: set[_NoticeMatch]) -> Iterator[_NoticeMatch]:
    covered: set[tuple[int, int]] = set()
    for match in sorted(matches):
        positions = {(match.notice, word) for word in range(match.first, match.stop)}
        if match.edits == 0 or covered.isdisjoint(positions):
            covered |= positions
            yield match


def _scan_batches(
    notices: tuple[Notice, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = _NoticeScanner(notices)
    labels = pa.array([notice.label for notice in notices])
    phrases = pa.array([notice.phrase for notice in notices])
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"], BY_PUNCTUATION_LOWER)
        edits, first, stop, notice_ids = (
            np.array(scanner.finds(words), np.int64).reshape(-1, 4).T
        )
        word_indices = first - words.bounds[words.text_of(first)]
        matches = pa.StructArray.from_arrays(
            [
                labels.take(notice_ids),
                phrases.take(notice_ids),
                edits.astype(np.int32),
                word_indices,
                *words.spans(first, stop),
            ],
            ["label", "phrase", "edits", "word", "start", "end"],
        )
        matches_by_text = pa.ListArray.from_arrays(
            np.searchsorted(first, words.bounds).astype(np.int32), matches
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "notices": matches_by_text,
            }
        )
