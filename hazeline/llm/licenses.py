"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A phrase that allows e edits is split into e + 1 seeds. By the pigeonhole principle, every match contains
at least one seed unchanged (Wu and Manber, 1992). One pass of an Aho-Corasick automaton finds all seeds, and
only the few words around each are verified by the bounded-error matching of the `regex` library.

Texts and phrases are normalized to words (runs of letters, digits and non-ASCII characters) separated by
single spaces, with A to Z lower-cased. Matches start and end on word boundaries.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from hazeline.llm.corpus import text_or_empty, with_struct_fields

# A table for `bytes.translate` that lower-cases A to Z and maps word separators to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_MATCH_INT_FIELDS = ("word", "start", "stop", "edits")
_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        *((name, pa.int64()) for name in _MATCH_INT_FIELDS),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("notices", pa.list_(_MATCH_TYPE))]
)


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(_normalize_text(self.phrase)):
            raise ValueError(
                f"{self.phrase!r} needs more characters than it may have edits."
            )


# Common license names, allowing about one edit per ten characters, or none where that would match ordinary words.
NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("apache", "apache license", 2),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words`, the `notices` found in the whole `text`, their distinct sorted `labels`, and a `score`.

    Each match has a `label`, a `phrase`, the index of its first `word`, its `start` and `stop` code point
    offsets, and its number of `edits`. Positions are zero-based. All exact matches are reported; a fuzzy
    match is dropped if it overlaps a match of the same phrase that is better, or equally good and earlier.
    The score is 1 minus the best match's edits per phrase character, or 0 if nothing matches. A null text
    has no words. Rows are processed independently.
    """

    def scan(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(notices)
        for texts in text_batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
            )

    scanned = with_struct_fields(
        docs, arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))(text_or_empty("text"))
    )
    scores = transform(
        "notices", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    best_score = coalesce(array_max(scores), lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(col("notices")), "score": best_score}
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels of an array of matches."""
    return sort_array(array_distinct(matches["label"]))


class _Scanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = [
            Notice(notice.label, _normalize_text(notice.phrase), notice.max_edits)
            for notice in notices
        ]
        self._verifiers = [
            [
                regex.compile(f"(?:{re.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self._notices
        ]
        occurrences_by_seed = defaultdict(list)
        for notice_index, notice in enumerate(self._notices):
            n_seeds = notice.max_edits + 1
            for start, stop in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                occurrences_by_seed[notice.phrase[start:stop]].append(
                    (notice_index, stop)
                )
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in occurrences_by_seed.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        candidate_starts = defaultdict(set)
        for end_index, occurrences in (
            self._seeds.iter(normalized) if self._notices else ()
        ):
            for notice_index, seed_stop in occurrences:
                candidate_starts[notice_index].add(end_index + 1 - seed_stop)
        matches = [
            (*match, index)
            for index, starts in candidate_starts.items()
            for match in self._verify(index, normalized, starts)
        ]
        return normalized.count(" ") + bool(normalized), (
            self._locate(text, normalized, sorted(matches)) if matches else []
        )

    def _verify(
        self, notice_index: int, normalized: str, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, stop, edits) for a notice's matches near the candidate offsets given by its seeds."""
        phrase_length = len(self._notices[notice_index].phrase)
        max_edits = self._notices[notice_index].max_edits
        verifiers = self._verifiers[notice_index]

        def get_search_range(position: int) -> range:
            return range(
                max(position - max_edits, 0),
                min(position + max_edits, len(normalized)) + 1,
            )

        spans = {
            (start, stop)
            for candidate_start in candidate_starts
            for start in get_search_range(candidate_start)
            if start == 0 or normalized[start - 1] == " "
            for stop in get_search_range(candidate_start + phrase_length)
            if stop > start and (stop == len(normalized) or normalized[stop] == " ")
        }
        matches = [
            (
                next(
                    edits
                    for edits, verifier in enumerate(verifiers)
                    if verifier.fullmatch(span_text)
                ),
                start,
                stop,
            )
            for start, stop in spans
            if verifiers[-1].fullmatch(span_text := normalized[start:stop])
        ]
        covered = set()
        for edits, start, stop in sorted(matches):
            if edits == 0 or covered.isdisjoint(range(start, stop)):
                covered.update(range(start, stop))
                yield start, stop, edits

    def _locate(
        self, text: str, normalized: str, matches: Sequence[tuple[int, int, int, int]]
    ) -> list[tuple]:
        """Map offsets in the normalized text to word indices and offsets in the original text."""
        normalized_boundaries, original_boundaries = (
            _find_word_boundaries(variant)
            for variant in (
                normalized,
                text.encode().translate(_NORMALIZATION_TABLE).decode(),
            )
        )
        mapped_matches = []
        for start, stop, edits, notice_index in matches:
            start_index, stop_index = np.searchsorted(
                normalized_boundaries, [start, stop]
            )
            notice = self._notices[notice_index]
            mapped_matches.append(
                (
                    notice.label,
                    notice.phrase,
                    start_index // 2,
                    original_boundaries[start_index],
                    original_boundaries[stop_index],
                    edits,
                )
            )
        return mapped_matches


def _find_word_boundaries(text: str) -> np.ndarray:
    """Return the interleaved start and stop offsets of all space-separated words."""
    is_word_char = np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(" ")
    return np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
