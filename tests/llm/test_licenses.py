"""Tests that seed-based license matching agrees with a brute-force search. Misspelled notices are synthetic."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries
from hazeline.llm.licenses import Notice, scan_licenses
from tests.llm import corpora
from tests.llm.corpora import normalized_words, documents, random_words
from tests.support import assert_same_rows, collect_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_best_match_agrees_with_brute_force(spark):
    notice = Notice("gpl", "general public license", 3)
    rng = random.Random(8)
    texts = []
    for _ in range(400):
        characters = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", " ", "é", "l"]
            )
        texts.append(
            rng.choice(["", "a ", "under the "])
            + "".join(characters)
            + rng.choice(["", ", v 3"])
        )

    for row in scan_licenses(documents(spark, enumerate(texts)), [notice]).collect():
        words = normalized_words(row.text)
        ngrams = (
            " ".join(words[start:stop])
            for start, stop in combinations(range(len(words) + 1), 2)
        )
        min_edits = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [match.edits for match in row.notices] == [min_edits] * (min_edits <= 3)
        for match in row.notices:
            assert (
                edit_distance(
                    " ".join(normalized_words(row.text[match.start : match.stop])),
                    notice.phrase,
                )
                == min_edits
            )


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 É -- MIT\n\tLicence; (CC-BY cc by) permit licenses"
    row = scan_licenses(documents(spark, [(1, text)])).first()
    actual = [
        (match.label, match.word, text[match.start : match.stop], match.edits)
        for match in row.notices
    ]
    assert actual == [
        ("mit", 2, "MIT\n\tLicence", 1),
        ("cc-by", 4, "CC-BY", 0),
        ("cc-by", 6, "cc by", 0),
    ]
    assert (row.n_words, row.labels, row.score) == (10, ["cc-by", "mit"], 1.0)


def test_exact_matches_can_overlap(spark):
    row = scan_licenses(
        documents(spark, [(1, "free free free")]), [Notice("free", "Free, free", 1)]
    ).first()
    assert [match.word for match in row.notices] == [0, 1]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = " ".join(random_words("long", 100_000)) + " Apache Lisense"
    docs = corpora.with_clashing_columns(
        documents(
            spark,
            [(None, text) for text in [*corpora.EDGE_CASE_TEXTS, long_text, long_text]],
        )
    )
    expected = [
        (len(normalized_words(text)), [], 0.0) for text in corpora.EDGE_CASE_TEXTS
    ] + [(100_002, ["apache"], 13 / 14)] * 2
    assert_same_rows(
        collect_rows(scan_licenses(docs).select("n_words", "labels", "score")), expected
    )
    assert (
        scan_licenses(docs, []).filter("score > 0").collect()
        == scan_licenses(docs.limit(0)).collect()
        == []
    )


def test_rejects_phrase_shorter_than_seed_count():
    with pytest.raises(ValueError):
        Notice("short", "cc", 2)


def test_license_scan_query_counts_all_exact_matches(spark, medium_data):
    labels = dict(
        zip(queries.BASE_PHRASES, ["gpl", "apache", "cc-by", "mit"], strict=True)
    )
    expected = []
    for doc_id, text in collect_rows(
        pq.read_table(f"{medium_data}/documents.parquet", columns=["doc_id", "text"])
    ):
        words = normalized_words(text)
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (2, 4)
            for n in range(len(words) - size + 1)
        )
        matches = [(start, labels[ngram]) for start, ngram in ngrams if ngram in labels]
        starts = [start for start, _ in matches]
        joined_labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                joined_labels,
            )
        )
    actual = queries.license_scan(spark, medium_data).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert any(row.labels != row.base_labels for row in actual)
