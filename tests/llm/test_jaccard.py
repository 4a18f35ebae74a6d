"""Tests that the Jaccard join produces the same clusters as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import jaccard, queries
from hazeline.llm.batches import splitmix64
from hazeline.llm.jaccard import drop_near_duplicates, jaccard_groups
from hazeline.llm.partenum import PartEnum
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    replace_random_words,
    brute_force_clusters,
    random_words,
)
from tests.support import assert_same_rows, collect_rows

THRESHOLDS = st.sampled_from(["0.3", "0.8", "0.85", "0.97", "1"])


@settings(max_examples=300, deadline=None)
@given(THRESHOLDS, st.integers(1, 3000), st.floats(0, 1), st.integers(0, 2**40))
def test_sets_at_threshold_share_required_signature_count(
    threshold, union_size, split_ratio, seed
):
    min_similarity = Fraction(threshold)
    n_differences = int(union_size * (1 - min_similarity))
    n_first_only = round(split_ratio * n_differences)
    elements = splitmix64(np.arange(union_size) + seed + 1)
    first = elements[: union_size - n_differences + n_first_only]
    second = elements[n_first_only:]
    signatures = PartEnum(min_similarity).sign(
        np.concatenate([first, second]), np.array([len(first), len(second)])
    )

    smaller_row = int(len(second) < len(first))
    in_band = signatures.bands == signatures.bands[signatures.rows == smaller_row].max()
    shared = np.intersect1d(
        *(signatures.values[in_band & (signatures.rows == row)] for row in (0, 1))
    )
    assert len(shared) >= signatures.needed[in_band].max() >= 1


def test_clusters_match_brute_force_on_edge_cases(spark):
    texts = list(corpora.EDGE_CASE_TEXTS) * 2 + ["ONE two three", "É", "é"]
    for size in (6, 12, 30, 90, 400):
        texts += [
            replace_random_words(random_words(size, size), n, n * size // 200)
            for n in range(9)
        ]
    long_doc = random_words("long", 60_000)
    texts += [
        " ".join(long_doc),
        replace_random_words(long_doc, 1, 900),
        replace_random_words(long_doc, 2, 3000),
    ]
    chain = random_words("chain", 300)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 6)]
    # A shingle overlap of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        " ".join(random_words(seed, size))
        for seed, size in (("at", 23), ("at", 20), ("below", 22), ("below", 19))
    ]
    rows = list(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    rows += [
        rows[-1],
        (None, texts[-1]),
        (None, None),
        (2**63 - 1, "one"),
        (700, texts[-1]),
        (700, "42"),
        (700, None),
    ]

    actual = jaccard_groups(
        corpora.with_clashing_columns(documents(spark, rows)), 4, 0.85
    )
    assert actual.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(collect_rows(actual), brute_force_clusters(rows, 4, "0.85"))


def test_no_edges_are_lost_when_bucket_spans_multiple_blocks(spark):
    base = random_words("base", 120)
    near_misses = [replace_random_words(base, n, 2 + n % 2) for n in range(100, 160)]
    near_duplicates = [
        replace_random_words(text.split(), n, 1)
        for n, text in enumerate(near_misses, 200)
    ]
    rows = list(
        enumerate(
            [
                *near_misses,
                *near_duplicates,
                *(replace_random_words(base, n, 1) for n in range(40)),
                *[near_misses[0]] * 50,
            ]
        )
    )
    expected = brute_force_clusters(rows, 5, "0.8")
    assert 10 < len({component for _, _, component in expected}) < 60
    assert_same_rows(
        collect_rows(jaccard_groups(documents(spark, rows), block_shingles=600)),
        expected,
    )


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    template = random_words("form", 90)
    original_grid = jaccard._grid
    compared_ids = set()

    def grid_spy(outsiders, members, block_shingles):
        compared_ids.update(row.node for row in members.collect())
        return original_grid(outsiders, members, block_shingles)

    # Replacing 10 of the 90 words puts a text exactly at the threshold; replacing 11 puts it below.
    texts = [replace_random_words(template, n, 11) for n in range(80)] + [
        replace_random_words(template, n, 10) for n in range(80, 110)
    ]
    rows = list(enumerate([*texts, " ".join(template)]))
    monkeypatch.setattr(jaccard, "_grid", grid_spy)
    actual = collect_rows(
        jaccard_groups(documents(spark, rows), shingle_words=1, block_shingles=600)
    )
    assert_same_rows(actual, brute_force_clusters(rows, 1, "0.8"))
    assert compared_ids >= set(range(80, 111))
    assert len(compared_ids & set(range(80))) < 20


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    base = random_words("kept", 200)
    rows = [
        (5, replace_random_words(base, 1, 1)),
        (3, replace_random_words(base, 2, 1)),
        (3, replace_random_words(base, 2, 1)),
        (8, None),
        (9, ""),
        (None, "a"),
    ]
    docs = corpora.with_clashing_columns(
        documents(spark, [*rows, (None, "a"), (4, "z"), (4, "b")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        [row[:2] for row in collect_rows(deduplicated)],
        [*rows[2:], (None, "a"), (4, "b")],
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [
        (doc_id, None, {"source": source}) for doc_id in range(3) for source in "abc"
    ]
    schema = "doc_id long, text string, origin map<string, string>"
    tables = (
        spark.createDataFrame(ordered, schema).coalesce(1)
        for ordered in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        drop_near_duplicates(docs).orderBy("doc_id").collect() for docs in tables
    )
    assert forward_result == reversed_result and len(forward_result) == 3


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        jaccard_groups(documents(spark, []), **arguments)


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        collect_rows(queries.jaccard_join(spark, medium_data)),
        corpora.sql_rows(medium_data, "jaccard_join"),
    )
