"""Tests that the set join flags the same words as a brute-force sliding-window search."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries
from hazeline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpora
from tests.llm.corpora import normalized_words, documents, random_words
from tests.support import assert_same_rows, group_by_key, collect_rows


def benchmark(spark, items):
    return corpora.with_clashing_columns(documents(spark, items, ("item_id", "text")))


def reference_search(rows, items, size=10):
    tokenized = [(item_id, normalized_words(text)) for item_id, text in items]
    ngram_index = group_by_key(
        (tuple(words[n : n + size]), item_id)
        for item_id, words in tokenized
        for n in range(max(len(words) - size + 1, 1))
    )
    lengths = {len(ngram) for ngram in ngram_index} - {0}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = normalized_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(window_words=4, max_broadcast_bytes=0)]
)
def test_hits_match_reference_search_on_edge_cases(spark, matching):
    rng = random.Random(4)
    question = random_words("question", 40)
    items = [
        (2, " ".join(question)),
        (10, ", ".join(question[5:20]).upper()),
        (3, "É"),
        (4, "One, two"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (None, "42"),
        (7, "x " * 12),
        (7, "x x x"),
        (8, "a b a b b a"),
        items[0],
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        " ".join(random_words("long", 50_000) + question[-10:]),
        "é",
        "two one",
    ]
    texts += [
        "-".join(
            random_words(n, n % 3)
            + question[n : n + 8 + n % 5]
            + random_words(-n, n % 2)
        )
        for n in range(32)
    ]
    texts += [" ".join(rng.choices("ab", k=30)) for _ in range(20)]
    rows = [
        *enumerate(texts),
        (None, "42"),
        (None, "clean"),
        (3, "one two"),
        (4, texts[4]),
    ]

    actual = find_contamination(
        corpora.with_clashing_columns(documents(spark, rows)),
        benchmark(spark, items),
        matching,
    )
    assert_same_rows(
        collect_rows(actual), reference_search(rows, items, matching.window_words)
    )


def test_lower_containment_threshold_matches_edited_windows(spark):
    item = random_words("item", 10)
    edited = [
        [word if n not in indices else "other" for n, word in enumerate(item)]
        for indices in ([0], [9], [1], [4])
    ]
    docs = documents(spark, enumerate(" ".join(words) for words in [*edited, item[:9]]))
    actual = find_contamination(
        docs, benchmark(spark, [(1, " ".join(item))]), MatchConfig(containment=0.75)
    )
    assert [len(row.hit_words) for row in actual.orderBy("doc_id").collect()] == [
        10,
        10,
        10,
        0,
        0,
    ]


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    clean_rows = [
        (1, "the question"),
        (1, "the question"),
        (2, None),
        (None, "fine"),
        (3, "answer the"),
    ]
    docs = corpora.with_clashing_columns(
        documents(spark, [*clean_rows, (1, "The answer."), (None, "see the answer")])
    )
    decontaminated = drop_contaminated(docs, benchmark(spark, [(1, "the answer")]))
    assert decontaminated.dtypes == docs.dtypes
    assert_same_rows([row[:2] for row in collect_rows(decontaminated)], clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, [], [])]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_query_matches_reference_search(spark, medium_data):
    tables = (
        pq.read_table(f"{medium_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rows, items = (collect_rows(table.select([0, 1])) for table in tables)
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in reference_search(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, medium_data)), expected
    )
