"""Tests that substring deduplication matches a sequential reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, spark_partition_id

from hazeline.llm import queries, repeats
from hazeline.llm.batches import HASH_BASES, splitmix64, hash_windows
from hazeline.llm.repeats import Occurrences, find_duplicate_hashes
from hazeline.llm.substrings import drop_repeated_passages, remove_repeated_passages
from hazeline.session import default_settings
from tests.llm import corpora
from tests.llm.corpora import documents, random_words, split_on_whitespace
from tests.support import assert_same_rows, group_by_key, collect_rows


def reference_kept_words(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed.update(range(start, start + window) if passage in seen else ())
            seen.add(passage)
        results[doc_id, text] = (
            len(words),
            len(removed),
            [word for n, word in enumerate(words) if n not in removed],
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in rows]


def test_window_hashes_match_polynomial_hash():
    tokens = splitmix64(np.arange(50))
    expected = [
        sum(int(tokens[start + i]) * HASH_BASES[0] ** i for i in range(7)) % 2**64
        for start in range(44)
    ]
    assert hash_windows(tokens, np.arange(44), 7, HASH_BASES[0]).tolist() == expected


@pytest.mark.parametrize("max_fan_out", [3, 1000])
def test_finds_same_duplicates_with_single_or_multiple_shuffles(spark, max_fan_out):
    rng = random.Random(3)
    rows = [(n, str(0 if n % 3 == 0 else rng.randrange(3000))) for n in range(3000)]
    rows += [rows[0], rows[1], (5000, "9999"), (5000, "9999")]

    def extract_occurrences(batch):
        values = batch["text"].cast("int64").to_numpy()
        return Occurrences(values, splitmix64(values), [batch["doc_id"].to_numpy()])

    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicates_df = find_duplicate_hashes(
            documents(spark, rows),
            extract_occurrences,
            ["doc_id"],
            3000,
            120,
            max_fan_out,
        )
        actual = collect_rows(duplicates_df.withColumn("task", spark_partition_id()))
    doc_ids_by_hash = group_by_key((int(text), doc_id) for doc_id, text in set(rows))
    expected = {
        (value, n, n == min(ids))
        for value, ids in doc_ids_by_hash.items()
        if len(ids) > 1
        for n in ids
    }
    assert {row[:3] for row in actual} == expected
    assert (
        max(Counter(task for value, _, _, task in actual if value == 0).values()) < 400
    )


def test_radix_partitioning_is_independent_of_row_order():
    hashes = np.random.default_rng(1).integers(50, size=400)
    occurrences = np.stack([hashes, hashes % 9, np.zeros(400, int), np.arange(400)])

    def partition_rows(matrix):
        blocks = repeats._radix_partition(matrix.copy(), 0, 3, 9, 9)
        return [
            sorted(repeats._decompress_matrix(blocks[i : i + 1]).T.tolist())
            for i in range(len(blocks))
        ]

    assert partition_rows(occurrences) == partition_rows(occurrences[:, ::-1])


@pytest.mark.parametrize("window", [1, 3, 20])
def test_deduplication_matches_reference_on_edge_cases(spark, window):
    rng = random.Random(window)
    passage = random_words("passage", 60)
    long_doc = random_words("long", 40_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        " ".join(long_doc + long_doc[100:900]),
        "\n".join(passage).upper(),
    ]
    for n in range(60):
        start = rng.randrange(40)
        texts.append(
            rng.choice([" ", "\t ", "\n"]).join(
                random_words(n, n % 7) + passage[start:][: 15 + n] + random_words(-n, 3)
            )
        )
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    rows += [rows[-1], rows[-1], (None, " ".join(passage + ["last"]))]

    deduped_df = remove_repeated_passages(
        corpora.with_clashing_columns(documents(spark, rows)), window, bucket_size=5000
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, reference_kept_words(rows, window))


def test_merges_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c  d"), (2, " new\n\nc d a b\tmore\n b c"), (3, None)]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=2).orderBy(
        "doc_id"
    )
    assert [
        (row.text, [tuple(span) for span in row.removed_spans])
        for row in deduped_df.collect()
    ] == [
        ("a b c  d", []),
        (" new\n\nmore\n ", [(1, 5), (6, 8)]),
        (None, []),
    ]


def test_texts_sharing_an_id_are_processed_separately(spark):
    rows = [(1, "a b"), (2, "a b c"), (2, "d e a b"), (None, "f g"), (None, "h d e")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=2).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_rows(deduped_df),
        [(1, "a b"), (2, "c"), (2, "d e "), (None, "f g"), (None, "h ")],
    )


def test_drop_repeated_passages_preserves_schema_and_updates_n_chars(spark):
    rows = [(1, "a b"), (2, "a b é"), (3, "a b"), (4, None), (5, "")]
    docs = corpora.with_clashing_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    deduped_df = drop_repeated_passages(docs, window=2)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:3] for row in collect_rows(deduped_df)],
        [(1, "a b", 3), (2, "é", 1), (4, None, None), (5, "", 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_substring_dedup_query_matches_sql(spark, medium_data):
    expected = corpora.sql_rows(medium_data, "substring_dedup")
    assert_same_rows(
        collect_rows(queries.substring_dedup(spark, medium_data)), expected
    )
