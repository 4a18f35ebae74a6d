"""Tests that fingerprints match a reference implementation and are sensitive to edits, order and repetition."""

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from hazeline.llm.fingerprints import OrderMinHash, as_hex, with_fingerprints
from tests.llm import corpora
from tests.llm.corpora import documents, replace_random_words, random_words


def reference_tuples(text, scheme):
    """Yield, per slot, the hashes of the lowest-ranked (k-mer, occurrence) pairs' k-mers in text order.

    Like Spark, this chains hashes by using each hash as the seed for the next.
    """

    def chain_hashes(*parts):
        value = 42
        for part in parts:
            value = xxhash.xxh64_intdigest(part, value)
        return value

    words = [word.encode() for word in corpora.split_on_whitespace(text)]
    kmers = [
        chain_hashes(*words[n : n + scheme.kmer_words])
        for n in range(max(len(words) - scheme.kmer_words, 0) + 1)
    ]
    counts, sort_keys = Counter(), []
    for kmer in kmers:
        sort_keys.append(
            chain_hashes(
                struct.pack("<Q", kmer >> 32 << 32), struct.pack("<I", counts[kmer])
            )
            >> 32
            << 32
        )
        counts[kmer] += 1
    for slot in range(scheme.slots):
        origin = slot * 2**64 // scheme.slots - 2**63
        order = (
            sorted(range(len(kmers)), key=lambda n: (sort_keys[n] - origin) % 2**64)
            * scheme.tuple_size
        )
        yield [
            (kmers[n] + 2**63) % 2**64 - 2**63
            for n in sorted(order[: scheme.tuple_size])
        ]


def similarity_to_first(spark, texts, scheme):
    baseline = scheme.fingerprint(lit(texts[0]))
    fingerprint = scheme.fingerprint(col("text"))
    scores = documents(spark, enumerate(texts)).select(
        "doc_id", scheme.likeness(baseline, fingerprint)
    )
    return [similarity for _, similarity in sorted(scores.collect())]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(kmer_words=1, tuple_size=3, slots=8)]
)
def test_fingerprints_match_reference_on_edge_cases(spark, scheme):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        " ".join(random_words(1, 300)),
        " ".join(random_words(2, 9) * 30),
        "one",
    ]
    docs = corpora.with_clashing_columns(
        documents(spark, [(None, text) for text in texts])
    )
    actual = with_fingerprints(docs, scheme).collect()
    reference_rows = [(text, list(reference_tuples(text, scheme))) for text in texts]
    tuples = spark.createDataFrame(
        reference_rows, "text string, slots array<array<long>>"
    )
    expected = dict(
        tuples.select("text", transform("slots", lambda kmers: F.hash(kmers))).collect()
    )
    assert (
        len(actual) == len(texts)
        and {row.text: row.fingerprint for row in actual} == expected
    )


def test_similarity_decreases_with_edit_count(spark):
    texts = [
        replace_random_words(random_words("edits", 2000), 1, n_edits)
        for n_edits in (0, 60, 300, 800, 2000)
    ]
    scores = similarity_to_first(spark, texts, OrderMinHash(slots=256))
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and all(a > b for a, b in zip(scores, scores[1:], strict=False))
    )


def test_order_and_repetition_affect_similarity_for_same_word_set(spark):
    words = random_words("order", 1000)
    texts = [
        " ".join(variant)
        for variant in (
            words,
            random.Random(1).sample(words, 1000),
            words[::-1],
            words * 4,
        )
    ]
    _, shuffled, backwards, repeated = similarity_to_first(
        spark, texts, OrderMinHash(kmer_words=1, slots=256)
    )
    assert 0.6 < shuffled < 0.8 and backwards < 0.2 and repeated < 0.4


def test_long_text_is_not_truncated(spark):
    prefix = "again " * 100_000
    docs = documents(
        spark,
        [
            (1, prefix + " ".join(random_words(1, 50_000))),
            (2, prefix + " ".join(random_words(2, 50_000))),
        ],
    )
    first, second = (
        row[0]
        for row in with_fingerprints(docs).select(as_hex(col("fingerprint"))).collect()
    )
    assert first != second and len(bytes.fromhex(first)) == 4 * 64


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    fingerprinted = with_fingerprints(
        spark.range(3).select(col("id").cast("string").alias("text"))
    )
    plan = fingerprinted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert with_fingerprints(documents(spark, [])).collect() == []
