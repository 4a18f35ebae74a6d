"""Tests that every operator decodes invalid UTF-8 bytes as U+FFFD. The malformed texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries
from hazeline.llm.corpus import read_corpus_table
from hazeline.llm.fingerprints import with_fingerprints
from tests.llm.corpora import random_words
from tests.support import assert_same_rows, collect_rows

PASSAGE = " ".join(random_words("passage", 30)).encode()
TEXTS = [
    b"http://example.org/es/\xff caf\xc3 MIT License " + PASSAGE,
    b"http://example.org/es/\xfe caf\xe9 MIT License " + PASSAGE,
    b"cut off in a character \xe2\x82",
    b"\x80",
    "sound café".encode(),
]


def write_corpus(data_dir, texts: pa.Array) -> str:
    ids = range(len(texts))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "lang": ["en"] * len(ids)}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": texts, "html": texts}),
        data_dir / "pages.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": texts[2:3]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def damaged(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("damaged"), pa.array(TEXTS).view(pa.string())
    )


@pytest.fixture(scope="module")
def mended(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("mended"),
        pa.array([text.decode(errors="replace") for text in TEXTS]),
    )


def fingerprints(spark, data_dir):
    return with_fingerprints(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_join,
        queries.language_id,
        fingerprints,
        queries.sequence_packing,
        queries.substring_dedup,
        queries.token_shard_round_trip,
        queries.html_extraction,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.license_scan,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_character(
    spark, damaged, mended, query
):
    assert_same_rows(
        collect_rows(query(spark, damaged)), collect_rows(query(spark, mended))
    )
