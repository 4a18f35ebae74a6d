"""Tests that packed sequences and shards contain the same token IDs as tokenizing each full text."""

import json
import random
import zlib
from io import BytesIO
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from hazeline.llm import queries
from hazeline.llm.packing import pack_sequences
from hazeline.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from hazeline.llm.token_shards import read_token_shards, write_token_shards
from hazeline.llm.tokenization import TOKEN_DTYPE, Vocabulary, vocabulary_path
from hazeline.session import default_settings
from tests.llm import corpora
from tests.llm.corpora import VOCABULARY, documents, random_words, token_ids
from tests.support import assert_same_rows, group_by_key, collect_rows

TEXTS = [
    *corpora.EDGE_CASE_TEXTS,
    *(" ".join(random_words(n, 37 * n)) for n in range(30)),
    " ".join(random_words("long", 30_000)),
]
ROWS = list(
    zip(random.Random(2).sample(range(-99, 99), len(TEXTS)), TEXTS, strict=True)
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, VOCABULARY, end_id=7)


@pytest.fixture
def shards(spark, vocabulary, tmp_path):
    """Write several shards to a directory whose name requires URL encoding, and return its path."""
    shard_dir = tmp_path / "token shards 100%"
    docs = corpora.with_clashing_columns(
        documents(spark, [*ROWS, ROWS[-2], (None, "nameless"), (2**63 - 1, "top")])
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(docs, vocabulary, str(shard_dir))
    return shard_dir


def ids_of(row):
    return np.frombuffer(row.ids, TOKEN_DTYPE).tolist()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encode_matches_full_text_tokenization_with_mixed_whitespace(spark, file):
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　aé'1.日😀",
        "  ",
        "'s",
        "'ll",
        " the",
        "\n\n",
        "<|endoftext|>",
        "<|",
    ]
    fragments += [*",×àЖ", " voilà", " слово", "\nThe", "ing", "...", " \xa0"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    batches = [
        pa.record_batch({"text": chunk})
        for chunk in ([""], texts[:10], texts[10:3000], texts[3000:], texts[:10])
    ]
    for batch, ids, offsets in Vocabulary.load(spark, vocabulary_path(file), 7).encode(
        iter(batches)
    ):
        expected = [
            token_ids(text, 7, vocabulary_path(file))
            for text in batch["text"].to_pylist()
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("merge", "added"),
    [(("a", "Ġ"), "<s>"), (("Ċ", "a"), "<s>"), (("a", "."), "ba"), (("a", "b"), "a.b")],
)
def test_encode_handles_tokens_spanning_word_boundaries(spark, tmp_path, merge, added):
    # Synthetic vocabulary: all bytes, one BPE merge and one added token.
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "".join(merge)]
    path = str(tmp_path / "vocabulary.json")
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, [merge])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens([added])
    tokenizer.save(path)
    text = "b a ba aba\nab a.b aa, bba."
    ((_, ids, _),) = Vocabulary.load(spark, path, 7).encode(
        iter([pa.record_batch({"text": [text]})])
    )
    assert ids.tolist() == token_ids(text, 7, path)


def test_splits_documents_into_power_of_two_sequences(spark, vocabulary):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sequences = pack_sequences(
            corpora.with_clashing_columns(documents(spark, ROWS)), vocabulary, 256
        ).collect()
    sequences_by_doc = group_by_key(
        (row.doc_id, row) for row in sorted(sequences, key=lambda row: row.start)
    )
    for doc_id, text in ROWS:
        ids, doc_sequences = token_ids(text, 7), sequences_by_doc[doc_id]
        lengths = [256] * (len(ids) // 256) + [
            2**bit for bit in reversed(range(8)) if len(ids) >> bit & 1
        ]
        assert [(row.length, row.doc_tokens) for row in doc_sequences] == [
            (length, len(ids)) for length in lengths
        ]
        assert [row.start for row in doc_sequences] == [0, *accumulate(lengths[:-1])]
        assert [ids_of(row) for row in doc_sequences] == [
            ids[row.start : row.start + row.length] for row in doc_sequences
        ]
    sorted_sequences = sorted(
        sequences, key=lambda row: (-row.length, row.doc_id, row.start)
    )
    assert [row.sequence_id for row in sorted_sequences] == list(range(len(sequences)))


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    sequences_df = pack_sequences(
        documents(spark, [(None, "a"), (1, "a"), (1, "a"), (1, None)]), vocabulary
    )
    actual = collect_rows(
        sequences_df.orderBy("sequence_id").select("sequence_id", "doc_id", "length")
    )
    assert actual == [(0, 1, 2), (1, 1, 2), (2, None, 2), (3, 1, 1)]


def test_max_length_must_be_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError):
        pack_sequences(documents(spark, []), vocabulary, 1000)


def test_empty_input_produces_no_sequences_or_shards(spark, vocabulary, tmp_path):
    empty_df = documents(spark, [])
    write_token_shards(empty_df, vocabulary, str(tmp_path))
    assert (
        pack_sequences(empty_df, vocabulary).collect()
        == read_token_shards(spark, str(tmp_path)).collect()
        == []
    )
    assert (
        read_token_shards(spark, str(tmp_path), documents(spark, [(1, "")])).collect()
        == []
    )


def test_shards_round_trip_all_rows_in_id_order(spark, shards):
    rows = [
        *sorted([*ROWS, ROWS[-2]], key=lambda row: row[0]),
        (2**63 - 1, "top"),
        (None, "nameless"),
    ]
    ids = [token_ids(text, 7) for _, text in rows]
    offsets = [0, *accumulate(map(len, ids))]
    expected = [
        (row[0], offset, len(tokens), tokens)
        for row, offset, tokens in zip(rows, offsets, ids, strict=False)
    ]
    actual = read_token_shards(spark, str(shards)).collect()
    assert_same_rows([(*row[:3], ids_of(row)) for row in actual], expected)
    assert len(list(shards.glob("*.zst"))) > 3


def test_decompresses_only_requested_documents(spark, shards):
    corrupt_shard = pq.read_table(shards / "manifest").sort_by("shard").to_pylist()[0]
    content = bytearray((shards / corrupt_shard["file"]).read_bytes())
    content[10] ^= 1
    (shards / corrupt_shard["file"]).write_bytes(content)
    (shards / "tokens-of-a-lost-attempt.zst").write_bytes(content[:20])

    intact_rows = [row for row in ROWS[:-2] if row[0] != corrupt_shard["first_id"]] + [
        (2**63 - 1, "top")
    ]
    requested_df = documents(
        spark, [*intact_rows, intact_rows[0], (None, ""), (1000, ""), (-1000, "")]
    )
    actual = read_token_shards(spark, str(shards), requested_df).collect()
    assert_same_rows(
        [(row.doc_id, ids_of(row)) for row in actual],
        [(n, token_ids(text, 7)) for n, text in intact_rows],
    )
    with pytest.raises(Exception, match="Frame 0"):
        read_token_shards(spark, str(shards)).collect()


def test_rejects_non_empty_output_directory(spark, vocabulary, tmp_path):
    (tmp_path / "notes").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), vocabulary, str(tmp_path))


def test_seekable_format_is_valid_zstandard_and_detects_truncation():
    payloads = [b"first", b"", json.dumps(list(range(500))).encode()]
    stream = BytesIO()
    writer = SeekableWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(BytesIO(stream.getvalue()), read_across_frames=True)
        .readall()
    )
    assert decompressed == b"".join(payloads)
    assert [SeekableReader(stream).frame(index) for index in (2, 0, 1)] == [
        payloads[2],
        *payloads[:2],
    ]
    for size in (3, -1):
        with pytest.raises(CorruptFileError):
            SeekableReader(BytesIO(stream.getvalue()[:size]))


def test_queries_match_tokenizer_output(spark, small_data):
    rows = sorted(
        collect_rows(
            pq.read_table(f"{small_data}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    tokenized = [(doc_id, token_ids(text, 0)) for doc_id, text in rows]
    offsets = [0, *accumulate(len(ids) for _, ids in tokenized)]
    expected = [
        (doc_id, offset, len(ids), crc32(ids))
        for (doc_id, ids), offset in zip(tokenized, offsets, strict=False)
    ]
    assert_same_rows(
        collect_rows(queries.token_shard_round_trip(spark, small_data)), expected
    )

    ids_with_eos = {doc_id: [*ids[:-1], 1] for doc_id, ids in tokenized}
    sequences = queries.sequence_packing(spark, small_data).collect()
    assert (
        sum(row.length for row in sequences) == offsets[-1]
        and max(row.length for row in sequences) == 2048
    )
    assert all(
        row.ids_crc32
        == crc32(ids_with_eos[row.doc_id][row.start : row.start + row.length])
        for row in sequences
    )
