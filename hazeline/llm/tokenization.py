"""Tokenization using a vocabulary file from the `tokenizers` library.

Token ids are packed into binary values of little-endian unsigned 32-bit integers, readable with
`np.frombuffer(ids, TOKEN_DTYPE)`. This lets Spark move a document's ids as one value rather than individually.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from hazeline.llm import batches
from hazeline.llm.corpus import text_or_empty

TOKEN_DTYPE = np.dtype("<u4")

# Each worker caches the token ids of the first words it sees, up to this many bytes of words and ids.
_CACHE_BYTES = 2**24
# Target input size per tokenizer call, since the library uses a few hundred bytes of memory per token.
_CALL_BYTES = 2**10

# A plain word is a space or line feed followed only by Latin or Cyrillic letters.
_PLAIN_WORD_PATTERN = (
    r"\A[ \n][A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{47F}]+\z"
)
# Matches tokens that could span two plain words, or a line feed and a word. Byte-level vocabularies
# encode the space as Ġ and the line feed as Ċ; Â is a byte that never occurs in a plain word.
_SPANNING_TOKEN_PATTERN = re.compile("(?!.*Â).*(?:[^ĠĊ][ĠĊ]|Ċ[^ĠĊ])")


def vocabulary_path(filename: str) -> str:
    """Return the path to `filename` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` (empty if null), range-partitioned and sorted by id (nulls last), then text hash."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so executors don't need the file, and the end-of-document token id."""

    shared: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Load the tokenizer definition from a JSON file on the driver and broadcast it."""
        return cls(
            spark.sparkContext.broadcast({"definition": Path(path).read_text("utf-8")}),
            end_id,
        )

    def encode(
        self, partition: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize a partition in small batches, yielding each batch with its token ids and per-text offsets.

        No special tokens are added except `end_id`, and no padding or truncation is applied.
        """
        for batch in batches.split_batches(partition):
            ids, offsets = self._encoder().encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

    def _encoder(self) -> "_Encoder":
        """Return the encoder, stored on the worker's copy of the broadcast so its word cache persists across tasks."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        return worker_state["encoder"]


class _Encoder:
    """Produces the same token ids as the library, but caches them per distinct word where possible.

    Caching is exact for byte-level BPE with the standard pre-tokenizer regex, since no token spans a word and
    the whitespace or punctuation after it. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(config)
        self._plain_tokenizer = (
            None
            if self._token_bytes is None
            else _build_plain_word_tokenizer(self._tokenizer, config)
        )
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is None:
            ids = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
            return np.concatenate(ids), batches.lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = batches.flatten_bytes(texts)
        boundaries = _find_word_ends(data, offsets)
        dict_encoded = batches.to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = batches.flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`, calling the tokenizer only on cache misses."""
        # Build the hash table on the batch, which has fewer words than the cache.
        match_idx = pc.index_in(self._words, words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        is_plain = np.array(
            pc.match_substring_regex(
                words.take(miss_idx).cast(pa.string()), _PLAIN_WORD_PATTERN
            ),
            bool,
        )
        plain_words = words.take(miss_idx[is_plain])
        other_words = words.take(miss_idx[~is_plain])
        new_ids = [
            *self._encode_words(self._plain_tokenizer, plain_words),
            *self._encode_words(self._tokenizer, other_words),
        ]
        ids = pa.concat_arrays([self._word_ids.filter(match_idx.is_valid()), *new_ids])
        updated_cache = [self._words, plain_words, other_words], [
            self._word_ids,
            *new_ids,
        ]
        if (
            sum(chunk.nbytes for chunks in updated_cache for chunk in chunks)
            <= _CACHE_BYTES
        ):
            self._words, self._word_ids = map(pa.concat_arrays, updated_cache)
        return ids.take(
            np.argsort(
                np.concatenate([hit_idx, miss_idx[is_plain], miss_idx[~is_plain]])
            )
        )

    def _encode_words(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> Iterator[pa.Array]:
        """Encode words in concatenated chunks, then split the ids by word using the tokens' byte lengths."""
        if not len(words):
            return
        data, offsets = batches.flatten_bytes(words)
        can_concat = np.isin(offsets, _find_word_ends(data, offsets[:0]), kind="table")
        chunk_offsets = offsets[
            ~can_concat | (np.diff(offsets // _CALL_BYTES, prepend=-1) > 0)
        ]
        ids = np.concatenate(
            [
                _encode_text(tokenizer, chunk.tobytes().decode())
                for chunk in np.split(data, chunk_offsets[1:-1])
            ]
        )
        yield batches.to_binary_array(
            ids,
            np.searchsorted(
                batches.lengths_to_offsets(self._token_bytes[ids]), offsets
            ),
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )


def _find_word_ends(data: np.ndarray, extra_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where the pre-tokenizer regex is guaranteed to split, plus `extra_offsets`.

    It splits at a space or line feed that follows a visible ASCII character or a two-byte character from
    U+00C0 on, and at a period or comma that follows a lowercase ASCII letter.
    """
    is_word_byte = (data > 0x20) & (data < 0x7F)
    is_word_byte[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[extra_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_plain_word_tokenizer(tokenizer: Tokenizer, definition: dict) -> Tokenizer:
    """Return a tokenizer that skips the split regex, halving encoding time, unless that could change plain words' ids."""
    has_spanning_token = any(
        map(_SPANNING_TOKEN_PATTERN.match, definition["model"]["vocab"])
    )
    has_alpha_added_token = any(
        token["content"].isalpha() for token in definition["added_tokens"]
    )
    if (
        has_spanning_token
        or has_alpha_added_token
        or definition["model"].get("ignore_merges")
    ):
        return tokenizer
    plain_tokenizer = Tokenizer(tokenizer.model)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return plain_tokenizer


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer isn't standard byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_standard_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_standard_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    lookup = np.zeros(max(sizes) + 1, np.int64)
    lookup[list(sizes)] = list(sizes.values())
    return lookup
