"""Substring deduplication (Lee et al., ACL 2022): remove passages seen earlier in the corpus using Rabin-Karp hashes.

Words are split on ASCII whitespace and compared without normalization. A window of consecutive words is a
duplicate if the same sequence starts in a document with a smaller id, or earlier in the same document. All
windows are evaluated against the original input, so the first occurrence of a passage is kept.

Windows are compared by a 64-bit hash within buckets of about a million, assigned by a second hash.
The false positive probability per window is therefore about 2**-44, regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from hazeline.functions.arrays import let
from hazeline.llm import batches
from hazeline.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    sanitize_utf8,
    with_struct_fields,
)
from hazeline.llm.repeats import BUCKET_SIZE, Occurrences, find_duplicate_hashes
from hazeline.session import default_settings, materialize

WINDOW_WORDS = 20

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_WHITE_SPACE = b" \t\n\v\f\r"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Remove every word covered by a duplicate window from `text`, along with its trailing whitespace.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`, the maximal ranges of removed words
    as zero-based, half-open (`start`, `stop`) intervals. No rows are dropped.

    Null text stays null and has no words, and text shorter than a window is never shortened. Rows with a
    null id are ordered last. Different texts with the same id are separate documents, in a deterministic order.
    Rows with the same id and text don't count as duplicates of each other, and get the same result.
    """
    result_col = unique_column_name(docs, "cut")
    return with_struct_fields(
        _with_removal_result(docs, result_col, window, bucket_size), col(result_col)
    ).drop(result_col)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Like `remove_repeated_passages`, but keep only the input columns and drop rows that lose all their words.

    If there is an `n_chars` column, it is recomputed for each shortened text.
    """
    result_col = unique_column_name(docs, "cut")
    result = col(result_col)
    is_unchanged = col(result_col)["n_removed"] == 0
    updates = {"text": result["text"]}
    if "n_chars" in docs.columns:
        length = F.length(result["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    retained_df = _with_removal_result(docs, result_col, window, BUCKET_SIZE).filter(
        is_unchanged | (result["n_removed"] < result["n_words"])
    )
    return retained_df.withColumns(updates).drop(result_col)


def _with_removal_result(
    docs: DataFrame, result_col: str, window: int, bucket_size: int
) -> DataFrame:
    """Add the struct column `result_col` with the remaining text, word counts and removed spans."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    key = document_key(docs)
    key_col = unique_column_name(docs, "key")
    with default_settings(docs.sparkSession, batches.SMALL_BATCH_CONF):
        spans_df = materialize(
            _find_repeated_spans(docs, key, window, bucket_size), "repeated-spans"
        ).toDF(key_col, result_col)
    # Use a sort-merge join: the spans grow with the corpus, and their compressed size is a poor estimate of broadcast size.
    joined_df = (
        docs.withColumn(key_col, key)
        .join(spans_df.hint("merge"), key_col, "left")
        .drop(key_col)
    )
    # Mark the UDF nondeterministic, or Catalyst would evaluate it twice: for a filter on its result and for the projection.
    remove_spans_udf = arrow_udf(
        _remove_spans_batch,
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}",
    )
    spans = coalesce(result_col, array().cast(_SPANS_TYPE))
    return joined_df.withColumn(
        result_col, remove_spans_udf.asNondeterministic()(sanitize_utf8("text"), spans)
    )


def _find_repeated_spans(
    docs: DataFrame, key: Column, window: int, bucket_size: int
) -> DataFrame:
    texts = docs.select(
        key["id"].alias("id"),
        key["variant"].alias("variant"),
        text_or_empty("text").alias("text"),
    )
    total_words = (
        texts.select(F.sum(arrow_udf(_count_words, "long")("text"))).first()[0] or 0
    )
    duplicates_df = find_duplicate_hashes(
        texts,
        partial(_find_window_occurrences, window),
        ("id", "variant", "start"),
        total_words,
        bucket_size,
    )
    starts = (
        duplicates_df.filter(~col("is_first"))
        .groupBy("id", "variant")
        .agg(collect_set("start").alias("starts"))
    )
    sorted_starts = sort_array(col("starts").cast("array<int>"))
    return starts.select(
        struct("id", "variant").alias("key"),
        let(sorted_starts, partial(_merge_windows, window)).alias("spans"),
    )


def _find_window_occurrences(window: int, batch: pa.RecordBatch) -> Occurrences:
    word_hashes, word_counts = batches.hash_words(batch["text"])
    row, start = batches.enumerate_runs(np.maximum(word_counts - window + 1, 0))
    first_word = batches.lengths_to_offsets(word_counts)[row] + start
    hashes, routes = (
        batches.hash_windows(word_hashes, first_word, window, base)
        for base in batches.HASH_BASES
    )
    positions = batch["id"].to_numpy()[row], batch["variant"].to_numpy()[row], start
    return Occurrences(hashes, batches.splitmix64(routes), positions)


def _merge_windows(window: int, starts: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. `starts` must be sorted in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, i: coalesce(start - get(starts, i - 1) > window, lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: coalesce(get(starts, i + 1) - start > window, lit(True)),
    )
    return zip_with(
        first_starts, last_starts, lambda first, last: struct(first, last + window)
    ).cast(_SPANS_TYPE)


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting byte position of every word, and the number of words before each offset."""
    is_word_byte = ~np.isin(np.arange(256), list(_WHITE_SPACE))[data]
    after_boundary = np.concatenate([[True], ~is_word_byte])
    after_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & after_boundary[:-1])
    return starts, np.searchsorted(starts, offsets)


def _count_words(texts: pa.Array) -> pa.Array:
    offsets_per_slice = (
        _find_word_starts(*batches.flatten_bytes(texts[rows]))[1]
        for rows in batches.iter_text_slices(texts)
    )
    return pa.array(
        np.concatenate([np.diff(word_offsets) for word_offsets in offsets_per_slice])
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans(texts[rows], spans[rows])
            for rows in batches.iter_text_slices(texts.fill_null(""))
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = batches.flatten_bytes(texts.fill_null(""))
    word_starts, word_offsets = _find_word_starts(data, offsets)
    word_starts = np.append(word_starts, len(data))
    row = pc.list_parent_indices(spans).to_numpy()
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    byte_start = word_starts[word_offsets[row] + start]
    byte_stop = np.minimum(word_starts[word_offsets[row] + stop], offsets[row + 1])

    run_lengths = np.diff(
        np.column_stack([byte_start, byte_stop]).ravel(), prepend=0, append=len(data)
    )
    retained_data = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    bytes_removed, words_removed = (
        np.bincount(row, n, len(texts)).astype(int)
        for n in (byte_stop - byte_start, stop - start)
    )
    cleaned_texts = batches.to_binary_array(
        retained_data, offsets - batches.lengths_to_offsets(bytes_removed)
    ).cast(pa.string())
    fields = [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        np.diff(word_offsets),
        words_removed,
        spans,
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )
