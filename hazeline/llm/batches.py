"""NumPy views of the Arrow batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 2**22

# Larger Arrow batches would be sliced anyway, while using more memory in both the JVM and the Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}

# Two odd multipliers for polynomial hashes modulo 2**64, taken from the SplitMix64 finalizer.
HASH_BASES = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given consecutive run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `values` at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that split an array of non-null texts into chunks of about `max_bytes`."""
    chunk_ids = flatten_bytes(texts)[1][:-1] // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into batches with about `max_bytes` of `text` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(HASH_BASES[0])
    values = (values ^ (values >> 27)) * np.uint64(HASH_BASES[1])
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a flat array of 64-bit word hashes and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.cast(pa.binary()).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return dictionary_hashes[encoded.indices.to_numpy()[is_word]], word_counts


def hash_windows(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int
) -> np.ndarray:
    """Compute Rabin-Karp hashes, modulo 2**64, of the `tokens` windows with the given starts and lengths.

    The rolling hash is vectorized over all windows: each window's polynomial is the difference of two
    prefix sums, normalized by a power of the inverse base. The cost per hash is independent of window length.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(tokens), factor, np.uint64))

    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * compute_powers(base), out=prefix_sums[1:])
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]
