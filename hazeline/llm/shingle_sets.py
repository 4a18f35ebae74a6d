"""Word shingle sets and exact Jaccard similarity within a task-sized block."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm import batches


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes, sorted and deduplicated per text, and the count per text.

    ASCII letters are lowercased. A text shorter than `shingle_size` words has one shingle, or none if it has no words.
    """
    word_hashes, word_counts = batches.hash_words(pc.ascii_lower(texts))
    widths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    row, start = batches.enumerate_runs(shingle_counts)
    first_word = batches.lengths_to_offsets(word_counts)[row] + start
    hashes = batches.splitmix64(
        batches.hash_windows(
            word_hashes, first_word, widths[row], batches.HASH_BASES[0]
        )
    )
    for text_hashes in np.split(hashes, np.cumsum(shingle_counts)):
        text_hashes.sort()
    is_distinct = (start == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_distinct], np.bincount(row[is_distinct], minlength=len(texts))


def count_shingles(sets: pa.RecordBatch) -> pa.RecordBatch:
    """Return each distinct `shingle` in a batch, the number of `sets` containing it, and the first such set's `owner`."""
    data, offsets = batches.flatten_bytes(sets["shingles"])
    shingles, first_idx, counts = np.unique(
        data.view(np.int64), return_index=True, return_counts=True
    )
    owners = sets["owner"].take(np.searchsorted(offsets // 8, first_idx, "right") - 1)
    return pa.record_batch({"shingle": shingles, "sets": counts, "owner": owners})


def find_block_edges(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges (`a`, `b`) connecting the `label` of each `probe` to those of sets meeting the Jaccard threshold.

    Probes are compared with all non-probe sets or, if there are none, with each other. Sets whose labels
    are already connected are skipped, so n near-duplicates take n comparisons and produce n - 1 edges.
    A bitmap filter prunes most candidates below the threshold without comparing their shingles.
    """
    block = block.sort_by([("probe", "descending"), ("label", "ascending")])
    data, offsets = batches.flatten_bytes(block["shingles"].combine_chunks())
    vocabulary, codes = np.unique(data.view(np.uint64), return_inverse=True)
    sets = np.split(codes, offsets[1:-1] // 8)
    sizes = np.diff(offsets) // 8
    bitmaps = _build_bitmaps(data.view(np.uint64), sizes)
    labels = block["label"].to_numpy().copy()
    in_probe = np.zeros(len(vocabulary), np.int32)

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    edges = []
    num_probes = pc.sum(block["probe"]).as_py()
    for probe in range(num_probes):
        targets = slice(num_probes if num_probes < len(sets) else probe + 1, None)
        hamming_distances = np.bitwise_count(
            bitmaps[:, targets] ^ bitmaps[:, probe, None]
        ).sum(0, np.int32)
        total_sizes = sizes[targets] + sizes[probe]
        is_candidate = meets_threshold(
            (total_sizes - hamming_distances) >> 1, total_sizes
        ) & (labels[targets] != labels[probe])
        candidates = targets.start + np.flatnonzero(is_candidate)
        if not len(candidates):
            continue
        in_probe[sets[probe]] = 1
        hits = in_probe[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        in_probe[sets[probe]] = 0
        overlap = np.add.reduceat(
            hits, batches.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int32
        ).astype(np.int64)
        matched_labels = np.unique(
            labels[
                candidates[meets_threshold(overlap, sizes[candidates] + sizes[probe])]
            ]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one XOR bitmap column per set, sized at about two bits per shingle. Each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    bitmaps = np.zeros((len(hashes) // len(sizes) // 32 + 1, len(sizes)), np.uint64)
    flat_idx = (hashes >> 6).astype(np.int64) % len(bitmaps) * len(
        sizes
    ) + batches.enumerate_runs(sizes)[0]
    np.bitwise_xor.at(bitmaps.reshape(-1), flat_idx, np.uint64(1) << (hashes & 63))
    return bitmaps
