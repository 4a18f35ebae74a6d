"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, ISMB 2019), as column expressions.

Standard MinHash treats a text as a set, ignoring token order and frequency. Order MinHash tags each k-mer
(k consecutive words) with its occurrence index. Each fingerprint slot selects the smallest few tagged
k-mers under its own random permutation, sorts them by position in the text and hashes the resulting tuple.
Two texts match in a slot only if they contain those k-mers with the same occurrence indices and in the
same order, so similarity decreases as edit distance grows.

The per-slot permutations are rotations of a single hash ring. Each text therefore needs only two sorts,
regardless of the number of slots, and no shuffle is required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hazeline.functions.arrays import count_below, let
from hazeline.llm.corpus import NON_WHITESPACE_PATTERN, extract_words

# An entry packs a hash (upper 32 bits) and a position (lower 32 bits) into a long, so it sorts by both.
_HASH_BITS, _POSITION_BITS = -(2**32), 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of `slots` hashes, each covering `tuple_size` k-mers of `kmer_words` words.

    `word_pattern` is the tokenization regex. Use `(?s).` to get character k-mers for scripts without spaces.
    """

    kmer_words: int = 2
    tuple_size: int = 2
    slots: int = 64
    word_pattern: str = NON_WHITESPACE_PATTERN

    def __post_init__(self) -> None:
        if min(self.kmer_words, self.tuple_size, self.slots) < 1:
            raise ValueError("K-mers, tuples and fingerprints can't be empty.")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text as an array of integers.

        Null is treated as empty, and all texts without words share one fingerprint. A text shorter than a
        k-mer forms a single k-mer. If there are fewer than `tuple_size` k-mers, some are reused.
        """
        words = extract_words(coalesce(text.cast("string"), lit("")), self.word_pattern)
        return let(let(words, self._kmers), self._sketch)

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

        A slot matches only if all k-mers in its tuple do, so this takes the `tuple_size`-th root of the
        fraction of matching slots. It estimates Jaccard similarity when shared content is in the same order.
        """
        matching_slots = size(
            array_remove(
                zip_with(first, second, lambda left, right: left == right), False
            )
        )
        return F.pow(matching_slots / self.slots, 1 / self.tuple_size)

    def _kmers(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.kmer_words, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(self.kmer_words))
            ),
        )

    def _sketch(self, kmers: Column) -> Column:
        slot_origins = array(
            *(
                lit(slot * 2**64 // self.slots - 2**63).cast("long")
                for slot in range(self.slots)
            )
        )

        def hash_tuple(ring: Column, start: Column) -> Column:
            min_entries = (
                ring[(start + i) % size(ring)] for i in range(self.tuple_size)
            )
            positions = sort_array(
                array(
                    *(
                        entry.bitwiseAND(_POSITION_BITS).cast("int")
                        for entry in min_entries
                    )
                )
            )
            return F.hash(transform(positions, lambda position: kmers[position]))

        def hash_slots(ring: Column) -> Column:
            starts = transform(slot_origins, lambda origin: count_below(ring, origin))
            return transform(starts, lambda start: hash_tuple(ring, start))

        by_kmer = sort_array(transform(kmers, _pack_entry))
        return let(sort_array(let(by_kmer, _rehash_by_occurrence)), hash_slots)


def with_fingerprints(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed independently from each row's `text`. Equal texts get equal fingerprints."""
    return docs.withColumn("fingerprint", hasher.fingerprint(col("text")))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    hex_slots = transform(
        fingerprint,
        lambda slot: lpad(F.hex(slot.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(hex_slots, ""))


def _pack_entry(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_BITS).bitwiseOR(position.cast("long"))


def _rehash_by_occurrence(by_kmer: Column) -> Column:
    """Rehash each sorted entry with its occurrence index (the number of equal k-mers before it)."""

    def rehash_entry(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(_HASH_BITS)
        occurrence = when(
            get(by_kmer, index - 1) >= kmer, index - count_below(by_kmer, kmer)
        ).otherwise(0)
        return _pack_entry(xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_BITS))

    return transform(by_kmer, rehash_entry)
