"""Detect benchmark contamination with a prefix-filtered set join (Xiao et al., WWW 2008), without Python UDFs.

Each benchmark item is split into sliding word windows, each represented as a set of (shingle, offset)
pairs. A document span of the same length matches a window if it contains enough of those pairs.

1. Prefix filter: sort each window's shingles by corpus frequency, rarest first. If a match may miss m of
   them, it must contain one of the first m + 1. Only this prefix is joined with the document shingles.
2. Positional filter: a shingle's position and offset determine where the window would start. Drop the
   candidate if the window would extend past either end of the document.
3. Verification: compare the span's words with the window's, so hash collisions can't cause false positives.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from hazeline.llm.corpus import (
    ALNUM_WORD_PATTERN,
    document_key,
    unique_column_name,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from hazeline.operators.sieve import bloom_prefilter
from hazeline.session import materialize

# A larger index uses a shuffle join, where adaptive query execution handles skew from frequent shingles.
MAX_BROADCAST_BYTES = 2**25


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching document text against benchmark items.

    Each window has `window_words` words; a shorter, non-empty item forms a single window. A match must
    contain at least the `containment` fraction of a window's shingles (`shingle_words` words each) at the
    same offsets. A containment of 1 requires all words to match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and the containment must be above 0 and at most 1."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` for each row of `docs`.

    `hit_words` holds the sorted, zero-based positions of the words covered by any match. `item_ids` holds
    the distinct ids of the matching `benchmark` rows (`item_id`, `text`), as lexicographically sorted strings.

    Null texts have no words. Items with a null id contribute to `hit_words` but not `item_ids`, and duplicate
    item ids are listed once. Each document is matched on its own text, even if its id is null or duplicated.
    """
    key = document_key(docs)
    windows = _build_item_windows(benchmark, config)
    matches = _find_matches(docs, key, windows, config)
    positions = matches.select(
        "key", explode(sequence("start", col("stop") - 1)).alias("position")
    )
    hits = positions.groupBy("key").agg(
        sort_array(collect_set("position")).alias("hit_words")
    )
    matched_items = (
        matches.select("key", "window_id")
        .distinct()
        .join(windows.select("window_id", "item_id"), "window_id")
    )
    items_by_doc = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_words = regexp_count(
        text_or_empty("text"), lit(f"(?i){ALNUM_WORD_PATTERN}")
    ).cast("long")
    word_counts = docs.select(key.alias("key"), "doc_id", n_words.alias("n_words"))
    return word_counts.join(hits.join(items_by_doc, "key"), "key", "left").select(
        "doc_id",
        "n_words",
        coalesce("hit_words", array().cast("array<int>")).alias("hit_words"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, preserving all columns."""
    key = document_key(docs)
    key_col = unique_column_name(docs, "key")
    contaminated_keys = _find_matches(
        docs, key, _build_item_windows(benchmark, config), config
    ).select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, key)
        .join(contaminated_keys.distinct(), key_col, "left_anti")
        .drop(key_col)
    )


def _words() -> Column:
    return extract_words(lower_ascii(text_or_empty("text")), ALNUM_WORD_PATTERN).alias(
        "words"
    )


def _explode_range(count: Column) -> Column:
    """Generate one row for each integer in [0, `count`)."""
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _hash_shingle(words_col: str, start: Column, width: int) -> Column:
    return xxhash64(lit(width), *(get(words_col, start + i) for i in range(width)))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct rows of `item_id`, `window` (a word array) and `window_id`. Identical windows share an id."""
    items = benchmark.select(col("item_id").cast("string"), _words())
    n_words = size("words")
    n_windows = least(n_words, greatest(n_words - config.window_words + 1, lit(1)))
    window_starts = items.withColumn("start", _explode_range(n_windows))
    windows = window_starts.select(
        "item_id",
        F.slice("words", col("start") + 1, config.window_words).alias("window"),
    )
    return materialize(
        windows.distinct().withColumn("window_id", array_join("window", " ")),
        "benchmark-windows",
    )


def _find_matches(
    docs: DataFrame, key: Column, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the document `key`, the `window_id`, and the `start` and `stop` word positions of each match."""
    window_length = size("window")
    windows = item_windows.select("window_id", "window").distinct()
    windows = windows.withColumn(
        "width", least(window_length, lit(config.shingle_words))
    )
    widths, max_length = windows.select(
        collect_set("width"), F.max(window_length)
    ).first()
    widths, max_length = sorted(widths) or [1], max_length or 1

    # Everything up to `context` runs in whole-stage codegen, which avoids copying each document's word array.
    position = col("position")
    shingles = docs.select(key.alias("key"), _words()).withColumn(
        "position", _explode_range(size("words"))
    )
    shingles = shingles.withColumn(
        "shingle",
        explode(array(*(_hash_shingle("words", position, n) for n in widths))),
    )
    index = materialize(
        _select_prefix_shingles(windows, shingles, widths, config.containment),
        "benchmark-index",
    )
    context_start = greatest(position - max_length + 1, lit(0))
    probes = bloom_prefilter(shingles, index, "shingle").select(
        "key",
        "shingle",
        "position",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice(
            "words", context_start + 1, position - context_start + max_length
        ).alias("context"),
    )

    index_bytes = (
        index.select(
            F.sum(2 * octet_length("window_id") + 16 * window_length + 128)
        ).first()[0]
        or 0
    )
    candidates = probes.join(
        broadcast(index) if index_bytes <= config.max_broadcast_bytes else index,
        "shingle",
    )
    start = position - col("offset")
    in_bounds = (start >= 0) & (start + window_length <= col("n_words"))
    span = F.slice("context", start - col("context_start") + 1, window_length)
    is_match = (
        span == col("window")
        if config.containment == 1
        else _count_matching_shingles(span) >= col("needed")
    )
    verified = candidates.filter(when(in_bounds, is_match))
    return materialize(
        verified.select(
            "key",
            "window_id",
            start.alias("start"),
            (start + window_length).alias("stop"),
        ),
        "matches",
    )


def _select_prefix_shingles(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    widths: Sequence[int],
    containment: float,
) -> DataFrame:
    """Select each window's m + 1 rarest shingles with their `offset`, where m is the number a match may miss."""
    n_shingles = size("window") - col("width") + 1
    hashes_by_width = (
        when(col("width") == n, _hash_shingle("window", col("offset"), n))
        for n in widths
    )
    window_shingles = windows.withColumn(
        "offset", _explode_range(n_shingles)
    ).withColumn("shingle", coalesce(*hashes_by_width))
    frequencies = (
        bloom_prefilter(corpus_shingles.select("shingle"), window_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    rarest_first = Window.partitionBy("window_id").orderBy(
        col("count").asc_nulls_first(), "offset"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    ranked = ranked.withColumn(
        "needed", ceil(n_shingles * lit(Decimal(str(containment)))).cast("int")
    )
    return ranked.filter(col("rank") <= n_shingles - col("needed") + 1).drop(
        "count", "rank"
    )


def _count_matching_shingles(span: Column) -> Column:
    """Count the offsets at which `span` and `window` have the same shingle."""
    width = col("width")
    starts = sequence(lit(1), size("window") - width + 1)
    return size(
        F.filter(
            starts,
            lambda start: F.slice(span, start, width)
            == F.slice("window", start, width),
        )
    )
