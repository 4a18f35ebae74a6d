"""Exact Jaccard similarity self-join on word shingles for clustering near-duplicate documents.

1. Compute PartEnum signatures for every document and drop those that occur only once.
2. Prefix filter: keep each document's rarest signatures, just enough to share one with every similar document.
3. Assign documents that share a signature to a candidate cell keyed by their minimum id. Similar documents
   share hundreds of signatures but only a few cells, and identical sets are deduplicated within a cell.
4. Compare each cell's sets in blocks of bounded size, emitting spanning edges instead of all pairs.
5. For multi-block cells, compare the sets outside the largest component with all others, pruning sets
   that have too many unique shingles to reach the threshold.

A cluster of exact or near duplicates therefore takes linear time and is distributed across many tasks, as
is a template that every document fills in with different values. Only sets that share signatures and most
of their shingles, yet remain disconnected, need an all-pairs comparison. Shingles are compared by their
64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hazeline.llm import batches
from hazeline.llm.corpus import unique_column_name, text_or_empty
from hazeline.llm.partenum import PartEnum
from hazeline.llm.repeats import Occurrences, find_duplicate_hashes
from hazeline.llm.shingle_sets import (
    count_shingles,
    find_block_edges,
    build_shingle_sets,
)
from hazeline.operators.components import connected_components
from hazeline.operators.sieve import bloom_prefilter
from hazeline.operators.skew import salted_join
from hazeline.session import Stage, default_settings, materialize, workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 2**18

# Each set counts as at least this many shingles when sizing blocks, which bounds the sets per block.
_MIN_WEIGHT = 128
# The number of signatures generated for even the smallest set.
_MIN_SIGNATURES = 18

_SHINGLE_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shingles binary"


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    A document is represented by its distinct shingles of `shingle_words` words, with A to Z lower-cased and
    words split on ASCII whitespace; a shorter text is one shingle. Two documents share an edge if their
    Jaccard similarity (intersection over union) is at least `threshold`. Each task compares sets totalling
    about `block_shingles` shingles; this setting doesn't affect the result.

    A null text, or one without words, has an empty set and no edges. A row with a null id has no edges and
    a null component. Rows that share an id are treated as one document with the edges of all their texts.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    to_sets = partial(_build_shingle_batches, shingle_words)

    with default_settings(docs.sparkSession, batches.SMALL_BATCH_CONF), workspace(
        docs.sparkSession, "jaccard"
    ) as stage:
        profiles = stage(
            texts.mapInArrow(to_sets, _SHINGLE_SETS_SCHEMA).drop("shingles")
        )
        nodes = stage(_build_nodes(profiles))
        members = _get_cell_members(
            _assign_candidate_cells(
                texts, profiles, PartEnum(ratio), shingle_words, stage
            ),
            nodes,
            block_shingles,
            stage,
        )
        candidate_ids = members.select(col("node").alias("doc_id"))
        candidates = bloom_prefilter(texts, candidate_ids, "doc_id").join(
            candidate_ids, "doc_id", "left_semi"
        )
        sets = stage(
            candidates.mapInArrow(to_sets, _SHINGLE_SETS_SCHEMA)
            .select("digest", "shingles")
            .dropDuplicates(["digest"])
        )

        edges = stage(
            _compare_blocks(_assign_initial_blocks(members), sets, ratio)
        ).union(_build_same_id_edges(nodes))
        labels = _complete_labels(members, edges, sets, ratio, block_shingles, stage)
        doc_nodes = stage(nodes.groupBy("doc_id").agg(F.min("node").alias("node")))
        groups = salted_join(doc_nodes, labels, ["node"], "left", ["doc_id"])
        rows_with_id = profiles.filter(col("doc_id").isNotNull()).join(
            groups, "doc_id", "left"
        )
        rows_with_id = rows_with_id.select(
            "doc_id",
            "n_shingles",
            coalesce("label", "node", "doc_id").alias("component_id"),
        )
        rows_without_id = profiles.filter(col("doc_id").isNull()).select(
            "doc_id", "n_shingles", "doc_id"
        )
        return materialize(rows_with_id.union(rows_without_id), "jaccard-groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate each `jaccard_groups` component, keeping the first row ordered by id and then text.

    Remaining ties are broken deterministically by a hash of the whole row. Rows with a null id belong to
    no component and are all kept. The output has the same columns as `docs`.
    """
    groups = jaccard_groups(docs, shingle_words, threshold)
    duplicate_id_col = unique_column_name(docs, "dropped")
    rank_col = unique_column_name(docs, "rank")
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select(
        col("doc_id").alias(duplicate_id_col)
    )
    row_hash = xxhash64(struct("*").cast("string"))
    id_window = Window.partitionBy("doc_id").orderBy(
        col("text").asc_nulls_last(), row_hash
    )
    ranked = docs.filter(col("doc_id").isNotNull()).withColumn(
        rank_col, row_number().over(id_window)
    )
    deduplicated = (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .join(duplicate_ids, col("doc_id") == col(duplicate_id_col), "left_anti")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _build_shingle_batches(
    width: int, texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(texts):
        hashes, sizes = build_shingle_sets(batch["text"], width)
        offsets = batches.lengths_to_offsets(sizes)
        digests = pa.array(
            map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])), pa.binary()
        )
        columns = [
            batch["doc_id"],
            sizes,
            digests,
            batches.to_binary_array(hashes, offsets),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "n_shingles", "digest", "shingles"]
        )


def _compute_signatures(
    scheme: PartEnum, width: int, batch: pa.RecordBatch
) -> Occurrences:
    signatures = scheme.sign(*build_shingle_sets(batch["text"], width))
    metadata = (
        batch["doc_id"].to_numpy()[signatures.rows],
        signatures.bands,
        signatures.needed,
    )
    return Occurrences(signatures.values, signatures.values, metadata)


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Map each document with an id and a non-empty set to its `node`, the minimum id with the same set."""
    eligible = profiles.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("node"))
    return salted_join(
        eligible.distinct(), canonical_ids, ["digest"], row_key=["doc_id"]
    )


def _build_same_id_edges(nodes: DataFrame) -> DataFrame:
    """Return edges connecting the distinct sets of rows that share a `doc_id`."""
    pairs = nodes.select(
        F.min("node").over(Window.partitionBy("doc_id")).alias("a"),
        col("node").alias("b"),
    )
    return pairs.filter(col("a") != col("b"))


def _assign_candidate_cells(
    texts: DataFrame, profiles: DataFrame, scheme: PartEnum, width: int, stage: Stage
) -> DataFrame:
    """Return (`cell`, `doc_id`) rows such that any two similar documents share a cell.

    Uses prefix filtering, with signatures globally ordered by frequency and cell. Two documents that share
    `needed` signatures must share one that is not among the last `needed` - 1 of either.
    """
    estimated_count = profiles.select(
        F.sum(col("n_shingles") * scheme.signatures_per_element + _MIN_SIGNATURES)
    ).first()[0]
    signature_fn = partial(_compute_signatures, scheme, width)
    metadata_cols = ["doc_id", "band", "needed"]
    shared_signatures = stage(
        find_duplicate_hashes(
            texts.filter(col("doc_id").isNotNull()),
            signature_fn,
            metadata_cols,
            estimated_count or 0,
        )
    )
    signature_stats = shared_signatures.groupBy("hash").agg(
        F.count("*").alias("frequency"), F.min("doc_id").alias("cell")
    )
    signature_counts = (
        salted_join(shared_signatures, signature_stats, ["hash"], row_key=["doc_id"])
        .groupBy(*metadata_cols, "frequency", "cell")
        .count()
    )
    frequency_window = Window.partitionBy(*metadata_cols).orderBy(
        desc("frequency"), desc("cell")
    )
    ranked = signature_counts.withColumn(
        "so_far", F.sum("count").over(frequency_window)
    )
    return ranked.filter(col("so_far") >= col("needed")).select("cell", "doc_id")


def _get_cell_members(
    cells: DataFrame, nodes: DataFrame, block_shingles: int, stage: Stage
) -> DataFrame:
    """Return the distinct sets of non-singleton cells, with the cell's number of `blocks` and its `centre` node."""
    members = stage(
        cells.join(nodes, "doc_id")
        .select("cell", "digest", "node", "n_shingles")
        .distinct()
    )
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("sets"),
        _block_count(block_shingles).alias("blocks"),
        F.min("node").alias("centre"),
    )
    return stage(
        salted_join(
            members,
            cell_stats.filter(col("sets") > 1).drop("sets"),
            ["cell"],
            row_key=["digest"],
        )
    )


def _block_count(block_shingles: int) -> Column:
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))
    return least(ceil(weight / block_shingles), ceil(F.count("*") / 2))


def _block(count: str, seed: int) -> Column:
    return pmod(xxhash64("digest", lit(seed)), col(count))


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition large cells into blocks twice, independently, so that components overlap across blocks.

    The centre node, most likely the original document, is replicated to every block of the first partitioning.
    """
    block_count = col("blocks")
    blocks = when(
        (block_count == 1) | (col("node") == col("centre")),
        sequence(lit(0).cast("long"), block_count - 1),
    )
    blocks = blocks.otherwise(
        array(_block("blocks", 0), block_count + _block("blocks", 1))
    )
    probes = members.withColumns({"label": col("node"), "probe": lit(True)})
    return probes.select(
        "cell", explode(blocks).alias("block"), "digest", "label", "probe"
    )


def _compare_blocks(
    blocks: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    grouped_sets = blocks.join(sets, "digest").groupBy("cell", "block")
    return grouped_sets.applyInArrow(
        lambda block: find_block_edges(block, threshold), "a long, b long"
    )


def _complete_labels(
    members: DataFrame,
    edges: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    stage: Stage,
) -> DataFrame:
    """Label connected components using `edges` plus any edges missed by the initial blocks of large cells."""
    labels = _label_components(edges, stage)
    split_members = members.filter(col("blocks") > 1)
    if split_members.isEmpty():
        return labels
    split_members = stage(
        split_members.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    component_sizes = split_members.groupBy("cell", "label").count()
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    outsiders = stage(
        salted_join(
            split_members,
            largest_components,
            ["cell", "label"],
            "left_anti",
            ["digest"],
        )
    )

    # Prune only multi-row grids: comparing a single-row grid costs no more than counting its shingles.
    multi_row_cells = _count_grid_rows(outsiders, block_shingles).filter(
        col("rows") > 1
    )
    if not multi_row_cells.isEmpty():
        prune_candidates = stage(
            salted_join(
                split_members, multi_row_cells, ["cell"], "left_semi", ["digest"]
            )
        )
        isolated = stage(_find_isolated_members(prune_candidates, sets, threshold))
        outsiders, split_members = (
            stage(side.join(isolated, isolated.columns, "left_anti"))
            for side in (outsiders, split_members)
        )
    missed_edges = stage(
        _compare_blocks(
            _grid(outsiders, split_members, block_shingles), sets, threshold
        )
    )
    return (
        labels
        if missed_edges.isEmpty()
        else _label_components(labels.toDF("a", "b").union(missed_edges), stage)
    )


def _find_isolated_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `cell` and `digest` of members that cannot match any other member of their cell.

    `members` must contain complete cells. A shingle unique to one member is absent from every intersection
    and adds to every union, which gives an upper bound on that member's similarity.
    """
    owner = xxhash64("digest")
    member_sets = sets.join(members, "digest", "left_semi").select(
        owner.alias("owner"), "shingles"
    )
    partial_counts = member_sets.mapInArrow(
        partial(map, count_shingles), "shingle long, sets long, owner long"
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        F.sum("sets").alias("sets"), F.min("owner").alias("owner")
    )
    unshared_counts = (
        shingle_counts.filter(col("sets") == 1)
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    min_sizes = members.groupBy("cell").agg(F.min("n_shingles").alias("smallest"))
    member_stats = salted_join(
        members.withColumn("owner", owner), min_sizes, ["cell"], row_key=["digest"]
    )
    max_intersection = col("n_shingles") - col("unshared")
    min_union = greatest("n_shingles", col("smallest") + col("unshared"))
    below_threshold = (
        max_intersection * threshold.denominator < min_union * threshold.numerator
    )
    return (
        member_stats.join(unshared_counts, "owner")
        .filter(below_threshold)
        .select("cell", "digest")
    )


def _count_grid_rows(outsiders: DataFrame, block_shingles: int) -> DataFrame:
    return outsiders.groupBy("cell").agg(_block_count(block_shingles).alias("rows"))


def _grid(outsiders: DataFrame, members: DataFrame, block_shingles: int) -> DataFrame:
    """Build a block grid per cell, replicating each of `outsiders` across a row and each member down a column."""
    row_counts = _count_grid_rows(outsiders, block_shingles)
    width = col("blocks")
    output_cols = ["cell", "block", "digest", "label", "probe"]
    row_blocks = sequence(
        _block("rows", 2) * width, (_block("rows", 2) + 1) * width - 1
    )
    column_blocks = sequence(_block("blocks", 0), col("rows") * width - 1, width)
    probes, targets = (
        salted_join(side, row_counts, ["cell"], row_key=["digest"])
        .withColumns({"block": explode(blocks), "probe": lit(side is outsiders)})
        .select(output_cols)
        for side, blocks in ((outsiders, row_blocks), (members, column_blocks))
    )
    return probes.union(targets)


def _label_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` in `edges` with its `label`, the minimum node in its connected component."""
    components = stage(connected_components(edges))
    component_labels = components.groupBy("component").agg(F.min("node").alias("label"))
    return stage(
        salted_join(
            components, component_labels, ["component"], row_key=["node"]
        ).select("node", "label")
    )
