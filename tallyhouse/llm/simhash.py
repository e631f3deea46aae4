"""Near-duplicate detection with SimHash (Charikar, 2002).

Each distinct fingerprint is mapped to a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. A grid join finds candidate pairs
within range, which are then verified by exact Hamming distance.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import text_hash, sanitize_text
from tallyhouse.llm.words import apply_text_udf
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_DOC_KEY = ["doc_id", "text_hash"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text``.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Text is split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_idx, text in enumerate(texts.cast(pa.large_binary())):
        words = text.as_py().lower().split()
        shifted = (
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
        )
        hashes = np.fromiter(hashes, "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row_idx] = 2 * bit_counts > len(hashes)
    return np.packbits(fingerprint_bits).view("<i8")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest non-null ``doc_id`` in the connected component, or null if there is none. Null texts
    and texts without words are all duplicates of each other. Long texts are not truncated, and
    tied fingerprint bits are 0.

    Every input row, including duplicates, produces one output row. Other columns are ignored, and
    empty input gives an empty result.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return lookup_join(members, component_ids, ["group"]).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per near-duplicate group.

    Groups are defined as in ``near_duplicate_groups``, and retained rows are unchanged. Texts are
    shuffled only if there are too many duplicates to broadcast their ids.
    """
    members = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group", *_DOC_KEY)
        .count()
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), *_DOC_KEY)
    min_keys = members.groupBy("group").agg(F.min(sort_key).alias("first"))
    members = lookup_join(members, min_keys, ["group"]).withColumn(
        "stays", sort_key == F.col("first")
    )
    duplicate_keys = members.filter(~F.col("stays") | (F.col("count") > 1)).select(
        *_DOC_KEY, "stays"
    )
    duplicate_keys, (n_duplicate_keys, n_retained_keys) = materialize_and_aggregate(
        duplicate_keys, F.struct(F.count("*"), F.count_if("stays"))
    )
    keyed_docs = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    deduped = lookup_join(
        keyed_docs,
        broadcast_if_small(duplicate_keys, n_duplicate_keys),
        _DOC_KEY,
        "left_anti",
        null_safe=True,
    )
    if n_retained_keys:
        retained_keys = broadcast_if_small(
            duplicate_keys.filter("stays"), n_retained_keys
        )
        exact_duplicates = lookup_join(
            keyed_docs, retained_keys, _DOC_KEY, "left_semi", null_safe=True
        )
        deduped = deduped.unionByName(
            exact_duplicates.groupBy(_DOC_KEY).agg(F.first("row").alias("row"))
        )
    return deduped.select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Assign each row a ``fingerprint`` and ``group``. Exact duplicates are searched only once."""
    fingerprint = simhash(sanitize_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", text_hash(), fingerprint))
    groups = connected_components(link_fingerprints(fingerprints, max_distance))
    groups = groups.select(F.col("node").alias("fingerprint"), "group_id")
    grouped = lookup_join(fingerprints, groups, ["fingerprint"], "left")
    group = F.coalesce("group_id", "fingerprint").alias("group")
    return materialize(grouped.select(*fingerprints.columns, group))


def link_fingerprints(
    df: DataFrame, max_distance: int, segment_bits: int = 2, max_cell_size: int = 64
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting all fingerprints within ``max_distance``.

    Pairwise comparison is limited to cells of at most ``max_cell_size`` points. Denser cells use a
    method that is also exact, but linear in the number of points.

    Short segments keep cells sparse: popcounts of 2-bit segments retain 45 bits of the entropy in
    ``fingerprint``, while 4-bit segments retain only 30, too few for billions of documents.
    """
    fingerprints = df.select("fingerprint").distinct()
    points = fingerprints.withColumn(
        "point", segment_counts(F.col("fingerprint"), segment_bits)
    )
    points, n_points = materialize_and_aggregate(points, F.count("*"))
    grid_masks = _build_grid_masks(n_points, max_distance, segment_bits)
    cell_points = points.withColumn("axes", _explode_masks(grid_masks)).select(
        *points.columns,
        F.xxhash64("axes", F.col("point").bitwiseAND(F.col("axes"))).alias("cell"),
    )
    shared_cells = cell_points.groupBy("cell").count().filter(F.col("count") > 1)
    cell_points = materialize(lookup_join(cell_points, shared_cells, ["cell"]))
    is_dense = F.col("count") > max_cell_size

    sparse = cell_points.filter(~is_dense).select("cell", "fingerprint", "point")
    candidates = sparse.toDF("cell", "source", "here").join(
        sparse.toDF("cell", "target", "there"), "cell"
    )
    candidates = candidates.filter(
        f"source < target AND bit_count(here ^ there) <= {max_distance}"
    )
    edges = candidates.filter(f"bit_count(source ^ target) <= {max_distance}")
    dense = cell_points.filter(is_dense).select("fingerprint").distinct()
    return (
        edges.select("source", "target")
        .union(_link_by_shared_neighbors(dense, max_distance))
        .distinct()
    )


def segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    counts = []
    for offset in range(0, 64, segment_bits):
        segment = F.shiftrightunsigned(fingerprint, offset).bitwiseAND(
            2**segment_bits - 1
        )
        unary = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.bit_count(segment))
            - 1
        )
        counts.append(F.shiftleft(unary, offset))
    return reduce(lambda left, right: left.bitwiseOR(right), counts)


def _build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid, selecting the axes that form its cell key.

    Axes are assigned to bands round-robin. Points within range differ in at most ``max_distance``
    bands, so they share a cell in the grid that ignores those bands. More bands give more grids
    with smaller cells, so this uses the fewest bands that leave about one point per cell.
    """
    segment_masks = [
        (2**segment_bits - 1) << offset for offset in range(0, 64, segment_bits)
    ]
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for n_bands in range(max_distance + 1, 4 * max_distance + 2):
        n_axes = len(segment_masks) * (1 - max_distance / n_bands)
        if n_points * collision_probability**n_axes <= 1:
            break
    band_masks = [sum(segment_masks[i::n_bands]) for i in range(n_bands)]
    return [
        sum(selected) for selected in combinations(band_masks, n_bands - max_distance)
    ]


def _link_by_shared_neighbors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints sharing a Hamming neighbor to their minimum, avoiding an all-pairs join."""

    def expand_neighbors(radius: int) -> DataFrame:
        bit_subsets = (
            bits for n in range(radius + 1) for bits in combinations(range(64), n)
        )
        flip_mask = _explode_masks(
            [sum(1 << bit for bit in bits) for bits in bit_subsets]
        )
        neighbor = F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("reached")
        return fingerprints.withColumn("flips", flip_mask).select(
            "fingerprint", neighbor
        )

    half_distance = max_distance // 2
    sources = (
        expand_neighbors(half_distance)
        .groupBy("reached")
        .agg(F.min("fingerprint").alias("source"))
    )
    matches = expand_neighbors(max_distance - half_distance).join(sources, "reached")
    return matches.filter("source != fingerprint").select(
        "source", F.col("fingerprint").alias("target")
    )


def _explode_masks(masks: Sequence[int]) -> Column:
    signed_literals = (f"{(mask + 2**63) % 2**64 - 2**63}L" for mask in masks)
    return F.expr(f"explode(array({', '.join(signed_literals)}))")
