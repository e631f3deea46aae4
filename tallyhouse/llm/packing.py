"""Pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the corpus reduces to one bin-packing instance: a
length histogram of at most ``capacity`` entries, computed in Spark. The Martello and Toth (1990)
reduction fixes every set of up to three pieces that provably belongs to an optimal packing, and
best-fit decreasing packs the rest. Spark then assigns the pieces to the resulting slots. The plan
is global, so partition boundaries do not affect packing efficiency.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.queues import with_shuffled_prefix_sum
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize

_SLOT_COLUMNS = [
    "slot_length",
    "first",
    "after",
    "copies",
    "first_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """A layout used ``n_sequences`` times: ``runs`` of (length, copies), leaving ``room`` unused."""

    room: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, gets its own position, and each sequence is filled contiguously
    from offset 0. Pieces of equal length are assigned in a deterministic pseudorandom order. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. A length
    outside 1 to ``capacity`` raises ``ValueError``, and empty input produces no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = _build_slot_table(plan_sequences(counts, capacity))
    slots = broadcast_if_small(pieces.sparkSession.createDataFrame(slots), len(slots))

    keyed_pieces = pieces.select(
        "doc_id", "piece", "length", F.struct("*").alias("row")
    )
    ranked_pieces = with_shuffled_prefix_sum(
        keyed_pieces, "length", ["doc_id", "piece"], F.lit(1)
    )
    join_condition = F.expr("length = slot_length AND first <= ahead AND ahead < after")
    return ranked_pieces.join(slots, join_condition).select(
        "row.*",
        F.expr("first_sequence + (ahead - first) div copies").alias("sequence_id"),
        F.expr("first_offset + (ahead - first) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id`` and list its ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` pieces of each length. Runtime does not grow with the counts."""
    fixed, remaining = fix_dominant_sets(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Return patterns that belong to some optimal packing, and the remaining piece counts.

    Removing pieces only eliminates alternatives, so a dominant set is fixed as many times as the
    counts allow. Doing so may make other sets dominant, so the search repeats until none is found.
    """
    remaining, fixed = +Counter(counts), []
    lengths = sorted(remaining)
    prev_n_fixed = None
    while prev_n_fixed != len(fixed):
        prev_n_fixed = len(fixed)
        for length in lengths[::-1]:
            while remaining[length] and (
                members := _find_dominant_set(length, remaining, lengths, capacity)
            ):
                runs = Counter(members)
                n_sequences = min(
                    remaining[member] // copies for member, copies in runs.items()
                )
                fixed.append(
                    PackingPattern(
                        capacity - sum(members), tuple(runs.items()), n_sequences
                    )
                )
                for member, copies in runs.items():
                    remaining[member] -= n_sequences * copies
                    if not remaining[member]:
                        lengths.remove(member)
    return fixed, +remaining


def _find_dominant_set(
    piece: int, remaining: Counter, lengths: list[int], capacity: int
) -> list[int]:
    """Return a feasible set that dominates all others containing ``piece``, or [] if unproven."""

    def iter_available(indices: range, *reserved: int) -> Iterator[int]:
        for length in map(lengths.__getitem__, indices):
            yield from [length] * min(
                3, remaining[length] - (piece, *reserved).count(length)
            )

    def find_longest(limit: int, *reserved: int) -> int:
        return next(
            iter_available(range(bisect_right(lengths, limit))[::-1], *reserved), 0
        )

    def can_fit(n_pieces: int, longer_than: int = 0) -> bool:
        indices = range(bisect_right(lengths, longer_than), len(lengths))
        shortest = list(islice(iter_available(indices), n_pieces))
        return len(shortest) == n_pieces and sum(shortest) <= free_space

    free_space = capacity - piece
    second = find_longest(free_space)
    if not second:
        return [piece]
    if second == free_space or not can_fit(2):
        return [piece, second]
    if can_fit(3):
        return []
    # The only alternatives are pairs, and single pieces no longer than `second`.
    if third := find_longest(free_space - second, second):
        return [] if can_fit(2, longer_than=third) else [piece, second, third]
    candidates = iter_available(range(bisect_right(lengths, free_space // 2)))
    has_better_pair = any(
        length + find_longest(free_space - length, length) > second
        for length in candidates
    )
    return [] if has_better_pair else [piece, second]


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can hold it.

    A sequence that receives a piece remains the best fit until it cannot hold another of the same
    length, so identical sequences are filled in bulk.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, (length,))
            free_space, runs, n_open = (
                patterns.pop(index)
                if index < len(patterns)
                else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(n_open, remaining // copies)
            insort(
                patterns,
                PackingPattern(
                    free_space - copies * length, (*runs, (length, copies)), n_filled
                ),
            )
            if runs and n_open > n_filled:
                insort(patterns, PackingPattern(free_space, runs, n_open - n_filled))
            remaining -= copies * n_filled
    return patterns


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern run, mapping a range of same-length pieces to their positions."""
    slots, assigned, sequence_id = [], Counter(), 0
    for _, runs, n_sequences in patterns:
        offset = 0
        for length, copies in runs:
            end_rank = assigned[length] + copies * n_sequences
            slot = length, assigned[length], end_rank, copies, sequence_id, offset
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            assigned[length] = end_rank
            offset += copies * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
