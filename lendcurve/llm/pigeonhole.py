"""Exact Hamming-distance search over 64-bit values using the generalised pigeonhole principle.

Split the bits into parts and assign each part a radius of at least -1, such that
``sum(radius + 1) == max_distance + 1``. Any two values within that distance then differ by no more
than the assigned radius in at least one part (Qin et al., 2018). Every such allocation finds all
matching pairs, so each value uses the one with the fewest estimated candidates. Correlated bits are
grouped into the same part, so a part that is unselective for a value can be skipped entirely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendcurve.llm.lookups import with_lookup
from lendcurve.llm.texts import slice_by_size

BITS = 64
# Candidate counts are estimated from exact histograms over segments of this many bits.
SEGMENT_BITS = 8
# Target values per cell. Each part's index is partitioned into cells by its leading bits.
CELL_ROWS = 4096
# Cells with more indexed values or probes than this are split into independently searched tiles.
TILE_STORED, TILE_PROBES = 8192, 32768
PAIR_BATCH_SIZE = 1 << 20
PROBE_BATCH_SIZE = 1 << 20
# Sentinel radius that distinguishes indexed values from probes within a cell.
STORED = -1
_PART_SHIFT = 40

Bits = Sequence[int]


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``high``/``low`` edges spanning the connected components of pairs within the distance.

    ``fingerprints`` must hold distinct values in the long column ``fingerprint`` and is scanned
    several times. Each tile emits a spanning forest of its verified pairs, which avoids emitting
    every pair in a large cluster of similar values.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    plan = SearchPlan.fit(fingerprints, max_distance)

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.entries(_to_uint64(batch["fingerprint"]))

    def search_tile(tile: pa.Table) -> pa.Table:
        return plan.link(tile)

    entries = fingerprints.mapInArrow(
        route_to_cells, "cell long, fingerprint long, radius byte"
    )
    tiles = _tile_skewed_cells(entries).groupBy("cell", "stored_tile", "probe_tile")
    return tiles.applyInArrow(search_tile, "high long, low long")


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning and the statistics used to estimate candidate counts."""

    max_distance: int
    size: int
    parts: list[list[int]]
    # Indexed by part, segment and segment value: the fraction of all values at each distance.
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> SearchPlan:
        """Build a plan from the bit correlations and segment histograms of all values."""
        size = fingerprints.count()
        pair_counts = _aggregate_counts(fingerprints, _count_bit_pairs, (BITS, BITS))
        parts = group_bits(pair_counts / max(size, 1), part_count(size, max_distance))
        segments = [segment for part in parts for segment in _split_segments(part)]
        bins = 1 << SEGMENT_BITS

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(_extract_bits(values, s), minlength=bins)
                    for s in segments
                ]
            )

        histograms = iter(
            _aggregate_counts(fingerprints, compute_histograms, (len(segments), bins))
            / max(size, 1)
        )
        distances = np.bitwise_count(np.arange(bins)[:, None] ^ np.arange(bins))
        distance_masks = distances[:, None, :] == np.arange(max_distance + 1)[:, None]
        distributions = [
            [distance_masks @ next(histograms) for _ in _split_segments(part)]
            for part in parts
        ]
        return cls(max_distance, size, parts, distributions)

    @property
    def cell_bits(self) -> int:
        """The number of leading bits of a part used as the cell key."""
        return min((self.size // CELL_ROWS).bit_length(), *map(len, self.parts))

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate candidates plus lookups for each value, part and radius (starting at -1)."""
        num_radii = self.max_distance + 1
        costs = np.zeros((len(values), len(self.parts), num_radii + 1))
        for part_idx, (part, tables) in enumerate(zip(self.parts, self.shares)):
            pmf = np.zeros((len(values), num_radii))
            pmf[:, 0] = 1
            for segment, table in zip(_split_segments(part), tables):
                segment_pmf = table[_extract_bits(values, segment)]
                convolved = [
                    (pmf[:, : d + 1] * segment_pmf[:, d::-1]).sum(axis=1)
                    for d in range(num_radii)
                ]
                pmf = np.stack(convolved, axis=1)
            lookups = [
                _hamming_ball_size(len(part), radius) for radius in range(num_radii)
            ]
            costs[:, part_idx, 1:] = self.size * pmf.cumsum(axis=1) + lookups
        return costs

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per value and part, plus probes for the cells within its radius."""
        radii = allocate_radii(self.costs(values))
        for part_idx, part in enumerate(self.parts):
            index_cells = (
                _extract_bits(values, part[: self.cell_bits]) | part_idx << _PART_SHIFT
            )
            yield _build_entry_batch(index_cells, values, np.full(len(values), STORED))
            for num_flips in range(
                min(radii[:, part_idx].max(initial=-1), self.cell_bits) + 1
            ):
                masks = _flip_masks(range(self.cell_bits), num_flips).astype(np.int64)
                probe_rows = np.flatnonzero(radii[:, part_idx] >= num_flips)
                for batch in slice_by_size(
                    np.full(len(probe_rows), len(masks)), PROBE_BATCH_SIZE
                ):
                    row_idx = np.repeat(probe_rows[batch], len(masks))
                    probe_cells = (index_cells[probe_rows[batch], None] ^ masks).ravel()
                    yield _build_entry_batch(
                        probe_cells,
                        values[row_idx],
                        radii[row_idx, part_idx] - num_flips,
                    )

    def link(self, tile: pa.Table) -> pa.Table:
        """Probe a tile within the remaining radii and return a spanning forest of verified pairs."""
        nodes, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
        values = nodes.view(np.uint64)
        radii = tile["radius"].to_numpy()
        key_bits = self.parts[tile["cell"][0].as_py() >> _PART_SHIFT][self.cell_bits :]
        keys = values & np.uint64(sum(1 << bit for bit in key_bits))
        stored_nodes = node_ids[radii == STORED]
        stored_nodes = stored_nodes[np.argsort(keys[stored_nodes])]
        roots = np.arange(len(nodes))
        for num_flips in range(min(radii.max(), len(key_bits)) + 1):
            probe_nodes = node_ids[radii >= num_flips]
            for mask in _flip_masks(key_bits, num_flips):
                for probe_idx, match_idx in _iter_key_matches(
                    keys[probe_nodes] ^ mask, keys[stored_nodes]
                ):
                    left = probe_nodes[probe_idx]
                    right = stored_nodes[match_idx]
                    is_match = (
                        np.bitwise_count(values[left] ^ values[right])
                        <= self.max_distance
                    )
                    roots = _union_sets(roots, left[is_match], right[is_match])
        is_child = roots != np.arange(len(nodes))
        return pa.table({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def part_count(size: int, max_distance: int) -> int:
    """Return the part count that minimises lookups and comparisons for ``size`` uniform values."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        radii = [(max_distance + 1 + part) // count - 1 for part in range(count)]
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            1 + size / 2**width
        )

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, count: int) -> list[list[int]]:
    """Greedily group the most correlated bits into ``count`` parts of near-equal size.

    ``cooccurrence[i, j]`` is the fraction of values in which bits i and j are both set.
    """
    mean = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    abs_corr = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned, parts = list(range(BITS)), []
    for part_idx in range(count):
        part = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(part) < (BITS + part_idx) // count:
            part.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
                )
            )
        parts.append(part)
    return parts


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost radii for each value by dynamic programming over the parts.

    ``costs[value, part, units]`` is the cost of radius ``units - 1``. All units must be allocated.
    """
    num_values, num_parts, num_levels = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, num_parts):
        total_costs = np.full((num_values, num_levels, num_levels), np.inf)
        for units in range(num_levels):
            total_costs[:, units:, units] = (
                min_costs[:, : num_levels - units] + costs[:, part, units, None]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))
    units = np.zeros((num_values, num_parts), np.int64)
    units[:, 0] = num_levels - 1
    for part in range(num_parts - 1, 0, -1):
        units[:, part] = choices[part - 1][np.arange(num_values), units[:, 0]]
        units[:, 0] -= units[:, part]
    return units - 1


def _tile_skewed_cells(entries: DataFrame) -> DataFrame:
    """Split skewed cells into a grid so each (probe, indexed value) pair is in exactly one tile."""
    is_stored = col("radius") == STORED
    grid = struct(
        greatest(ceil(count_if(is_stored) / TILE_STORED), lit(1)).alias("stored"),
        greatest(ceil(count_if(~is_stored) / TILE_PROBES), lit(1)).alias("probes"),
    )
    grids = entries.groupBy(col("cell").alias("key")).agg(grid.alias("value"))
    skewed_cells = grids.filter("value.stored * value.probes > 1")

    def assign_tiles(side: str, is_salted: Column) -> Column:
        num_tiles = coalesce(col("grid")[side], lit(1))
        salt = array(pmod(xxhash64("fingerprint"), num_tiles))
        return explode(when(is_salted, salt).otherwise(sequence(lit(0), num_tiles - 1)))

    return (
        with_lookup(entries, "grid", skewed_cells, col("cell"), spread_by="fingerprint")
        .withColumn("stored_tile", assign_tiles("stored", is_stored))
        .withColumn("probe_tile", assign_tiles("probes", ~is_stored))
        .drop("grid")
    )


def _aggregate_counts(
    fingerprints: DataFrame,
    count: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting fixed-shape arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (count(_to_uint64(batch["fingerprint"])) for batch in batches)
        total = sum(counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "count": total[total != 0]}
        )

    sums = (
        fingerprints.mapInArrow(count_partition, "place long, count long")
        .groupBy("place")
        .sum("count")
    )
    total = np.zeros(shape)
    for flat_idx, value in sums.collect():
        total.flat[flat_idx] = value
    return total


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _iter_key_matches(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of matching keys in bounded batches. ``sorted_keys`` must be sorted."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, side="right") - starts
    for batch in slice_by_size(counts, PAIR_BATCH_SIZE):
        offsets = np.repeat(
            starts[batch] - np.cumsum(counts[batch]) + counts[batch], counts[batch]
        )
        yield np.repeat(
            np.arange(batch.start, batch.stop), counts[batch]
        ), offsets + np.arange(len(offsets))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge node pairs with union-find; ``roots`` maps each node to the lowest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _build_entry_batch(
    cells: np.ndarray, values: np.ndarray, radii: np.ndarray
) -> pa.RecordBatch:
    columns = [cells, values.view(np.int64), radii.astype(np.int8)]
    return pa.record_batch(columns, names=["cell", "fingerprint", "radius"])


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _split_segments(part: Bits) -> list[Bits]:
    return [
        part[start : start + SEGMENT_BITS]
        for start in range(0, len(part), SEGMENT_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits from each value and pack them into an integer."""
    packed = np.zeros(len(values), np.uint64)
    for position, bit in enumerate(bits):
        packed |= (values >> bit & 1) << position
    return packed.view(np.int64)


def _flip_masks(bits: Bits, count: int) -> np.ndarray:
    """Return all bitmasks with exactly ``count`` of the given bits set."""
    return np.array(
        [sum(1 << b for b in subset) for subset in combinations(bits, count)], np.uint64
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
