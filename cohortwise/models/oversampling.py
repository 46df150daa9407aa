"""Synthetic minority oversampling (SMOTE; Chawla et al. 2002), applied to multiple fits at once."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.expressions import quote
from cohortwise.models.examples import (
    Examples,
    ExampleSets,
    ExampleProvider,
    Vectors,
    precomputed_provider,
)
from cohortwise.models.neighbours import (
    BlockKey,
    BlockNeighbours,
    SearchConfig,
    nearest_neighbours,
)
from cohortwise.operators.blocks import to_vectors
from cohortwise.operators.shards import Shards
from cohortwise.protocol import KEY, LABEL, SEED

MAX_BLOCKS = 10_000_000
# Maximum total minority rows in a group of fits searched together. A single fit may exceed this limit.
TURN_ROWS = 4_500_000
_OUTPUT_BATCH_ROWS = 16_384

# Row counts of class 0 and class 1 for each fit that needs oversampling.
OutcomeCounts = dict[int, np.ndarray]


class SyntheticBatch(NamedTuple):
    """A batch of one fit's synthetic rows, keyed by base row. ``places`` is evenly spaced over [0, 1) across the fit."""

    fit: int
    examples: Examples
    neighbour_keys: np.ndarray
    gaps: np.ndarray
    places: np.ndarray


def smote(
    rows: DataFrame,
    label: str = LABEL,
    key: str = KEY,
    seed: int = SEED,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return synthetic rows that balance the classes, or no rows if the minority class has fewer than six.

    Each row has ``features`` = base + ``gap`` * (neighbour - base), where ``base_id`` is a random minority row
    and ``neighbour_id`` is one of its five nearest neighbours. The key must be a unique integer. Pass
    ``neighbours.EXACT_SEARCH`` as ``search`` to guarantee exact nearest neighbours.
    """

    def to_record_batch(batch: SyntheticBatch) -> pa.RecordBatch:
        examples = batch.examples
        columns = [
            examples.keys,
            batch.neighbour_keys,
            batch.gaps,
            examples.targets,
            to_vectors(examples.features.dense),
        ]
        return pa.record_batch(
            columns, ["base_id", "neighbour_id", "gap", label, "features"]
        )

    example_sets = ExampleSets.of(
        rows.filter(f"{quote(label)} IN (0, 1)"), label, key, seed
    )
    synthetic_shards = _generate_synthetic_shards(
        *find_minority_neighbours(example_sets, search), seed
    )
    schema = f"base_id bigint, neighbour_id bigint, gap double, {quote(label)} int, features array<double>"
    return synthetic_shards.to_frame(partial(map, to_record_batch), schema)


def smote_per_fit(
    example_sets: ExampleSets,
    search: SearchConfig = SearchConfig(),
    fits: Sequence[int] | None = None,
) -> Iterator[Shards]:
    """Apply SMOTE to each of ``fits`` (default: all), yielding shards of ``SyntheticBatch`` for each group of fits.

    A group's minority rows stay cached until the next group is requested. Grouping does not affect a fit's output.
    """
    for counts in _batch_fits(_count_imbalanced_outcomes(example_sets, search, fits)):
        minority_shards = example_sets.shards.map(
            partial(_select_minority_examples, counts)
        ).cached()
        try:
            yield _generate_synthetic_shards(
                *_search_minority_neighbours(minority_shards, counts, search),
                example_sets.seed,
            )
        finally:
            minority_shards.uncache()


def find_minority_neighbours(
    example_sets: ExampleSets, search: SearchConfig = SearchConfig()
) -> tuple[Shards, dict[int, int]]:
    """Return the nearest neighbours within each fit's minority class and the number of rows needed to balance it."""
    counts = _count_imbalanced_outcomes(example_sets, search)
    return _search_minority_neighbours(
        example_sets.shards.map(partial(_select_minority_examples, counts)),
        counts,
        search,
    )


def _count_imbalanced_outcomes(
    example_sets: ExampleSets, search: SearchConfig, fits: Sequence[int] | None = None
) -> OutcomeCounts:
    def count_outcomes(examples_of: ExampleProvider, fit: int) -> np.ndarray:
        return np.bincount(examples_of(fit).targets.astype(int), minlength=2)

    counts = example_sets.shards.reduce_each(
        range(len(example_sets.widths)) if fits is None else fits,
        count_outcomes,
        np.add,
    )
    return {
        fit: class_counts
        for fit, class_counts in counts.items()
        if search.k < class_counts.min() < class_counts.max()
    }


def _batch_fits(counts: OutcomeCounts) -> Iterator[OutcomeCounts]:
    group, n_rows = {}, 0
    for fit, class_counts in counts.items():
        if group and n_rows + class_counts.min() > TURN_ROWS:
            yield group
            group, n_rows = {}, 0
        group[fit], n_rows = class_counts, n_rows + class_counts.min()
    yield group


def _select_minority_examples(
    counts: OutcomeCounts, examples_of: ExampleProvider
) -> ExampleProvider:
    def select_minority(fit: int) -> Examples:
        examples = examples_of(fit)
        return examples.take(np.flatnonzero(examples.targets == counts[fit].argmin()))

    return precomputed_provider({fit: select_minority(fit) for fit in counts})


def _search_minority_neighbours(
    minority_shards: Shards, counts: OutcomeCounts, search: SearchConfig
) -> tuple[Shards, dict[int, int]]:
    neighbour_shards = nearest_neighbours(
        minority_shards,
        {fit: int(class_counts.min()) for fit, class_counts in counts.items()},
        search,
    )
    return neighbour_shards, {
        fit: int(np.ptp(class_counts)) for fit, class_counts in counts.items()
    }


def _generate_synthetic_shards(
    neighbour_shards: Shards, shortfalls: Mapping[int, int], seed: int
) -> Shards:
    block_sizes = neighbour_shards.sum(
        lambda blocks: ((block.key, len(block.nearest)) for block in blocks), MAX_BLOCKS
    )
    quotas: dict[BlockKey, range] = {}
    for fit, shortfall in shortfalls.items():
        block_keys = sorted(key for key in block_sizes if key[0] == fit)
        weights = np.array([block_sizes[key] for key in block_keys], float)
        end_offsets = (
            np.random.default_rng(seed)
            .multinomial(shortfall, weights / weights.sum())
            .cumsum()
            .tolist()
        )
        quotas.update(zip(block_keys, map(range, [0, *end_offsets], end_offsets)))
    return neighbour_shards.map(
        partial(_generate_synthetic_batches, quotas, shortfalls, seed)
    )


def _generate_synthetic_batches(
    quotas: Mapping[BlockKey, range],
    shortfalls: Mapping[int, int],
    seed: int,
    blocks: Sequence[BlockNeighbours],
) -> Iterator[SyntheticBatch]:
    for (fit, block_no), rows, candidates, nearest in blocks:
        rng, quota = np.random.default_rng((seed, block_no + 1)), quotas[fit, block_no]
        for start in quota[::_OUTPUT_BATCH_ROWS]:
            row_numbers = np.arange(start, min(start + _OUTPUT_BATCH_ROWS, quota.stop))
            base_indices, ranks = (
                rng.integers(n, size=len(row_numbers)) for n in nearest.shape
            )
            bases = rows.take(base_indices)
            neighbours = candidates.take(nearest[base_indices, ranks])
            gaps = rng.random(len(row_numbers))
            draws = rng.integers(2**64, size=len(row_numbers), dtype=np.uint64)
            synthetic = bases._replace(
                features=_interpolate_vectors(
                    bases.features, neighbours.features, gaps[:, None]
                ),
                draws=draws,
            )
            yield SyntheticBatch(
                fit, synthetic, neighbours.keys, gaps, row_numbers / shortfalls[fit]
            )


def _interpolate_vectors(
    bases: Vectors, neighbours: Vectors, gaps: np.ndarray
) -> Vectors:
    values = np.hstack(
        [(1 - gaps) * bases.values, gaps * neighbours.values], dtype=np.float32
    )
    dense = bases.dense + gaps * (neighbours.dense - bases.dense)
    return Vectors(dense, np.hstack([bases.positions, neighbours.positions]), values)
