import numpy as np
import pytest

from cohortwise.llm.cells import VoronoiCells
from cohortwise.llm.embedding_dedup import QuantisedVectors, near_duplicate_vectors
from tests.llm.support import reference_connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("block_values", [2**21, 8000])
def test_edges_and_components_match_brute_force(spark, block_values):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    near_threshold = centroids[rng.integers(40, size=1500)] + rng.normal(
        0, 0.3, (1500, 16)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.02, (1300, 16))
    vectors = rng.permutation(
        np.concatenate(
            [
                near_threshold,
                dense_cluster,
                np.tile(centroids[1], (500, 1)),
                7 * dense_cluster[:50],
            ]
        )
    )
    adjacency = (cosine_similarities(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result_df = near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), block_values=block_values
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), root, root == i) for i, root in roots.items()
    ]


@pytest.mark.parametrize("reaches", [(1, -np.inf), (0.5, 0.5)])
def test_cross_cell_edges_are_counted_once_under_both_probe_rules(
    spark, monkeypatch, reaches
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 5))[rng.integers(1500, size=2000)]
    cells = VoronoiCells(
        QuantisedVectors.of(rng.normal(size=(40, 5))).units,
        *(np.sqrt(0.1) * np.array(reaches))
    )
    monkeypatch.setattr("cohortwise.llm.embedding_dedup._fit_cells", lambda *_: cells)
    adjacency = (cosine_similarities(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result_df = near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), block_values=150
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), root, root == i) for i, root in roots.items()
    ]


@pytest.mark.parametrize(
    "dimensions, threshold", [(1, 1.0), (2, 0.999), (4, 0.95), (64, 0.3), (8, -0.5)]
)
def test_every_similar_pair_shares_a_cell(dimensions, threshold):
    unit_vectors = QuantisedVectors.of(
        np.random.default_rng(2).normal(size=(1200, dimensions))
    ).units
    primary_cells, probed_cells, bounds = VoronoiCells.fit(
        unit_vectors[:300], 30, threshold
    ).place(unit_vectors)
    membership = np.eye(30, dtype=bool)[primary_cells]
    membership[
        np.repeat(np.arange(len(unit_vectors)), np.diff(bounds)), probed_cells
    ] = True
    colocated = membership[:, primary_cells]
    assert (colocated | colocated.T)[unit_vectors @ unit_vectors.T >= threshold].all()


def test_clustered_vectors_probe_few_cells():
    rng = np.random.default_rng(3)
    unit_vectors = QuantisedVectors.of(
        rng.normal(size=(100, 64))[rng.integers(100, size=8000)]
        + rng.normal(size=(8000, 64))
    ).units
    _, probed_cells, _ = VoronoiCells.fit(unit_vectors[:4000], 100, 0.95).place(
        unit_vectors
    )
    assert len(probed_cells) / len(unit_vectors) < 10


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantised_prefilter_has_no_false_negatives_and_bounded_error(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_cauchy(dimensions) + rng.standard_cauchy(
        (300, dimensions)
    ) * rng.random((300, 1))
    exact = cosine_similarities(vectors)
    quantised = QuantisedVectors.of(vectors)
    assert quantised.codes.dtype == np.int8
    for threshold in np.quantile(exact, [0.3, 0.6, 0.9], method="nearest"):
        candidates = quantised.may_reach(quantised, threshold)
        assert candidates[exact >= threshold].all()
        assert not candidates[exact < threshold - 5 * quantised.error.max()].any()


def test_handles_edge_case_vectors(spark, either_size):
    angle_inside = np.arccos(0.95) - 1e-9
    angle_outside = np.arccos(0.95) + 1e-9
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (21, [np.cos(angle_inside), np.sin(angle_inside)]),
        (22, [np.cos(angle_outside), -np.sin(angle_outside)]),
        (30, [1e300, 0.0, 0.0]),
        (31, [1e-300, 0.0, -0.0]),
        *[(40, [0.0, 1.0])] * 2,
        (None, [0.0, 1.0]),
    ]
    actual = near_duplicate_vectors(
        table(spark, rows, SCHEMA).selectExpr("*", "1 AS key", "1 AS vector")
    ).collect()
    expected = [(i, 0, i, True) for i in range(12)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (40, 1, 40, True),
        (None, 0, None, True),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_finds_duplicates_among_vectors_of_minority_dimension(spark):
    rows = [*enumerate(np.eye(100).tolist()), (200, [1.0, 0.0]), (201, [1.0, 0.01])]
    actual = (
        near_duplicate_vectors(table(spark, rows, SCHEMA))
        .filter("n_links > 0")
        .collect()
    )
    assert sorted(actual) == [(200, 1, 200, True), (201, 1, 200, False)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []
