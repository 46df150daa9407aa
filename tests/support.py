"""Input tables for tests, and comparison of results."""

import inspect
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
from cohortwise.models.examples import (
    Examples,
    ExampleSets,
    Vectors,
    precomputed_provider,
)
from cohortwise.operators.shards import Shards
from cohortwise.sources.tables import SCHEMAS

# Made up for the tests: each statement bends one table towards the worst that its promises allow.
_EDGE_CASE_SQL = {
    "patients": """
        SELECT * REPLACE (
            if(hash(patient_id, 1) % 3 = 0, 1001, site_id) AS site_id,
            CASE hash(patient_id, 2) % 60 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE outcome_binary END AS outcome_binary,
            CASE hash(patient_id, 3) % 90 WHEN 0 THEN '' WHEN 1 THEN 'O''Neil \\ ${x} "q"' WHEN 2 THEN '\U0001f600'
                WHEN 3 THEN 'Ａ' ELSE sex END AS sex,
            CASE hash(patient_id, 4) % 90 WHEN 0 THEN 0 WHEN 1 THEN -170 WHEN 2 THEN NULL
                ELSE height_cm END AS height_cm,
            if(hash(patient_id, 5) % 3 = 0, 0.9, creatinine) AS creatinine,
            if(hash(patient_id, 6) % 50 = 0, NULL, treatment_cost) AS treatment_cost
        ) FROM source
        UNION ALL BY NAME (SELECT * REPLACE (-patient_id AS patient_id) FROM source ORDER BY patient_id LIMIT 40)
        UNION ALL BY NAME SELECT unnest([1, 2, 3]) AS patient_id
    """,
    "intake_records": """
        FROM source
        UNION ALL SELECT resent.* FROM (FROM source ORDER BY record_id LIMIT 1) resent, range(130)
        UNION ALL (
            SELECT * REPLACE (-record_id AS record_id, recorded_at - INTERVAL 9 DAY AS recorded_at,
                received_at + INTERVAL 70 DAY AS received_at, NULL AS ldl)
            FROM source ORDER BY record_id LIMIT 25
        )
    """,
    "predictions": """
        FROM source
        UNION ALL SELECT resent.* FROM (FROM source ORDER BY ALL LIMIT 1) resent, range(2000)
        UNION ALL SELECT * REPLACE ('constant' AS model_name, 0.3 AS p, NULL AS site_id)
            FROM source WHERE model_name = 'neural'
        UNION ALL (SELECT * REPLACE ('rare' AS model_name) FROM source WHERE model_name = 'neural' ORDER BY ALL LIMIT 3)
    """,
}


def write_tables(source, target, statements):
    """Copy the tables, passing some through a statement over the view ``source``."""
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.read_parquet(f"{source}/{name}.parquet").create_view("source")
            database.sql(statements.get(name, "FROM source")).write_parquet(
                f"{target}/{name}.parquet"
            )
    return target


def write_edge_case_tables(source, target):
    return write_tables(source, target, _EDGE_CASE_SQL)


class StudyDataset:
    """A folder of input tables, open to Spark, DuckDB and pandas."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def run(self, query, *arguments, **options):
        return to_pandas(
            query(self.spark, self.folder, *map(str, arguments), **options)
        )

    def run_all(self, queries, out_root):
        """Run queries side by side, each writing under its own name. Errors surface when a result is asked for."""

        def run(query):
            writes = "out_dir" in inspect.signature(query).parameters
            return self.run(query, *[out_root / query.__name__] * writes)

        with ThreadPoolExecutor(4) as pool:
            return {query.__name__: pool.submit(run, query) for query in queries}

    def sql(self, statement):
        return self._database.sql(statement).to_arrow_table().to_pandas()

    @property
    def patients(self):
        return self.sql(
            "FROM patients LEFT JOIN split_members USING (patient_id) ORDER BY patient_id"
        )

    @property
    def labelled(self):
        return self.patients.query("outcome_binary in (0, 1)")


def make_examples(n, n_dense=4, n_levels=5, seed=0):
    """Rows with one category, whose outcome depends on it and on the first two numbers. The second has ties."""
    random = np.random.default_rng(seed)
    dense = random.normal(size=(n, n_dense))
    levels = random.integers(-1, n_levels, size=(n, 1))
    dense[:, 1] = dense[:, 1].round()
    log_odds = 2 * dense[:, 0] - dense[:, 0] * dense[:, 1] + 2 * (levels[:, 0] % 3 - 1)
    outcomes = (random.logistic(size=n) < log_odds).astype(float)
    vectors = Vectors(
        dense, np.maximum(levels, 0).astype(np.int32), (levels >= 0).astype(np.float32)
    )
    draws = random.integers(2**64, size=n, dtype=np.uint64)
    return Examples(vectors, np.arange(n), outcomes, draws, np.arange(n) % 10 == 0)


def to_dense_matrix(examples, n_levels=5):
    dense, positions, values = examples.features
    return np.hstack(
        [
            dense,
            (values[:, :, None] * (positions[:, :, None] == np.arange(n_levels))).sum(
                axis=1
            ),
        ]
    )


def make_example_sets(spark, fits, n_shards=3):
    """Deal each fit's examples out to shards."""
    blocks = [
        precomputed_provider([fit.take(slice(start, None, n_shards)) for fit in fits])
        for start in range(n_shards)
    ]
    n_dense = fits[0].features.dense.shape[1]
    widths = [n_dense + int(fit.features.positions.max(initial=-1)) + 1 for fit in fits]
    shards = Shards(
        spark, spark.sparkContext.parallelize(blocks, n_shards), n_shards
    ).stored()
    return ExampleSets(shards, widths, n_dense, len(fits[0].keys), seed=1)


def count_jobs(spark, action):
    """How many Spark jobs an action starts."""
    context = spark.sparkContext
    group = uuid.uuid4().hex
    context.setJobGroup(group, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(group))


def to_pandas(rows):
    return rows.toArrow().to_pandas()


def read_written_csv(folder):
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-11):
    """The same rows in any order. Only the expected columns are compared."""
    expected = pd.DataFrame(expected)
    assert len(actual) == len(expected)
    if expected.empty:
        return
    nested = [
        name
        for name in expected
        if isinstance(expected[name].iloc[0], np.ndarray | list)
    ]
    inexact = [
        name
        for name in expected
        if "f" in (expected[name].dtype.kind, actual[name].dtype.kind)
    ]
    keys = [name for name in expected if name not in nested + inexact] or inexact
    actual, expected = (
        rows.sort_values(keys, ignore_index=True) for rows in (actual, expected)
    )
    for name in expected:
        if name in inexact:
            found, wanted = (
                rows[name].to_numpy(float, na_value=np.nan)
                for rows in (actual, expected)
            )
            np.testing.assert_allclose(found, wanted, rtol, atol, err_msg=name)
        elif name in nested:
            assert (
                actual[name].map(list).tolist() == expected[name].map(list).tolist()
            ), name
        else:
            assert actual[name].tolist() == expected[name].tolist(), name


@contextmanager
def session_settings(spark, settings):
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
