import numpy as np

from cohortwise.llm.parcels import HashPartitioner, map_to_shuffle_blocks
from cohortwise.llm.words import TokenizedTexts
from tests.llm.support import make_random_words, table
from tests.support import session_settings


def test_retried_task_emits_same_shuffle_blocks_regardless_of_row_order(spark):
    rows = [
        (n // 2, " ".join(make_random_words(20, n, vocabulary=100))) for n in range(30)
    ]
    partitioner = HashPartitioner(7)

    def emit_distinct_hashes(batch):
        hashes = np.unique(TokenizedTexts.of(batch["text"]).hashes())
        yield partitioner.send(hashes, {"hash": hashes})

    def run_attempt(seed):
        input_df = table(spark, rows, partitions=1).selectExpr(
            "*", f"xxhash64(text, {seed}) AS lot"
        )
        return sorted(
            map_to_shuffle_blocks(
                input_df.sortWithinPartitions("lot").drop("lot"), emit_distinct_hashes
            ).collect()
        )

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        first, second = run_attempt(1), run_attempt(2)
    assert first == second and len(first) > partitioner.count
