import pyarrow as pa

from tillhouse.llm.batches import BATCH_BYTES
from tillhouse.llm.cluster import map_batches


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_sizes = map_batches(
        texts_df, measure_batches, "rows long, bytes long"
    ).collect()
    assert sum(size.rows for size in batch_sizes) == 3000
    assert max(size.bytes for size in batch_sizes) < 2 * BATCH_BYTES
