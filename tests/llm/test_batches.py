import pyarrow as pa

from quarterbook.llm.batches import BATCH_BYTES, map_batches
from quarterbook.session import session_settings


def get_batch_sizes(spark, num_rows: int, text_bytes: int) -> list[int]:
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    docs = spark.range(num_rows, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {text_bytes}) AS text"
    )
    return [row.rows for row in map_batches(docs, count_rows, "rows bigint").collect()]


def test_batches_of_long_texts_are_capped_by_bytes(spark):
    sizes = get_batch_sizes(spark, 20, BATCH_BYTES // 4)
    assert sum(sizes) == 20 and max(sizes) <= 4


def test_text_over_session_byte_limit_gets_its_own_batch(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}
    ):
        assert get_batch_sizes(spark, 3, 5000) == [1, 1, 1]
