"""Apply vectorized functions to a DataFrame's text in small slices, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarterbook.llm.arrays import lengths_to_offsets

# Intermediate arrays are many times larger than the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512

# Transferring a batch to Python keeps several copies of it in memory, outside the Spark-managed heap.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices within the byte and row limits. An oversized text gets its own slice, unsplit."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    byte_offsets,
                    byte_offsets[start] + min(max_bytes, SLICE_BYTES),
                    "right",
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_batches(
    docs: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows containing full texts, in batches of about ``BATCH_BYTES``."""
    _limit_batch_bytes(docs.sparkSession)
    return docs.mapInArrow(function, schema)


def with_text_columns(
    docs: DataFrame, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``text``, without a shuffle.

    Only the text is sent to Python, with nulls treated as empty. Existing columns with the same names are replaced.
    """
    _limit_batch_bytes(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                columns = compute(texts[row_slice].fill_null(""))
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Wrap the UDF in a generator so a downstream filter on the new columns does not evaluate it twice.
    new_columns = F.inline(F.array(compute_columns("text")))
    return docs.drop(*return_type.names).select("*", new_columns)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. It is not restored, since Spark reads it only at execution time."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
