"""Apply NumPy and Arrow functions to text columns in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import sanitize_text

PIECE_BYTES = 1 << 21
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB instead of Spark's default 64 MiB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, PIECE_BYTES)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, splitting after each text that reaches a ``PIECE_BYTES`` boundary."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // PIECE_BYTES, return_index=True
    )[1]
    for start, count in zip(
        chunk_starts, np.diff(chunk_starts, append=len(texts)), strict=True
    ):
        yield texts.slice(start, count)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_texts(
    column: str | Column,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Compute one result per text with an Arrow UDF.

    ``make_mapper`` runs once per task and returns the function to apply to each chunk.
    """

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            yield from map(mapper, iter_text_chunks(texts))

    return map_batches(sanitize_text(column))
