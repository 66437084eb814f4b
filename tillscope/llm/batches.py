"""Helpers for processing text with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 1024**2


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches at row boundaries into chunks with roughly ``max_bytes`` of text.

    Yields each chunk together with its text array, in which nulls are replaced by ``""``.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size), texts.slice(start, size)


def add_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    columns_ddl: str,
    keep_text: bool = True,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns declared in ``columns_ddl`` by applying ``compute`` to batches of text.

    Input columns with the same names are replaced. No shuffle is required.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    dropped_columns = {*added_schema.names, *([] if keep_text else ["text"])}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_columns
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )
    output_names = output_schema.names
    added_types = to_arrow_schema(added_schema).types

    def append_columns(batches):
        for batch, texts in iter_bounded_batches(batches, max_bytes=max_bytes):
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(texts), added_types)
            ]
            yield pa.record_batch(
                [*map(batch.column, passthrough_indices), *added_arrays],
                names=output_names,
            )

    # Use positional aliases because Spark would parse a dot in a column name as field access.
    safe_names = [
        "text" if name == "text" else f"_{i}" for i, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(append_columns, output_schema)


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, ending each text with an empty sentinel token.

    Returns the vocabulary, each token's vocabulary index, and the token offsets of the texts.
    """
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    words = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(padded_texts))
    )
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
