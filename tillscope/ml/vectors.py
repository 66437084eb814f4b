"""Helpers to read and build MLlib sparse vectors with column functions that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    from_json,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from tillscope.sources.tables import create_literal_table


def get_sparse_entries(vector: Column | str) -> Column:
    """Return the stored entries of a sparse vector as an array of ``(slot, value)`` structs."""
    vector_struct = unwrap_udt(vector)
    return arrays_zip(
        vector_struct["indices"].alias("slot"), vector_struct["values"].alias("value")
    )


def map_sparse_values(
    vector: Column | str, function: Callable[[Column], Column]
) -> Column:
    """Apply a function to the stored values of a sparse vector, leaving implicit zeros unchanged."""
    vector_struct = unwrap_udt(vector)
    mapped_struct = vector_struct.withField(
        "values", transform(vector_struct["values"], function)
    )
    # Spark cannot cast a struct back to a vector, but a JSON round trip converts it losslessly.
    vector_json = to_json(struct(mapped_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str], input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a model that counts exactly the given terms; its ``vocabulary`` gives their indices.

    The model is fitted on a single row containing every term, because ``from_vocabulary`` makes
    one JVM call per term, which adds seconds to each fold of a hyperparameter search.
    """
    vocab_df = create_literal_table(
        spark, [[sorted(terms)]], f"{input_col} array<string>"
    )
    vectorizer = CountVectorizer(
        inputCol=input_col, outputCol=output_col, vocabSize=max(1, len(terms))
    )
    return vectorizer.fit(vocab_df)
