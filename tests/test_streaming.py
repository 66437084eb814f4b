"""Tests that streaming results match batch results regardless of batching, order and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import append_parquet_file, assert_matches_sql
from tillscope.plans.catalog.queries import catalog_shop_load
from tillscope.plans.specifications import load_sql_specification
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import SCHEMAS
from tillscope.sources.tables import read_table, stream_table
from tillscope.streaming import queries
from tillscope.streaming.chat import start_session_endings_stream
from tillscope.streaming.sinks import StreamTarget

NUM_BATCHES = 3


def run_stream_with_restarts(spark, query, streamed_tables, source_dir, work_dir: Path):
    """Feed the streamed tables in three randomised batches, restarting the query after each.

    The second run's commit file is deleted to simulate a crash between writing the output and
    committing the batch, so the third run has to replay that batch.
    """
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "output"
    tables = {
        table: pq.read_table(f"{source_dir}/{table}.parquet") for table in SCHEMAS
    }
    for table in tables.keys() - set(streamed_tables):
        append_parquet_file(input_dir, table, tables[table])
    for batch_index in range(NUM_BATCHES):
        for table in streamed_tables:
            indices = np.random.default_rng(len(table)).permutation(len(tables[table]))
            append_parquet_file(
                input_dir, table, tables[table].take(indices[batch_index::NUM_BATCHES])
            )
        result_df = query(spark, str(input_dir), str(output_dir))
        if batch_index == 1:
            (commit_file,) = output_dir.glob("progress/*/commits/1")
            commit_file.unlink()
            commit_file.with_name(".1.crc").unlink(missing_ok=True)
    return result_df


@pytest.mark.parametrize(
    ("query", "streamed", "statement"),
    [
        (queries.stream_prepare_reviews, ["labelled_reviews"], "prepare_reviews"),
        (queries.stream_catalog_upsert, ["catalog_products"], "catalog_shop_load"),
        (queries.stream_customer_activity, ["shop_orders"], "customer_activity"),
        (
            queries.stream_order_enrichment,
            ["shop_orders", "order_payments", "order_reviews"],
            "order_summaries",
        ),
        (queries.stream_transcripts, ["speech_segments"], "assemble_transcripts"),
        (queries.stream_chat_sessions, ["chat_turns"], "session_endings"),
    ],
)
def test_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, query, streamed, statement
):
    result_df = run_stream_with_restarts(spark, query, streamed, awkward_dir, tmp_path)
    assert_matches_sql(result_df, load_sql_specification(statement), awkward_dir)


def test_stream_upserts_into_batch_loaded_table(spark, tiny_dir, tmp_path):
    source_products = pq.read_table(f"{tiny_dir}/catalog_products.parquet")
    categories = pq.read_table(f"{tiny_dir}/catalog_categories.parquet")
    for name, batch in (
        ("first", source_products[:25]),
        ("later", source_products[25:]),
    ):
        append_parquet_file(tmp_path / name, "catalog_products", batch)
        append_parquet_file(tmp_path / name, "catalog_categories", categories)
    catalog_shop_load(spark, str(tmp_path / "first"), output_dir=str(tmp_path / "shop"))
    products_df = queries.stream_catalog_upsert(
        spark, str(tmp_path / "later"), str(tmp_path / "shop")
    )
    assert_matches_sql(
        products_df, load_sql_specification("catalog_shop_load"), tiny_dir
    )


def test_single_file_table_can_be_streamed(spark, tiny_dir):
    result_df = queries.stream_transcripts(spark, tiny_dir)
    assert_matches_sql(
        result_df, load_sql_specification("assemble_transcripts"), tiny_dir
    )


def test_late_stop_command_updates_session_ending(spark, tmp_path):
    # The chat turns are synthetic.
    def append_turns(**turn_by_text):
        turns = [
            {"conv_id": 1, "turn": turn, "channel": "text", "typed_text": text}
            for text, turn in turn_by_text.items()
        ]
        append_parquet_file(tmp_path, "chat_turns", turns)

    append_parquet_file(tmp_path, "speech_segments", [])
    append_turns(hello=1, more=100, exit=200)
    stream = start_session_endings_stream(
        stream_table(spark, str(tmp_path), "chat_turns"),
        read_table(spark, str(tmp_path), "speech_segments"),
        StreamTarget(
            OutputFolder(spark, tmp_path / "output"), interval="100 milliseconds"
        ),
    )
    try:
        stream.query.processAllAvailable()
        assert stream.read().collect() == [(1, 200, "typed", 2, 1)]
        append_turns(hello=1, early=0, quit=50)
        stream.query.processAllAvailable()
        assert stream.read().collect() == [(1, 50, "typed", 2, 3)]
    finally:
        stream.query.stop()
