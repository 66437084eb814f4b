"""Check that invalid input is reported or retained, never silently dropped. Data is synthetic."""

from __future__ import annotations

import struct
from pathlib import Path

import pytest

from tillscope.functions.text import clean_text
from tillscope.plans.catalog.importing import write_import_file
from tillscope.plans.chat.inspection import build_recording_report
from tillscope.plans.chat.queries import inspect_recordings
from tillscope.plans.orders.audit import audit_order_tables
from tillscope.plans.orders.queries import order_bundle_problems, spend_profile
from tillscope.sources.tables import create_literal_table


def test_order_audit_counts_every_problem(spark):
    timestamp = "2020-01-01 10:00:00"
    tables = {
        "shop_customers": ("customer_id customer_unique_id", [("a", "p"), ("b", None)]),
        "shop_orders": (
            "order_id customer_id order_purchase_timestamp",
            [
                ("ok", "a", timestamp),
                ("x", "b", "2020-02-30 10:00:00"),
                ("y", None, timestamp),
            ],
        ),
        "shop_products": ("product_id", [("p",)]),
        "order_items": (
            "order_id order_item_id product_id",
            [("ok", "1", "p"), ("x", "1", "P"), ("z", "1", None), ("z", "1", None)],
        ),
        "order_payments": ("order_id", [("ok",), ("y",), ("ok ",)]),
        "order_reviews": ("order_id", [("z",)]),
    }

    def read_table(name):
        columns, rows = tables[name]
        return create_literal_table(
            spark, rows, ", ".join(f"{c} string" for c in columns.split())
        )

    assert sorted(map(tuple, audit_order_tables(read_table).collect())) == [
        ("order_items", "x", "unknown_product", 1),
        ("order_items", "z", "unknown_order", 2),
        ("order_items", "z", "unknown_product", 2),
        ("order_payments", "ok ", "unknown_order", 1),
        ("order_reviews", "z", "unknown_order", 1),
        ("shop_orders", "x", "bad_purchase_time", 1),
        ("shop_orders", "x", "no_payments", 1),
        ("shop_orders", "x", "no_person", 1),
        ("shop_orders", "y", "no_items", 1),
        ("shop_orders", "y", "unknown_account", 1),
    ]


def test_recording_report_covers_every_status(spark):
    def build_wav(samples, declared_size, sample_rate=16_000):
        fmt_chunk = struct.pack("<4sIHHIIHH", b"fmt ", 16, 1, 1, sample_rate, 0, 0, 16)
        data_chunk = struct.pack(
            f"<4sI{len(samples)}h", b"data", declared_size, *samples
        )
        return b"RIFF....WAVE" + b"note\x01\0\0\0x\0" + fmt_chunk + data_chunk

    invalid_files = [
        None,
        b"text",
        build_wav([], 0)[:-1],
        build_wav([1], 2, 8000),
        build_wav([1], 4),
        build_wav([], 0),
    ]
    rows = [
        (0, turn, audio)
        for turn, audio in enumerate([*invalid_files, build_wav([5, -32768, 9], 5)])
    ]
    recordings_df = create_literal_table(
        spark, rows * 2, "conv_id long, turn long, audio binary"
    )
    report = sorted(build_recording_report(recordings_df).collect())
    expected = "missing unreadable unreadable wrong_format truncated empty ok"
    assert [row.status for row in report] == expected.split()
    assert report[-1][3:] == (1, 1, 16_000, 16, 2, 2 / 16_000, 32768)


def test_audit_queries_run_on_source_tables(spark, tiny_dir):
    assert order_bundle_problems(spark, tiny_dir).count() > 0
    assert inspect_recordings(spark, tiny_dir).filter("status = 'ok'").count() > 0


def test_import_file_preserves_source_columns(spark, tmp_path):
    header = "Own.note;Image URLs (x,y,z...);ID"
    (tmp_path / "in.csv").write_text(f"{header}\nkeep;pictures/a.png;007\n")
    output_dir = write_import_file(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), "http://h"
    )
    (part_file,) = Path(output_dir.removeprefix("file:")).glob("*.csv")
    assert part_file.read_text().splitlines() == [header, "keep;http://h/a.png;007"]


def test_clean_text_handles_a_million_unclosed_tags(spark):
    df = spark.range(1).selectExpr(
        "concat('a<b>c', repeat('<', 1000000 + int(id)), 'd') AS t"
    )
    assert df.select(clean_text("t")).first()[0] == "a cd"


def test_spend_profile_does_not_require_product_table(spark, tiny_dir, tmp_path):
    for table in (
        "shop_customers",
        "shop_orders",
        "order_items",
        "order_payments",
        "order_reviews",
    ):
        (tmp_path / f"{table}.parquet").symlink_to(f"{tiny_dir}/{table}.parquet")
    assert spend_profile(spark, str(tmp_path)).collect()
