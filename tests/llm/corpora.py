"""Shared test texts and helpers. All texts, including any PII, are synthetic."""

from __future__ import annotations

import re

from tillscope.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "The cat sat on the mat",
    "THE  cat\tsat on the mat ",
    "123 456",
    "Ünï\xa0cödé 漢字 😀 it's\x1c\x00 <|endoftext|>",
    " ".join(f"w{i % 1500}" for i in range(12_000)) + " jo@example.org",
    "a" * 30_000,
]


def create_documents_df(spark, texts):
    rows = [
        (i, text, "en" if i % 3 else None, "web" if i % 2 else None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_literal_table(spark, rows, schema).coalesce(2)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
