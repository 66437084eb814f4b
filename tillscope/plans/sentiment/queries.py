"""Queries for the sentiment models and their inputs, over a directory of Parquet tables."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillscope.ml.training import PipelineSpec, train, train_and_score
from tillscope.operators import sampling
from tillscope.plans.reviews.preparation import with_clean_text
from tillscope.plans.reviews.queries import prepare_reviews
from tillscope.scratch import materialize, ensure_min_partitions
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import create_literal_table, read_table, get_table_path
