"""The corpus pipeline: toxic documents out, near copies and repeated passages out, sources mixed, texts encoded.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. ``data_dir`` holds the tables that a stage learns from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from calyx.llm.bpe import encoded_corpus
from calyx.llm.mixing import mixed_corpus
from calyx.llm.passages import corpus_without_repeats
from calyx.llm.similar import without_near_duplicates
from calyx.llm.toxicity import without_toxic
from calyx.session import write_table
from calyx.sources.tables import read_table

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", corpus_without_repeats),
    ("source mix", mixed_corpus),
    ("tokens", encoded_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the table ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
