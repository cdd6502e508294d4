"""Turns raw documents into a training mixture, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with the columns of the ``documents``
table; the last one adds how often to use each. Labels and benchmark items are read from ``tables_dir``. Every stage
looks at all documents that the stage before it kept.

    python corpus_pipeline.py /data/tables /data/out/mixture
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.llm.decontamination import benchmark_matches
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.mixing import mix
from strata.llm.quality import THRESHOLD, quality_model, quality_score
from strata.llm.simhash import near_duplicates
from strata.sources.tables import table_path

_RESULT = "__stage_result"
_ROW = "__row"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality_model(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that several documents share out of all but one of them."""
    cleaned = drop_repeated_lines(docs, _RESULT).withColumn("text", F.col(_RESULT)["text"]).drop(_RESULT)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row, as ids may be missing or repeated."""
    return stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id, or the first row if ids are missing or equal.

    Repeated rows and rows without an id count as documents of their own.
    """
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(_ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(_ROW), "component_id")
    groups = groups.join(rows.select(_ROW, "doc_id"), _ROW)
    smallest = F.min_by(_ROW, F.struct(F.col("doc_id").isNull(), "doc_id", _ROW)).alias("kept")
    kept = groups.groupBy("component_id").agg(smallest).select(F.col("kept").alias(_ROW))
    repeats = groups.select(_ROW).join(kept, _ROW, "left_anti")
    return rows.join(repeats, _ROW, "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, whether they have an id or not."""
    rows = _numbered(docs)
    leaks = benchmark_matches(rows.select(F.col(_ROW).alias("doc_id"), "text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return rows.join(leaks.select(F.col("doc_id").alias(_ROW)).distinct(), _ROW, "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives each document its rate and number of copies in the mixture, and drops those that aren't used.

    Columns of these names that the documents already have are replaced.
    """
    mixed = mix(docs, spark.read.parquet(table_path(tables_dir, "labels")), _RESULT)
    others = [name for name in docs.columns if name not in ("rate", "copies")]
    return mixed.select(*others, F.col(_RESULT)["rate"].alias("rate"), F.col(_RESULT)["copies"].alias("copies")).where("copies > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing to target weights", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. What a stage returns is stored before the next one reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
