"""Helpers shared by the corpus operators: stored intermediates, held-out splits, labelled samples."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import fresh_location, table_path

# What separates words in every operator that counts words: space, tab, \n, \v, \f, \r.
WHITE_SPACE = " \t\n\x0b\x0c\r"


# Folders that ``stored`` wrote, by the rows that it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder on the cluster's shared storage, and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and every later use sees
    the same rows.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(rows: DataFrame) -> None:
    """Deletes what ``stored`` wrote and returned as ``rows``, once nothing will read it any more."""
    folder = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(rows))
    folder.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table (all of them by default)."""
    table = spark.read.parquet(table_path(tables_dir, "documents"))
    return table.select(*columns) if columns else table


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no classifier may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts to learn ``label`` from: (text, label) of at most ``most`` labelled documents.

    They are picked by a hash of their id among the documents that are not held out, so the pick is repeatable and
    its size does not grow with the corpus.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # ``most`` bounds the ids, so they can be broadcast at any corpus size.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def as_features(rows: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrix of the ``features`` and vector of the ``label`` of collected rows."""
    features = np.array([row.features for row in rows], np.float64).reshape(len(rows), width)
    return features, np.array([row.label for row in rows], np.float64)
