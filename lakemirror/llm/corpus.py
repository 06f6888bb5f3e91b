"""Readers for corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents (`doc_id`, `text`, `lang`, `source`, `n_chars`)."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the binary (0 or 1) `quality` and `toxic` labels of annotated documents, keyed by `doc_id`."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items (`item_id`, `text`) that must be excluded from training data."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the web pages (`page_id`, `url`, `html`)."""
        return self._read("pages")

    def conversations(self) -> DataFrame:
        """Read the conversation turns (`conv_id`, `turn`, `role`, `text`)."""
        return self._read("conversations")
