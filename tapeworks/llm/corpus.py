"""Read a corpus directory of Parquet tables: documents, labels, embeddings and conversations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads each table from the file or directory ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
        return self._read("labels")

    def trusted_ids(self) -> DataFrame:
        """Return the ``doc_id`` of every document labeled as high quality."""
        return self.labels().filter("quality = 1").select("doc_id")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def conversations(self) -> DataFrame:
        """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
