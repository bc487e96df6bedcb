"""Corpus table definitions and fold assignment for holding documents out of training."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from tallyhouse.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")


def in_fold(fold: int, num_folds: int, doc_id: str = "doc_id") -> Column:
    """Return whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``; false for null."""
    return (crc32(col(doc_id).cast("string")) % num_folds).eqNullSafe(fold)
