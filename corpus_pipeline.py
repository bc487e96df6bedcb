"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, and every result is materialized to shared storage before the next stage reads it.

Null and empty texts are dropped in the first stage, and rows are deduplicated in the third. A null
language or label only excludes a row from training. Texts are never truncated. Extra columns pass
through unchanged until packing, regardless of their names, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language_id import LanguageBloomFilters
from tallyhouse.llm.packing import chunk_documents, pack_chunks
from tallyhouse.llm.queries import PACKING_TOKENIZER
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.llm.tokens import WordTokenizer, resolve_tokenizer_path
from tallyhouse.llm.toxicity import THRESHOLD, ToxicityModel
from tallyhouse.session import build_session, materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the corpus and drop texts with no letters or no known language."""
    configure_arrow_batch_size(spark)
    return LanguageBloomFilters.fit(docs).keep_recognised(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents predicted to be toxic."""
    configure_arrow_batch_size(spark)
    model = ToxicityModel.fit(docs, LABELS.read(spark, sf_dir))
    return docs.where(model.score("text") < THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    configure_arrow_batch_size(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence."""
    configure_arrow_batch_size(spark)
    return pack_chunks(
        chunk_documents(docs, WordTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER)))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
