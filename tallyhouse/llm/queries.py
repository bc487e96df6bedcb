"""Queries that run each corpus operator with standard settings on a full table in a data directory.

Reports contain digests instead of large results, so runs are cheap to store and compare.
Queries that train a model exclude one fold of the documents from training and flag it as
``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, sha2, size

from tallyhouse.llm.bpe import BytePairCodec, round_trip
from tallyhouse.llm.embeddings import find_near_duplicate_vectors
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.language_id import LanguageBloomFilters
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import chunk_documents, pack_chunks
from tallyhouse.llm.secret_scan import FORMATS, format_spans, find_secrets
from tallyhouse.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, in_fold
from tallyhouse.llm.tokens import TOKEN_ID, WordTokenizer, resolve_tokenizer_path
from tallyhouse.llm.toxicity import ToxicityModel

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk every document and pack the chunks into 2,048-token sequences."""
    tokenizer = WordTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    chunks = chunk_documents(DOCUMENTS.read(spark, data_dir), tokenizer)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, with a digest of the known-format spans.

    A known-format span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return find_secrets(docs, with_names=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FORMATS
        ),
        sha2(format_spans(filter_by_kind(*FORMATS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.98 and keep one per group."""
    return find_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and the decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return round_trip(DOCUMENTS.read(spark, data_dir), codec).select(
        "doc_id",
        expr(f"length(ids) div {TOKEN_ID.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels of three quarters of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(docs, LABELS.read(spark, data_dir).where(~held_out))
    return model.predict(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on two thirds of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(1, 3)
    model = LanguageBloomFilters.fit(docs.where(~held_out))
    return model.predict(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a model trained on six sevenths of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs.select("doc_id", held_out.alias("held_out"), "text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and categorize them by restrictiveness."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )
