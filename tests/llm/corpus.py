"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "th ing er on ed sh ble st wh ly".split(),
    "south": "ción os mente ñ ado que ll í do ja".split(),
    "east": "ст ов ен ий ка пр но ль ща ю".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "two  Words",
    "four words only here",
    "É é İ ß ΣΑΣ 😀 中文 no break \x00 \x1c end",
    "again " * 40,
    "x" * 3000,
    "12345 !!! ...",
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate random text with one to three syllables per word."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with tokens unique to the seed and position."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(
    spark: SparkSession, num_partitions: int = 3, **columns: pa.Array | list
) -> DataFrame:
    """Create a DataFrame from the given columns, spread over ``num_partitions`` partitions."""
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Create a documents DataFrame. IDs default to each text's index."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return table(
        spark, doc_id=doc_ids, text=pa.array(texts, pa.string()), **extra_columns
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or temporary columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))
