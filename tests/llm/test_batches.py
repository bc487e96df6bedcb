import pyarrow as pa

from tallyhouse.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


def test_limits_batch_size_without_splitting_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    def collect_batch_sizes(num_rows: int, length: int) -> list[int]:
        df = session.range(num_rows, numPartitions=1).selectExpr(
            f"repeat('x', {length}) AS text"
        )
        return [
            size for (size,) in df.mapInArrow(measure_batches, "size bigint").collect()
        ]

    session = spark.newSession()
    configure_arrow_batch_size(session)
    sizes = collect_batch_sizes(2_000, 10_000)
    assert sum(sizes) == 2_000 * 10_000 and max(sizes) <= BATCH_BYTES + 10_000
    assert collect_batch_sizes(2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
