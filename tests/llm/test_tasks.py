"""Tests for the size of the Arrow batches passed to each task."""

import pyarrow as pa

from hoopframe.llm import tasks

TEXT_SIZE_BYTES = 100_000


def get_batch_sizes(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        f"repeat('x', {TEXT_SIZE_BYTES}) AS text"
    )
    sizes_df = tasks.map_to_rows(
        texts_df,
        lambda batches: ((len(batch),) for batch in batches),
        pa.schema({"n": pa.int64()}),
    )
    return [row.n for row in sizes_df.collect()]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = get_batch_sizes(spark)
    assert (
        sum(sizes) == 200
        and (max(sizes) - 1) * TEXT_SIZE_BYTES <= tasks.BYTES_PER_BATCH
    )


def test_respects_session_batch_size_config(spark, configure):
    configure({tasks.BATCH_BYTES_SETTING: "64m"})
    assert get_batch_sizes(spark) == [200]
