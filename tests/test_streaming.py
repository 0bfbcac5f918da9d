"""Test that streaming jobs match their batch equivalents across restarts and micro-batch replays."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.plans.campaigns.cleaning import clean_campaigns, deduplicate_campaigns
from tablewright.plans.web.quotes import latest_quotes
from tablewright.plans.wine.design import SALES_DESIGN, denormalize_sales
from tablewright.plans.words.counting import count_lower_case_words
from tablewright.sources.tables import SCHEMAS, load_table
from tablewright.streaming import jobs
from tablewright.streaming.feed import (
    STATE_STORE_PROVIDER_KEY,
    Feed,
    _deduplicate_within_batches,
)
from tablewright.streaming.keyed_table import KeyedTable
from tests.support import assert_rows

JOBS = [
    (jobs.maintain_word_counts, "documents", count_lower_case_words),
    (jobs.maintain_quotes, "web_responses", latest_quotes),
    (
        jobs.maintain_campaigns,
        "campaigns",
        lambda raw_df: deduplicate_campaigns(clean_campaigns(raw_df)),
    ),
    (
        jobs.maintain_sales,
        "wine_purchases",
        lambda wide_df: denormalize_sales(SALES_DESIGN.split(wide_df)),
    ),
]


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return Feed(
        str(tmp_path / "arrivals"),
        str(tmp_path / "output"),
        files_per_batch=1,
        state_partitions=2,
    )


def split_into_shuffled_batches(data_dir, table_name):
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(len(source_table)), len(source_table)
    )
    return [source_table.take(shuffled_indices[start::3]) for start in range(3)]


def delete_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's commit log entries to simulate a crash between writing the batch and committing it."""
    commits = [*tmp_path.glob(f"output/_checkpoints/*/commits/{batch_id}")]
    assert commits
    for commit in commits:
        commit.unlink()
        commit.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "name", "batch_version"), JOBS, ids=[name for _, name, _ in JOBS]
)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, messy_dir, tmp_path, feed, job, name, batch_version
):
    first_batch, second_batch, third_batch = split_into_shuffled_batches(
        messy_dir, name
    )
    pq.write_table(first_batch, f"{feed.input_path}/first.parquet")
    pq.write_table(second_batch, f"{feed.input_path}/second.parquet")
    job(spark, feed)
    delete_checkpoint_commit(tmp_path, 1)
    pq.write_table(third_batch, f"{feed.input_path}/third.parquet")
    assert_rows(job(spark, feed), batch_version(load_table(spark, messy_dir, name)))


@pytest.mark.parametrize("job", [job for job, _, _ in JOBS])
def test_empty_source_returns_no_rows_and_restores_session_config(spark, feed, job):
    assert job(spark, feed).collect() == []
    assert (
        spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_tables_catch_up_after_failure_between_table_writes(spark, small_dir, feed):
    first_batch, *later_batches = split_into_shuffled_batches(
        small_dir, "wine_purchases"
    )
    pq.write_table(first_batch, f"{feed.input_path}/first.parquet")
    feed.append(
        spark,
        {
            "purchases": SALES_DESIGN.fact.project(
                feed.read(spark, SCHEMAS["wine_purchases"])
            )
        },
    )
    for i, batch in enumerate(later_batches):
        pq.write_table(batch, f"{feed.input_path}/later-{i}.parquet")
    expected_df = denormalize_sales(
        SALES_DESIGN.split(load_table(spark, small_dir, "wine_purchases"))
    )
    assert_rows(jobs.maintain_sales(spark, feed), expected_df)


def test_deduplicates_without_buffering_batches():
    batch = pa.record_batch({"key": [7, None, 7, None, 8], "n": range(5)})
    input_batches = iter([batch] * 3)
    first_output = next(_deduplicate_within_batches(["key"], input_batches))
    assert sorted(first_output["n"].to_pylist()) == [0, 1, 4]
    assert len(list(input_batches)) == 2


@pytest.fixture
def totals(tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(
        str(tmp_path / "totals"), "key int, n bigint", "key", sum_by_key, buckets=4
    )


def test_upsert_stores_one_row_per_key_after_each_batch_and_replay(
    spark, table, totals
):
    for batch_id in (0, 1, 1, 2):
        totals.upsert(table([(0, 1), (batch_id + 1, 10)], totals.schema), batch_id)
        expected = [(0, batch_id + 1), *((key + 1, 10) for key in range(batch_id + 1))]
        assert_rows(spark.read.parquet(totals.path).drop("bucket"), expected)
    assert [
        staging_dir.name for staging_dir in Path(totals.path).glob("_staged/batch=*")
    ] == ["batch=2"]


def test_upsert_rewrites_only_affected_buckets_and_replay_repairs_partial_write(
    spark, table, totals
):
    totals.upsert(table([(key, 1) for key in range(20)], totals.schema), 0)
    original_files = set(Path(totals.path).glob("bucket=*/part-*"))
    totals.upsert(table([], totals.schema), 1)
    totals.upsert(table([(7, 1)], totals.schema), 2)
    (rewritten_file,) = set(Path(totals.path).glob("bucket=*/part-*")) - original_files
    rewritten_file.unlink()
    totals.upsert(table([(7, 1)], totals.schema), 2)
    assert_rows(totals.read(spark), [(key, 1 + (key == 7)) for key in range(20)])
