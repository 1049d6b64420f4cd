"""A stream that is stopped between writing a batch and noting it, while more files arrive."""

from pathlib import Path

import pytest

from lakelore.streaming import jobs
from tests import odd_rows
from tests.support import assert_same_rows, to_tuples, write_rows, write_tables

STREAMED_TABLES = {
    jobs.stream_feed_to_lake: "transaction_feed",
    jobs.stream_daily_revenue: "retail_transactions",
    jobs.stream_top_purchases: "retail_transactions",
    jobs.stream_point_upserts: "point_upserts",
    jobs.stream_document_index: "kb_revisions",
    jobs.stream_question_answers: "kb_questions",
    jobs.stream_chat_memory: "chat_messages",
    jobs.stream_span_monitor: "trace_spans",
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_restart_neither_loses_nor_doubles_rows(spark, handmade, tmp_path, out, job):
    table = STREAMED_TABLES[job]
    static = {name: rows for name, rows in odd_rows.TABLES.items() if name != table}
    data = write_tables(tmp_path / "data", **static).path

    def deliver(part):
        file = Path(data, f"{table}.parquet", f"part-{part}.parquet")
        write_rows(file, table, odd_rows.TABLES[table][part::3])

    deliver(0)
    deliver(2)
    job(spark, data, out)
    commits = Path(out, "checkpoint/commits")
    assert sorted(file.name for file in commits.glob("[0-9]")) == ["0", "1"]
    for note_of_last_batch in commits.glob("*1*"):
        note_of_last_batch.unlink()

    deliver(1)
    assert_same_rows(job(spark, data, out), job(spark, handmade.path, batches=1))


def test_a_single_file_is_streamed_in_several_batches_and_only_once(
    spark, handmade, out
):
    first = to_tuples(jobs.stream_daily_revenue(spark, handmade.path, out, batches=3))
    assert_same_rows(
        jobs.stream_daily_revenue(spark, handmade.path, out, batches=3), first
    )
    assert len(list(Path(out, "checkpoint/commits").glob("[0-9]"))) == 3
