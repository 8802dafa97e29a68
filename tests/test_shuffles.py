"""Shuffles are cut more finely for larger tables, so that tasks stay small."""

import pytest

from centsible import jobs, session
from centsible.plans import messages, stages
from centsible.plans.store import TableStore

PARTS = "spark.sql.shuffle.partitions"


def test_parts_grow_with_the_rows_and_are_put_back(spark):
    own = int(spark.conf.get(PARTS))
    with session.shuffles_for(spark, session.TASK_ROWS):
        assert int(spark.conf.get(PARTS)) == own
    with session.shuffles_for(spark, 100 * session.TASK_ROWS):
        assert int(spark.conf.get(PARTS)) == 100
    assert int(spark.conf.get(PARTS)) == own


@pytest.mark.parametrize("job, step", [(jobs.compare_budgets, (stages, "changed_rows")), (jobs.generate_customer_insights, (stages, "run_insights")),
                                       (jobs.publish_customer_messages, (messages, "send_new"))])
def test_table_jobs_cut_their_shuffles_by_size(spark, small, monkeypatch, job, step):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    seen, run = [], getattr(*step)

    def watched(*args, **named):
        seen.append(int(spark.conf.get(PARTS)))
        monkeypatch.setattr(session, "TASK_ROWS", 10 ** 6)
        return run(*args, **named)
    monkeypatch.setattr(*step, watched)
    job(spark, small)
    assert seen[0] > 8


def test_processed_marks_are_written_where_they_are(spark, tmp_path):
    ids = spark.range(300).selectExpr("cast(id AS string) AS transaction_id").repartition(3)
    stages.mark_processed(TableStore(spark, str(tmp_path)), ids, 1, 7)
    assert len(list(tmp_path.glob(f"{stages.PROCESSED}/data/v=1/*/*/*.parquet"))) == 3
