"""Customers get each new insight and offer once, as a readable Avro record."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from centsible import jobs
from centsible.operators import insights
from centsible.plans import messages
from centsible.plans.store import TableStore
from centsible.sources.avro import decode_records

LAYOUT = [(name, "string") for name in ("customer_id", "category", "text", "content_id", "sent_at")]


def read_back(rows):
    found = decode_records([bytes(r.value) for r in rows], LAYOUT)
    assert found.reason.isna().all()
    assert [bytes(r.key).decode() for r in rows] == list(found.customer_id)
    return Counter((r.record, *values) for r, values in zip(rows, found[[name for name, _ in LAYOUT]].itertuples(index=False, name=None)))


@pytest.mark.parametrize("length", [0, 1, 63, 64, 8191, 8192, 1_100_000])
def test_texts_of_any_length(spark, length):
    text = "é" * (length // 2) + "x" * (length % 2)
    value = spark.range(1).select(messages.avro_string(F.repeat(F.lit("é"), length // 2) if length % 2 == 0 else F.concat(F.repeat(F.lit("é"), length // 2), F.lit("x")))).first()[0]
    found = decode_records([bytes(value)], [("text", "string")])
    assert found.reason.isna().all() and found.text[0] == text


def test_only_news_is_sent(spark, odd, tmp_path):
    cut = jobs.midpoint_seq(spark, odd)
    m, before, after = jobs._comparison_before_and_after(spark, odd, cut, jobs.DEFAULT_AS_OF, "UTC")

    def given(comparison):
        return Counter(
            [("insight", r.customer_id, r.category, r.message, r.content_id or "", jobs.SECOND_WRITE) for r in insights.content_insights(comparison, m.tables.content).collect()]
            + [("offer", r.customer_id, r.category, r.discount, r.content_id or "", jobs.SECOND_WRITE) for r in insights.discount_offers(comparison, m.tables.offers).collect()])
    want = given(after) - given(before)
    sent = read_back(jobs.publish_customer_messages(spark, odd, output=str(tmp_path)).collect())
    assert sent == want and {record for record, *_ in want} == {"insight", "offer"}
    assert jobs.publish_customer_messages(spark, odd, output=str(tmp_path)).count() == 0


def test_a_run_cut_off_is_repeated_whole_and_old_news_can_be_news_again(spark, tmp_path, monkeypatch):
    def run(*texts):
        rows = spark.createDataFrame([("insight", "1", "food", text, None) for text in texts], "record string, customer_id string, category string, text string, content_id string")
        given = rows.groupBy(*messages.MESSAGE).agg(F.count(F.lit(1)).alias("times"))
        sent = messages.send_new(TableStore(spark, str(tmp_path)), given, "2025-01-01 00:00:00")
        return sorted(text for _, _, _, text, _, _ in read_back(sent.collect()).elements()) if sent.count() else []
    assert run("a", "b", "b") == ["a", "b", "b"]
    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "write_mark", lambda store, name, *rest, write=TableStore.write_mark: 1 / 0 if name == messages.SENT else write(store, name, *rest))
        with pytest.raises(ZeroDivisionError):
            run("b", "b", "b", "c")
    assert run("b", "b", "b", "c") == ["b", "c"]
    assert run("a", "b", "b", "b", "c") == ["a"]
