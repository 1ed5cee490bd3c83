"""Texts pass through Python once, and one batch at a time."""

from __future__ import annotations

import pyarrow as pa

from ledgerline.llm.batches import in_groups, text_apart, whole_row


def test_a_batch_is_let_go_before_the_next_arrives():
    start = pa.total_allocated_bytes()

    def batches():
        for _ in range(3):
            assert pa.total_allocated_bytes() - start < 1_000_000
            yield pa.RecordBatch.from_pydict({"text": ["x" * 1000] * 3000})

    rows = 0
    for group in in_groups(batches(), "text"):
        rows += group.num_rows
        del group
    assert rows == 9000


def test_text_travels_beside_its_row(spark, make_docs):
    for docs in (make_docs(["a b", None]), make_docs(["a"]).select("text"), make_docs(["a"]).selectExpr("doc_id", "cast(text as binary) text")):
        apart = docs.select(text_apart(docs), "text")
        assert "text:string" not in apart.schema["row"].dataType.simpleString()
        back = apart.select(whole_row(docs)).select("row.*")
        assert back.dtypes == docs.dtypes and back.collect() == docs.collect()


def test_rows_of_text_alone_pass_through_python(spark, make_docs):
    from ledgerline.llm.decontamination import decontaminate

    docs, none = make_docs(["a b", None]).select("text"), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate(docs, none, remove="documents").collect() == docs.collect()
