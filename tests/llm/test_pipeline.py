import pyarrow.parquet as pq

import corpus_pipeline
from ledgerdock.llm.jobs import read_table
from ledgerdock.runtime.workspace import materialize
from tests.llm.corpus import documents


def test_each_stage_removes_its_target_rows_and_keeps_clean_documents(
    spark, medium_dir
):
    rows = [row[:4] for row in read_table(spark, medium_dir, "documents").collect()]
    labels = {
        row.doc_id: row for row in read_table(spark, medium_dir, "labels").collect()
    }
    english_rows = [
        row for row in rows if row[2] == "en" and row[0] in labels and len(row[1]) > 999
    ]
    clean_texts, toxic_texts = (
        [r[1] for r in english_rows if labels[r[0]][1:] == (1, flag)] for flag in (0, 1)
    )
    reversed_texts = [" ".join(text.split()[::-1]) for text in clean_texts]
    benchmark_text = read_table(spark, medium_dir, "benchmark").first().text
    bad_rows_by_stage = {
        "language_id": [(-1, None), (-2, ""), (-3, "404 :-(")],
        "toxicity": [(-4, " ".join(toxic_texts[0].split()[::-1]))],
        "simhash_near_dedup": [(-5, reversed_texts[0].replace(" ", "\n").title())],
        "decontamination": [
            (-6, f"{reversed_texts[1]} {benchmark_text} {reversed_texts[2]}")
        ],
    }
    valid_rows = [(-9, reversed_texts[0])] * 2 + [
        (None, reversed_texts[3]),
        (-8, " ".join(reversed_texts)),
    ]
    docs = documents(
        spark,
        [
            *rows,
            *valid_rows,
            *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
        ],
    )
    columns = docs.columns

    *filters, (_, pack) = corpus_pipeline.STAGES
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in filters:
        docs = materialize(stage(spark, docs, medium_dir), name)
        previous_ids, ids = ids, {row.doc_id for row in docs.select("doc_id").collect()}
        assert docs.columns == columns
        assert {n for n in previous_ids - ids if n is None or n < 0} == {
            r[0] for r in bad_rows_by_stage[name]
        }
        assert len(ids) > 0.8 * len(previous_ids)

    first_chunks = pack(spark, docs, medium_dir).filter("doc_offset = 0").collect()
    assert len(first_chunks) == len(ids) and {row.doc_id for row in first_chunks} == ids


def test_empty_tables_produce_empty_output(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{small_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
