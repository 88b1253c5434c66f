import random
import re

import duckdb
import pytest

from ledgerdock.llm import jobs
from ledgerdock.llm.decontamination import find_leaks, flag_leaks, remove_leaks
from ledgerdock.operators import skew
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import documents, edge_case_rows, get_query_plan, generate_text
from tests.support import to_multiset


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force_contamination(rows, items):
    item_sets = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingle_set(text))
    ]
    for doc_id, text in rows:
        doc_shingles = shingle_set(text)
        for item_id, item_shingles in item_sets:
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= 0.8:
                yield doc_id, item_id, containment


def create_benchmark_df(spark, items):
    return create_metadata_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_finds_all_leaks_across_text_lengths_and_near_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    items = list(
        enumerate(
            generate_text(n, n) for n in (5, 6, 9, 11, 12, 19, 20, 35, 36, 68, 300)
        )
    )
    items += [
        (100 + n, f"which of the following is true of {generate_text(n, n)}")
        for n in range(1, 12)
    ]
    rows = []
    for doc_id in range(500):
        words = rng.choice(items)[1].split()
        excerpt = ", ".join(words[: len(words) - rng.randint(0, len(words) // 3)])
        padding = generate_text(
            1000 + doc_id, 5000 if doc_id % 100 == 0 else rng.randrange(30)
        )
        rows.append(
            (
                doc_id,
                f"{padding} {excerpt.upper()}\n{generate_text(2000 + doc_id, doc_id % 3)}",
            )
        )
    expected = list(brute_force_contamination(rows, items))
    assert 200 < len(expected) < 500 and any(row[2] == 0.8 for row in expected)
    leaks = find_leaks(documents(spark, rows), create_benchmark_df(spark, items))
    assert to_multiset(
        leaks.select("document.doc_id", "item_id", "containment")
    ) == to_multiset(expected)


def test_edge_case_rows_are_decontaminated_by_text_not_id(spark, capsys):
    item_text = generate_text(77, 20)
    items = [
        (1, item_text),
        (1, item_text),
        (2, None),
        (3, ""),
        (4, "Too short"),
        (None, "題目是什麼意思呢"),
    ]
    leaked = [(1, item_text), (1, item_text), (None, item_text), (1051, item_text)]
    leaked += [(2, "too, SHORT"), (3, "問題目是什麼意思呢啊")]
    clean = [*edge_case_rows(), (4, "too short to tell")]
    docs = documents(spark, leaked + clean)
    benchmark = create_benchmark_df(spark, items)
    leaks = find_leaks(docs, benchmark)
    assert to_multiset(remove_leaks(docs, leaks)) == to_multiset(
        documents(spark, clean)
    )
    flagged_df = flag_leaks(docs, leaks)
    assert to_multiset(flagged_df.select("doc_id", "contaminated")) == to_multiset(
        (row[0], row in leaked) for row in leaked + clean
    )
    assert "Python" not in get_query_plan(flagged_df, capsys)
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_phrase_shared_by_all_items_does_not_cause_join_explosion(spark):
    num_items = 20_000
    question_expr = (
        "concat('which of the following is true of ', concat_ws(' ', own)) AS text"
    )
    unique_words_expr = (
        "transform(sequence(1, 12), n -> concat('w', n, 'x', id)) AS own"
    )
    items = (
        spark.range(num_items)
        .selectExpr("id", unique_words_expr)
        .selectExpr("id AS item_id", question_expr)
    )
    leaks = find_leaks(items.withColumnRenamed("item_id", "doc_id"), items)
    actual = leaks.select("document.doc_id", "item_id", "containment")
    assert sorted(actual.collect()) == [(n, n, 1.0) for n in range(num_items)]


def test_sample_corpus_leaks_match_brute_force(spark, medium_dir):
    rows = (
        jobs.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = jobs.read_table(spark, medium_dir, "benchmark").collect()
    expected = list(brute_force_contamination(rows, items))
    actual = jobs.detect_benchmark_leaks(spark, medium_dir).collect()
    assert expected and len(actual) == len(rows)
    assert {(r.doc_id, item_id) for r in actual for item_id in r.item_ids} == {
        row[:2] for row in expected
    }


def test_sample_corpus_leaks_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
        )
    expected = connection.sql(jobs.BENCHMARK_LEAKS_SQL)
    actual = jobs.detect_benchmark_leaks(spark, medium_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
