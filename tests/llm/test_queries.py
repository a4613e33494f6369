"""The queries on small tables made up for the tests: null ids, empty tables, extra columns, and the whole pipeline."""

import hashlib

import pytest

import corpus_pipeline
from fleetpulse.llm import quality_ratio, queries

LONG = "<p>" + "x" * 1200


@pytest.fixture
def folder(spark, tmp_path):
    def write(table, rows, schema):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)
    return write


def test_archived_pages_come_back_with_null_ids(spark, folder):
    rows = [(1, "http://a/1", LONG), (2, None, LONG), (None, "http://a/3", LONG), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", "é")]
    got = queries.archive_pages(spark, folder("pages", [(*r, "x") for r in rows], "page_id long, url string, html string, capture string"))
    found = sorted((tuple(r)[:5] for r in got.collect()), key=str)
    digest = lambda s: hashlib.sha1((s or "").encode()).hexdigest()
    expected = [(i, len((h or "").encode()), digest(h), "revisit" if h == LONG and i != 2 else "response", 2 if h == LONG and i != 2 else None)
                for i, _, h in rows]
    assert found == sorted(expected, key=str)


def test_no_pages(spark, folder):
    data = folder("pages", [], "page_id long, url string, html string")
    assert all(f(spark, data).isEmpty() for f in (queries.archive_pages, queries.extract_main_text, queries.filter_urls))


def test_without_trusted_texts_the_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(60))), (2, "too short"), (None, None)], "doc_id long, text string")
    ratios = quality_ratio.fit_ratios(docs, docs.where("false"))
    assert {r["doc_id"]: r["kept"] for r in quality_ratio.judge(docs, ratios).collect()} == {1: True, 2: False, None: False}


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    docs, kept = spark.read.parquet(f"{sf0001}/documents.parquet"), []
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        before, rows = rows, stage(spark, rows, sf0001).checkpoint()
        kept.append(rows.select("doc_id").distinct().count())
        if name != "packing":
            assert rows.columns == docs.columns and rows.join(before, "doc_id", "left_anti").isEmpty()
    assert docs.count() > kept[0] >= kept[1] >= kept[2] >= kept[3] == kept[4] > 0
    clean = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").join(docs, "doc_id").count()
    assert kept[1] >= 0.9 * clean
    assert {r["length"] for r in rows.groupBy("sequence_id").agg({"length": "sum"}).withColumnRenamed("sum(length)", "length").collect()} <= set(range(1, 4097))
