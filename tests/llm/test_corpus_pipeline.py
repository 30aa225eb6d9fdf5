"""Each stage's decisions show in what the next one gets."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from wardflow.llm.jaccard_join import link_texts
from wardflow.llm.secrets import find_spans
from wardflow.llm.tables import read_corpus_table


def test_stages(spark, sf001):
    docs = read_corpus_table(spark, sf001, "documents")
    columns, given, seen = docs.columns, {r.doc_id: r for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        seen[name] = docs
        assert name == "packing" or docs.columns == columns
    rows = {name: frame.collect() for name, frame in seen.items()}
    ids = {name: Counter(r.doc_id for r in found) for name, found in rows.items()}
    labels = {r.doc_id: r.toxic for r in read_corpus_table(spark, sf001, "labels").collect()}
    gone = given.keys() - ids["toxicity"].keys()
    assert gone and all(labels.get(i, 1) for i in gone)
    components = link_texts(seen["toxicity"]).collect()
    assert ids["near duplicates"] == Counter({r.component_id for r in components})
    assert ids["secrets"] == ids["near duplicates"]
    for row in rows["secrets"]:
        assert row.n_chars == len(row.text) and not find_spans(row.text)
        assert row.text == given[row.doc_id].text or find_spans(given[row.doc_id].text)
    assert set(ids["source mix"]) <= set(ids["secrets"]) and max(ids["source mix"].values()) == 2
    assert ids["packing"].keys() == ids["source mix"].keys()


def test_run_on_an_empty_table(spark, sf001, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sf001, name).limit(0).write.parquet(f"file://{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, f"file://{tmp_path}").count() == 0


def test_odd_rows_go_through_all_stages(spark, sf0001, tmp_path):
    """Missing ids, texts and sources, repeated ids, a very long text and a further column."""
    docs = read_corpus_table(spark, sf0001, "documents").limit(40)
    columns = docs.columns
    long_text = " ".join(f"word{i}" for i in range(60_000))
    odd = [(None, "No id, but a text of its own that stays.", None), (-1, None, "a"), (-2, "", "a"), (-2, "", None),
           (-3, long_text, "b"), (-4, "Two rows with one id.", "b"), (-4, "They differ in their text.", "b")]
    extra = spark.createDataFrame(odd, "doc_id long, text string, source string")
    rows = docs.unionByName(extra, allowMissingColumns=True).withColumn("score", docs["doc_id"])
    rows.write.parquet(f"file://{tmp_path}/documents.parquet")
    read_corpus_table(spark, sf0001, "labels").write.parquet(f"file://{tmp_path}/labels.parquet")
    docs = read_corpus_table(spark, f"file://{tmp_path}", "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, f"file://{tmp_path}"), "test")
        assert docs.columns == [*columns, "score"]
    left = Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(left[row[:2]] == (2 if row[0] == -2 else 1) for row in odd)
    pieces = corpus_pipeline.run(spark, f"file://{tmp_path}")
    assert pieces.filter("doc_id = -3").count() > 1  # the long text is cut
