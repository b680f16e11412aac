from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from skylane.session import scratch_path


def test_stages_keep_clean_documents_and_pack_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    clean = {r.doc_id for r in clean.collect() if len(r.text.split()) >= 60}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        if name == "quality_rules":
            kept = {r.doc_id for r in docs.collect()}
            assert len(clean - kept) <= 0.02 * len(clean)
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert {r.doc_id for r in packed.collect()} <= kept


def test_only_the_last_result_stays(spark, data_root, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, lambda spark, docs, folder: docs.limit(5)) for name in ("one", "two", "three")])
    results = Path(urlparse(scratch_path(spark, "any")).path).parent
    before = {*results.glob("corpus-*")}
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() == 5
    (left,) = {*results.glob("corpus-*")} - before
    assert left.name.startswith("corpus-three-")
