"""The pipeline's stages on the small tables."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_rows_without_an_id_of_their_own(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (2, texts[4]), (3, texts[5]), (None, "short")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    want = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (3, texts[5])]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr) == sorted(want, key=repr)


def test_run_leaves_its_result_alone(spark, tmp_path):
    """All stages at once, on the small tables and on empty ones."""
    tables, before = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), spark.sparkContext.getCheckpointDir()
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    try:
        for i, (folder, some) in enumerate([(tables, True), (str(tmp_path), False)]):
            spark.sparkContext.setCheckpointDir(f"{tmp_path}/shared{i}")
            assert (corpus_pipeline.run(spark, folder).count() > 0) == some
            left = {p.parent.name for p in (tmp_path / f"shared{i}").rglob("*.parquet") if p.is_file()}
            assert len(left) == 1 and left.pop().startswith("packed-corpus")
    finally:
        spark.sparkContext.setCheckpointDir(before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, before = docs.schema, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.schema == columns and 0.6 * before < docs.count() <= before, name
    pieces = corpus_pipeline.training_sequences(spark, docs, tables)
    assert pieces.select("doc_id").distinct().count() == docs.count()
