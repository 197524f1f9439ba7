"""The whole pipeline on a small made-up corpus with one case for every stage."""

import os
import random

import pytest
from corpus import sentence

import corpus_pipeline
from playrank.llm.stored import stored

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")


def test_every_stage_decides(spark, tmp_path):
    rng = random.Random(5)
    insult = "snarfwit grumbloid"  # made-up insults
    clean = [sentence(rng, 150) for _ in range(120)]
    toxic = [f"{sentence(rng, 70)} {insult} {sentence(rng, 70)}" for _ in range(60)]
    passage, leak = sentence(rng, 60), sentence(rng, 20)
    rows = [*enumerate(clean), *((200 + i, t) for i, t in enumerate(toxic)), (300, clean[5] + " end"), (301, f"{clean[6][:300]} {passage}"),
            (302, f"{passage} {sentence(rng, 100)}"), (303, f"{sentence(rng, 80)} {leak}"), (304, None), (305, "")]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
    spark.createDataFrame([(i, t, "en", None, len(t or ""), "clash") for i, t in rows], columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i, _ in rows if i < 260]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        left.append({r.doc_id for r in docs.select("doc_id").distinct().collect()})
        if name == "repeated_passages":
            assert passage not in docs.where("doc_id = 302").first().text
            assert passage in docs.where("doc_id = 301").first().text
        if name != "packing":
            assert docs.columns == corpus_pipeline.COLUMNS
    everything = {i for i, _ in rows}
    assert left[0] == everything - {i for i in everything if 200 <= i < 260}
    assert left[1] == left[0] - {300}
    assert left[2] == left[1]
    assert left[3] == left[4] == left[2] - {303}
