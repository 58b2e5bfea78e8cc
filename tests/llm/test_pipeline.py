"""The corpus pipeline: restarts, passed-on columns and tables left behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hsledger.llm import jaccard_join
from hsledger.sources.tables import checkpoint_base


def test_a_restart_goes_on_after_the_last_finished_step(spark, small_dir, tmp_path, monkeypatch):
    started = []

    def watched(name, step, lost=False):
        def run(*args):
            started.append(name)
            if lost:
                raise RuntimeError("the cluster went away")
            return step(*args)

        return name, run

    steps = corpus_pipeline.STAGES
    names = [name for name, _ in steps]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, step, lost=name == names[2]) for name, step in steps])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert started == names[:3]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*one) for one in steps])
    encoded = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert started == names[:3] + names[2:]
    assert 0 < encoded.count() == encoded.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, small_dir, str(tmp_path)).count() == encoded.count()
    assert len(started) == 6


def test_mixing_keeps_columns_of_any_name(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).withColumns({"epoch": F.lit("mine"), "_epoch": F.lit(1), "times": F.lit(2)})
    mixed = corpus_pipeline.mix_languages_and_sources(spark, docs, small_dir)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.select("epoch", "_epoch", "times").distinct().collect()} == {("mine", 1, 2)}


def test_the_similarity_join_leaves_only_its_results(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    before = set(os.listdir(checkpoint_base(spark)))
    found = jaccard_join.similar_texts(docs)
    assert len(set(os.listdir(checkpoint_base(spark))) - before) == 4
    assert found.count() == docs.count()
