"""From raw documents to token ids: the steps that turn a corpus into training data.

Poor documents go, then exact copies, then all but one of every group of near
copies; what is left is mixed to the target weights of languages and sources and
encoded. ``run`` applies all steps and writes each result. Given the folder of an
earlier run, it goes on after the last step that this run finished.

Documents have doc_id, text, lang, source and any further columns, which every
step but the last passes on. Empty input gives empty output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.llm.bpe import decode_tokens, encode_texts
from hsledger.llm.exact_dedup import drop_copies
from hsledger.llm.jaccard_join import keep_one_of_similar
from hsledger.llm.mixing import LANGUAGE_WEIGHTS, mix_sources
from hsledger.llm.quality import keep_good
from hsledger.llm.token_counts import token_count
from hsledger.sources.tables import finished_table, passing_tables, shared_dir, table_path

# The part of all tokens that the mix may hold. Under one, so that weights decide what is left out.
MIX_SHARE = 0.9


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, does not reject."""
    return keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_one_of_similar(docs)


def mix_languages_and_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents chosen by the weights of their language and source, each at most once."""
    tokens = token_count(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return mix_sources(docs, ("lang", "source"), LANGUAGE_WEIGHTS, budget_share=MIX_SHARE, seed=11, tokens=tokens, epoch=None)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, packed token ids, their number, and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode_tokens(encode_texts(docs, path), path).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_languages_and_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """All steps over the documents table; returns the encoded documents.

    Results stay in ``run_dir``, by default a new folder under the shared
    checkpoint folder, one folder per step. A step that has a finished table there
    is not run again, so use a folder for one input only. A step that was cut off
    writes to a new place. Tables that a step needs on its way are removed after it.
    """
    run_dir = run_dir or shared_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, step in STAGES:
        folder = os.path.join(run_dir, name.replace(" ", "-"))
        path = finished_table(spark, folder)
        if path is None:
            path = os.path.join(folder, f"attempt-{uuid.uuid4().hex}")
            with passing_tables(spark):
                step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
