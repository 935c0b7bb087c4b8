"""Training corpus from raw documents: filter, deduplicate, decontaminate and encode.

Every stage takes the documents that the one before kept and returns those that it keeps,
with their columns unchanged. The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas.llm.bpe import encode_corpus
from civitas.llm.decontamination import drop_contaminated
from civitas.llm.language import keep_identified
from civitas.llm.similarity import keep_one_of_each
from civitas.llm.storage import passing_tables, stored
from civitas.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("encoding", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in ``sf_dir``; each result is stored before the next stage.

    When a stage has ended, its intermediate tables and the documents that it read from the
    stage before are removed. Only the last result stays.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with passing_tables(spark) as results:
        for name, stage in STAGES:
            with passing_tables(spark) as passing:
                passing += results
                results.clear()
                docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}", lasting=True)
        results.clear()
    return docs
