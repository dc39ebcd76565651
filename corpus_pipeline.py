"""Turns raw documents into a training mixture, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns what it keeps. Its result is
written as Parquet and read again, so a stage starts from files and a lost
executor never repeats earlier stages. ``sf_dir`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.llm.decontamination import drop_leaking_documents
from fxlake.llm.mixing import mix_documents
from fxlake.llm.near_duplicates import keep_one_of_each
from fxlake.llm.quality_cotraining import keep_good_documents
from fxlake.llm.secret_scan import mask_secrets
from fxlake.session import new_work_dir

STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaking_documents),
    ("secret masking", mask_secrets),
    ("source mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table of a folder; returns the mixture."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
