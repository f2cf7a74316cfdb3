"""From raw documents to token files for training, in five stages.

Each stage's result is written to the shared folder before the next one reads it, so
a stage never recomputes an earlier one and a lost executor costs a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import stages
from martforge.llm.files import saved

STAGES = [
    ("quality rules", stages.clean_documents),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_contaminated),
    ("source mixture", stages.mix_to_weights),
    ("token files", stages.write_token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
