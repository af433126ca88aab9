"""Turns the raw documents of a data folder into token ids for training.

Low-quality documents go, then near-duplicates and repeated passages; sources
are mixed to their target weights, and the rest is encoded. Every stage is
stored before the next one reads it; a run with a name can be started again
after a stop and goes on behind its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.jaccard_join import drop_similar
from tripmart.llm.mixing import repeat_to_mix
from tripmart.llm.pieces import encode_pieces, model_bytes
from tripmart.llm.quality_rules import drop_low_quality
from tripmart.llm.suffix_dedup import replace_with_kept
from tripmart.llm.tables import path_exists, read_table
from tripmart.session import checkpoint_dir, passing_work_dirs, work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass all quality rules."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by common word shingles."""
    return drop_similar(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and counts characters anew."""
    return replace_with_kept(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks."""
    return repeat_to_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text to piece ids."""
    return encode_pieces(docs, model_bytes())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """The token ids of the documents in ``sf_dir``, through all stages.

    ``name`` is the run's own: a later run of that name reads what finished stages stored instead of repeating them,
    so it must only be used again for the same documents. What a stage stores on the way is removed once it has ended.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{name}" if name else work_dir(spark, "corpus")
    for stage, step in STAGES:
        path = f"{folder}/{stage}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            with passing_work_dirs(spark):
                step(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
