"""From raw documents to training sequences: the stages of the corpus job.

Each stage takes the documents its predecessor kept, reread from Parquet, and
all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsmith.llm.curriculum import mixed
from starsmith.llm.near_copies import without_near_copies
from starsmith.llm.packing import packed
from starsmith.llm.pseudonyms import with_pseudonyms
from starsmith.llm.quality import good_documents
from starsmith.llm.stored import stored
from starsmith.llm.tokens import default_tokenizer
from starsmith.sources.tables import read_source


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the plain limits and aren't outliers of their language and source."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-copies, which share four fifths of their word sequences or more."""
    return without_near_copies(docs, least_similar=80)


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal data."""
    return with_pseudonyms(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet each source's target."""
    return mixed(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
