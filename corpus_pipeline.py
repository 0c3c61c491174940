"""A training corpus from raw documents, in five stages.

Each stage takes what its predecessor kept and returns a DataFrame, which is
written as Parquet and read back before the next one starts. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keylog.llm.common import cut, documents
from keylog.llm.decontamination import questions_and_answers, without_leaks
from keylog.llm.jaccard_join import one_of_each
from keylog.llm.language_id import in_known_language
from keylog.llm.mixing import mixed_documents
from keylog.llm.token_files import token_file_index
from keylog.sources.logs import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a question and answer of the benchmark table."""
    return without_leaks(docs, questions_and_answers(read_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    return token_file_index(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, data_dir))
    return docs
