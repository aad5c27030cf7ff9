"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is
the data directory. All stages except the last preserve the input columns. See the operators' docstrings for
how nulls, empty texts and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.jaccard_join import JaccardJoin
from wakeline.llm.language import filter_by_language_score, train_language_model
from wakeline.llm.personal_data import redact_personal_data
from wakeline.llm.queries import plan_packing, read_benchmark_items, read_texts
from wakeline.session import materialize, scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language does not outscore all others combined.

    The model is trained on the `lang` column, so the result is empty if no document is labeled.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).keep_one_per_class()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to an offset in a 2,048-token sequence."""
    return plan_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging each output as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in STAGES:
            docs = stack.enter_context(scratch_table(stage(spark, docs, sf_dir)))
        return materialize(docs)
