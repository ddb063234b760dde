"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra columns with any name. Every
stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.llm import queries
from ingotrisk.llm.mixing import mix_documents
from ingotrisk.llm.repeats import remove_repeats
from ingotrisk.llm.simhash import drop_near_duplicates
from ingotrisk.session import new_scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled data in ``sf_dir``.

    Only the text is scored, so duplicates get the same result. Null or empty text has no features
    and is kept unless most training labels are toxic.
    """
    return queries.fit_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document of each SimHash group.

    Null and empty texts form a single group. Rows that share an id are deduplicated to one row,
    and all rows with a null id are kept.
    """
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute ``n_chars``.

    Earlier means a smaller id, so rows with the same id are not deduplicated against each other.
    """
    deduplicated_df = remove_repeats(docs, queries.MIN_REPEAT_BYTES)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave documents so each source keeps its target share throughout the mix.

    Null is treated as its own source. Rows without words are dropped, and duplicate rows are
    counted individually.
    """
    return mix_documents(docs, queries.cyclic_weights, max_epochs=queries.MAX_EPOCHS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's mix position and token ids, with digests of the ids and the decoded text.

    Null or empty text yields no token ids. Duplicate rows and rows with a null id are encoded
    normally.
    """
    return queries.encode_mix(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeats),
    ("source_mix", mixed),
    ("bpe_round_trip", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
