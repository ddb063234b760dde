"""Queries that apply each corpus operator to a full input table with production settings.

The data directory holds the Parquet tables ``documents`` (doc_id, text, source, n_chars),
``labels`` (doc_id, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding, label).
Texts and token ids are reported as digests; the underlying operators return them in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingotrisk.llm.bpe import round_trip
from ingotrisk.llm.clustering import Clustering, quantize
from ingotrisk.llm.embedding_dedup import LshPlan, find_near_duplicate_vectors
from ingotrisk.llm.mixing import Source, plan_mix, with_storage_positions, word_count
from ingotrisk.llm.neighbours import PermutationIndex
from ingotrisk.llm.quality_rules import PROSE_RULES, RuleCascade, apply_quality_rules
from ingotrisk.llm.repeats import find_repeats
from ingotrisk.llm.simhash import find_near_duplicate_groups
from ingotrisk.llm.token_counts import count_prefix_tokens
from ingotrisk.llm.token_files import TokenFiles
from ingotrisk.llm.toxicity import ToxicityModel
from ingotrisk.llm.url_rules import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    cross_validate,
    classify_urls,
    mine_rules,
)
from ingotrisk.llm.vocabulary import get_tokenizer_path
from ingotrisk.session import materialize, new_scratch_dir

URL_LIST_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
RULE_SIGNIFICANCE = 0.05
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
TOKEN_LIMIT = 512
MIN_COSINE = 0.98
TOXICITY_THRESHOLD = 0.5
MIN_REPEAT_BYTES = 50
QUERY_EVERY, N_NEIGHBOURS = 50, 5
MAX_EPOCHS = 3
VECTOR_LENGTH, VECTOR_SCALE = 64, 256
N_CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, classifying unlisted pages with rules mined from the listed ones.

    Mined rules are dropped if they are not statistically significant, are supported by only one
    host, or are redundant with a listed rule.
    """
    pages = read_table(spark, data_dir, "pages")
    examples = materialize(
        apply_listed_rules(pages, URL_LIST_RULES).filter(F.col("rule").isNotNull())
    )
    mined_rules = mine_rules(examples, significance=RULE_SIGNIFICANCE)
    mined_rules = cross_validate(mined_rules, examples, ["host", "rule"])
    return classify_urls(pages, URL_LIST_RULES, mined_rules).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output or new_scratch_dir(spark)
    files = TokenFiles.write(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    stored_docs = files.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_prefix_tokens(docs, get_tokenizer_path(BYTE_TOKENIZER))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its group."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, LshPlan(min_cosine=MIN_COSINE))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text."""
    return round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def encode_mix(docs: DataFrame) -> DataFrame:
    """Apply :func:`encode_with_digests` to a stored mix, adding each row's ``position`` in the mix."""
    keyed_docs = with_storage_positions(docs).select(
        F.struct("doc_id", "position").alias("doc_id"), "text"
    )
    key_columns = {name: F.col("doc_id")[name] for name in ("doc_id", "position")}
    return encode_with_digests(keyed_docs).withColumns(key_columns)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "margin",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remainder."""
    return find_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all vectors, of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return PermutationIndex.build(vectors).search(queries, N_NEIGHBOURS)


def cyclic_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + i % 3 for i in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(sizes, cyclic_weights, max_epochs=MAX_EPOCHS).taken()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, RuleCascade.plan(docs, PROSE_RULES)).drop(
        "rejected_by"
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and distance, with the inertia and a digest of its centroid."""
    points = quantize(
        read_table(spark, data_dir, "embeddings"), VECTOR_LENGTH, VECTOR_SCALE
    )
    clustering = Clustering.fit(
        points, N_CLUSTERS, n_rounds=CLUSTER_ROUNDS, seed=CLUSTER_SEED
    )
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustering.report().withColumn("centroid_sha256", digest).drop("centroid")
