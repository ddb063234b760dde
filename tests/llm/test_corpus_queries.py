"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ingotrisk.llm import queries, queries_sql
from tests.building import rows_of
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    BYTE_LEVEL,
    COLLIDING_COLUMNS,
    WORD_ENDS,
    sort_rows,
    library,
    reference_token_ids,
    reference_component_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_repeats import reference_repeats
from tests.llm.test_simhash import plain_fingerprint
from tests.llm.test_vectors import cosine_similarity_matrix


def run_reference_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_url_verdicts_match_reference_sql_for_listed_urls(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    listed_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias(
        "verdict"
    )
    actual = verdicts_df.select(
        "page_id", "host", "path", "rule", listed_verdict
    ).toArrow()
    assert_same_table(
        actual, run_reference_query(queries_sql.LISTED_URL_VERDICTS, sample_dir)
    )
    assert {row.verdict for row in verdicts_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_embedding_groups_match_reference_sql(spark, sample_dir):
    actual = queries.embedding_groups(spark, sample_dir).toArrow()
    assert_same_table(
        actual, run_reference_query(queries_sql.EMBEDDING_GROUPS, sample_dir)
    )


def test_simhash_groups_match_pairwise_comparison(spark, sample_dir):
    ids, doc_texts = zip(*texts(sample_dir))
    fingerprints = np.array(list(map(plain_fingerprint, doc_texts)), np.uint64)
    edges = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    ).tolist()
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        reference_component_ids(ids, edges),
    )
    assert rows_of(queries.simhash_groups(spark, sample_dir)) == sort_rows(expected)


def test_nearest_neighbours_meet_recall_threshold(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    scores = cosine_similarity_matrix(np.array(table["embedding"].to_pylist()))
    np.fill_diagonal(scores, -2)
    neighbours = dict(zip(ids, ids[np.argsort(-scores)[:, :5]]))
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 50 == 0]
        for vec_id in neighbours[query_id]
    }
    actual = rows_of(
        queries.nearest_neighbours(spark, sample_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_source_mix_counts_words_and_applies_cyclic_weights(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toArrow()
    sizes = run_reference_query(queries_sql.SOURCE_SIZES, sample_dir)
    assert_same_table(mix.select(sizes.column_names), sizes)
    sampled = mix.to_pandas().groupby("source")["taken"].sum().to_numpy()
    assert sampled / sampled[0] == pytest.approx(
        1 + np.arange(len(sampled)) % 3, rel=1e-3
    )


def test_token_counts_and_digests_match_reference_tokenizer(spark, sample_dir):
    file_rows = []
    count_rows = []
    digest_rows = []
    start = 0
    for doc_id, text in texts(sample_dir):
        ids = reference_token_ids(BYTE_LEVEL, text)
        word_end_ids = reference_token_ids(WORD_ENDS, text)
        file_rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        count_rows.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        outputs = " ".join(map(str, word_end_ids)), library(WORD_ENDS).decode(
            word_end_ids, False
        )
        digest_rows.append(
            (
                doc_id,
                len(word_end_ids),
                *(sha256(s.encode()).hexdigest() for s in outputs),
            )
        )
        start += len(ids) + 1
    assert rows_of(queries.token_file_contents(spark, sample_dir)) == sort_rows(
        file_rows
    )
    assert rows_of(queries.token_counts(spark, sample_dir)) == sort_rows(count_rows)
    assert rows_of(queries.bpe_round_trip(spark, sample_dir)) == sort_rows(digest_rows)


def test_repeated_passages_match_brute_force_reference(spark, sample_dir):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_repeats(texts(sample_dir), 50)
    ]
    assert rows_of(queries.repeated_passages(spark, sample_dir)) == sort_rows(expected)


def test_quality_rules_match_reference_metrics_and_keep_good_documents(
    spark, sample_dir
):
    verdicts = queries.quality_verdicts(spark, sample_dir).toArrow()
    assert_same_table(
        verdicts.drop("kept"), run_reference_query(queries_sql.TEXT_METRICS, sample_dir)
    )
    labelled = (
        pq.read_table(f"{sample_dir}/labels.parquet")
        .join(verdicts, "doc_id")
        .to_pandas()
    )
    pass_rates = labelled[~labelled["base_failed"]].groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_centroid_clusters_match_reference_sql(spark, sample_dir):
    actual = queries.centroid_clusters(spark, sample_dir).toArrow()
    assert_same_table(
        actual, run_reference_query(queries_sql.CENTROID_CLUSTERS, sample_dir)
    )


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(n).encode()) % 5 == 0 for n in labels["doc_id"]]
    )
    scores = queries.toxicity_scores(spark, sample_dir).toArrow()
    predictions = labels.merge(scores.to_pandas(), on="doc_id")
    assert (predictions["held_out"] == held_out).all()
    assert (predictions["predicted"] == predictions["toxic"])[held_out].mean() >= 0.9

    labels.assign(toxic=labels["toxic"] ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_table(queries.toxicity_scores(spark, str(tmp_path)).toArrow(), scores)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic texts: the first 20 contain a placeholder toxic phrase.
    base_texts = {
        n: generate_text(n, 100) + " zorp blagh zorp" * (n < 20) for n in range(160)
    }
    injected = {200: base_texts[150], 201: base_texts[151].upper().replace("É", "é")}
    injected |= {202: f"{generate_text(202, 100)}|{base_texts[152][:400]}", 203: None}
    rows = [
        {"doc_id": n, "text": text, "source": "b" if n >= 140 else "a", "n_chars": 0}
        for n, text in (base_texts | injected).items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    labels = pa.table(
        {"doc_id": list(base_texts), "toxic": [int(n < 20) for n in base_texts]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts = Counter(row.doc_id for row in result)
    expected_texts = base_texts | {202: f"{generate_text(202, 100)}|"}
    assert {n for n in counts if counts[n] == 3} == {*range(140, 160), 202}
    assert min(counts) >= 20 and len(result) == 141
    assert all(
        row.ids == reference_token_ids(WORD_ENDS, expected_texts[row.doc_id])
        for row in result
    )
    assert sorted(row.position for row in result) == list(range(141))


def test_pipeline_handles_edge_case_rows_and_colliding_columns(spark, tmp_path):
    edge_cases = make_edge_case_rows(
        generate_text(1, 150_000), generate_text(2, 60_000)
    )
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMNS, "position", "place", "slot", "offset", "count"], "clash"
    )
    rows = [
        {"doc_id": n, "text": text, "source": None, "n_chars": None} | extra_columns
        for n, text in edge_cases
    ]
    types = {"doc_id": pa.int64(), "n_chars": pa.int64()}
    schema = pa.schema({name: types.get(name, pa.string()) for name in rows[0]})
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [5, 6], "toxic": [0, None]}), tmp_path / "labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    # The first four texts have no words. For duplicate IDs, the text that sorts first is kept.
    expected = {
        (n, min(t for doc_id, t in edge_cases if doc_id == n))
        for n, _ in edge_cases
        if n not in range(4)
    }
    assert rows_of(result_df) == sort_rows(
        (n, reference_token_ids(WORD_ENDS, text)) for n, text in expected
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
