"""Test that the salted joins used for large corpora match the broadcast joins for small ones."""

import numpy as np
import pytest

from ingotrisk.llm.embedding_dedup import LshPlan, find_near_duplicate_vectors
from ingotrisk.llm.queries import URL_LIST_RULES
from ingotrisk.llm.simhash import drop_near_duplicates
from ingotrisk.llm.url_rules import apply_listed_rules, classify_urls, mine_rules
from tests.building import make_df, rows_of
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def pages_of_one_host(spark):
    urls = [
        f"http://a.example.{('com', 'net', 'org')[n % 3]}/es/{n}" for n in range(600)
    ]
    pages = make_df(spark, "page_id long, url string", enumerate(urls))
    mined = mine_rules(apply_listed_rules(pages, URL_LIST_RULES))
    return classify_urls(pages, URL_LIST_RULES, mined)


def copies_of_one_text(spark):
    texts = [generate_text(n if n % 3 else 0, 30) for n in range(900)]
    return drop_near_duplicates(documents(spark, make_edge_case_rows(*texts)))


def copies_of_one_vector(spark):
    vectors = np.random.default_rng(1).standard_normal((900, 4)).tolist()
    rows = [(n, (vectors[0], None, vectors[n])[n % 3], 1) for n in range(900)]
    df = make_df(spark, "vec_id long, embedding array<float>, label int", rows)
    return find_near_duplicate_vectors(df, LshPlan(cell_size=100))


@pytest.mark.parametrize(
    "case", [pages_of_one_host, copies_of_one_text, copies_of_one_vector]
)
def test_salted_joins_match_broadcast_joins(spark, case):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    salted_df = case(session)
    assert rows_of(salted_df) == rows_of(case(spark))
    assert "_salt" in salted_df._jdf.queryExecution().executedPlan().toString()
