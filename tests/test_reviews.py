"""Review analyses against DuckDB statements of the same results, fixtures and fits."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.plans import ml, reviews as rv
from tessera.sources.tables import SCHEMAS, Tables
from tests.compare import assert_matches_sql

CASES = [
    (rv.product_pair_counts_job, rv.PRODUCT_PAIR_COUNTS_SQL),
    (rv.top_product_pairs_job, rv.TOP_PRODUCT_PAIRS_SQL),
    (rv.product_peak_year_job, rv.PRODUCT_PEAK_YEAR_SQL),
    (rv.repeat_best_sellers_job, rv.REPEAT_BEST_SELLERS_SQL),
    (rv.steady_reviewed_products_job, rv.STEADY_REVIEWED_PRODUCTS_SQL),
    (rv.ever_growing_products_job, rv.EVER_GROWING_PRODUCTS_SQL),
    (rv.top_single_year_reviewer_job, rv.TOP_SINGLE_YEAR_REVIEWER_SQL),
    (rv.products_with_rising_reviews_job, rv.PRODUCTS_WITH_RISING_REVIEWS_SQL),
    (rv.derive_text_features_job, rv.DERIVE_TEXT_FEATURES_SQL),
    (rv.filter_contains_job, rv.FILTER_CONTAINS_SQL),
    (rv.review_word_frequencies_job, rv.REVIEW_WORD_FREQUENCIES_SQL),
    (rv.prefix_word_stats_job, rv.PREFIX_WORD_STATS_SQL),
    (rv.words_near_max_frequency_job, rv.WORDS_NEAR_MAX_FREQUENCY_SQL),
    (ml.ml_helpfulness_labels_job, ml.ML_HELPFULNESS_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_duckdb(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), root, sql)


def _reviews(spark, rows):
    full = [(i, p, u, None, 0, 0, 5, t, None, txt) for i, (p, u, t, txt) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["reviews"])


def test_pairs_compare_whole_ids(spark):
    r = _reviews(spark, [("B01", "u1", 0, ""), ("B02", "u1", 0, ""), ("B01", "u2", 0, ""),
                         ("B02", "u2", 0, ""), ("B02", "u2", 1, ""), ("C11", "u2", 0, "")])
    got = [tuple(x) for x in rv.product_pair_counts(r).collect()]
    assert got == [("B01", "B02", 2)]


def test_ever_growing_gap_keeps_streak(spark):
    y = lambda year: (year - 1970) * 365 * 86400 + 200 * 86400  # mid-year, no leap-day edge
    rows = [("P", "u", y(2000), "")] + [("P", "u", y(2001), "")] * 5 + [("P", "u", y(2003), "")] * 2 \
        + [("P", "u", y(2004), "")] * 3
    assert [r.product_id for r in rv.ever_growing_products(_reviews(spark, rows)).collect()] == ["P"]


def test_text_features_count_empty_tokens(spark):
    r = _reviews(spark, [("P", "u", 0, "a  b"), ("P", "u", 0, " Spark"), ("P", "u", 0, None)])
    got = sorted((x.n_words, x.n_chars, x.has_keyword) for x in rv.derive_text_features(r).collect()
                 if x.n_words is not None)
    assert got == [(2, 6, True), (3, 4, False)]


def _mle(x, y, iters=100):
    """Newton's method for logistic regression with intercept on one feature."""
    X = np.column_stack([np.ones_like(x), (x - x.mean()) / x.std()])
    w = np.zeros(2)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        w -= np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (p - y))
    return 1 / (1 + np.exp(-X @ w))


def test_helpfulness_classifier_is_mle(spark, sf_dir):
    scored = ml.helpfulness_classifier(Tables(spark, sf_dir).reviews).toPandas()
    p = _mle(scored["text"].str.len().to_numpy(dtype=float), scored["label"].to_numpy())
    assert np.max(np.abs(p - scored["probability"].to_numpy())) < 0.01
    clear = np.abs(p - 0.5) >= 0.01
    assert ((p[clear] > 0.5) == (scored["prediction"].to_numpy()[clear] == 1.0)).all()


def test_text_classifier_separable(spark):
    # made-up reviews: long keyword texts are helpful, short ones are not
    rows = []
    for i in range(40):
        helpful = i % 2 == 0
        text = ("Spark " + "word " * 30) if helpful else "meh"
        rows.append((i, "P", f"u{i}", None, 10 if helpful else 0, 10, 5, 0, None, text))
    rows.append((100, "P", "x", None, 0, 0, 5, 0, None, "Spark " + "word " * 25))
    rows.append((101, "P", "y", None, 0, 0, 5, 0, None, "bad"))
    out = ml.text_classifier(spark.createDataFrame(rows, SCHEMAS["reviews"])).collect()
    assert {r.review_id: r.prediction for r in out} == {100: 1.0, 101: 0.0}


def test_sql_functions_match_duckdb(spark, sf_dir, odd_dir):
    from tessera.plans import udfs
    for root in (sf_dir, odd_dir):
        assert_matches_sql(udfs.udf_sql_job(spark, root), root, udfs.UDF_SQL_SQL)


def test_udf_column_display_names(spark):
    from tessera.plans import udfs
    # made-up profile names
    df = spark.createDataFrame([(1, '  "ann LEE" '), (2, None), (3, '""')], "review_id long, profile_name string")
    got = {r.review_id: r.display_name for r in udfs.with_udf_column(
        df, udfs.display_name, ["profile_name"], "string", "display_name").collect()}
    assert got == {1: "Ann Lee", 2: None, 3: None}
