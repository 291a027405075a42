"""Product review analyses: co-reviewed pairs, yearly review counts, words.

Years are UTC calendar years of ``time`` (Unix seconds); year ranges are
filtered as ranges on the raw column so the predicate reaches the scan. One
product holds about 5% of the reviews and a few users write thousands, so
grouping is on (product, year) or (user, product) and pair generation splits
large groups (see ``tessera.operators.pairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import in_years_epoch, utc_year_of_epoch
from tessera.functions.text import space_token_count, words
from tessera.operators.aggregates import group_all, period_counts
from tessera.operators.pairs import cooccurrence_counts
from tessera.operators.ranking import best_per_group, rows_at_group_max, top_k
from tessera.plans.common import report_rows, result_path, write_and_count
from tessera.session import materialize
from tessera.sources.sinks import write_csv
from tessera.sources.tables import Tables

KEYWORD = "Spark"


def _with_year(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("year", utc_year_of_epoch("time"))


# ------------------------------------------------------------ pairs

def product_pair_counts(reviews: DataFrame, min_users: int = 2) -> DataFrame:
    """Unordered product pairs reviewed by at least ``min_users`` distinct
    users, most shared first."""
    pairs = cooccurrence_counts(reviews, "user_id", "product_id", min_groups=min_users,
                                names=("product_a", "product_b", "n_users"))
    return pairs.orderBy(F.col("n_users").desc())


def top_product_pairs(reviews: DataFrame, k: int = 10) -> DataFrame:
    pairs = cooccurrence_counts(reviews, "user_id", "product_id", min_groups=2,
                                names=("product_a", "product_b", "n_users"))
    return top_k(pairs, [F.col("n_users").desc(), "product_a", "product_b"], k)


def product_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """All shared pairs, also written as an ordered CSV result file. The
    counts are stored once, so the file and the returned rows share one
    computation of the pairs."""
    pairs = materialize(cooccurrence_counts(Tables(spark, root).reviews, "user_id", "product_id",
                                            min_groups=2, names=("product_a", "product_b", "n_users")))
    ordered = pairs.orderBy(F.col("n_users").desc())
    write_csv(ordered, result_path(spark, "product_pair_counts", root))
    return ordered


# ------------------------------------------------------- yearly counts

def product_peak_year(reviews: DataFrame) -> DataFrame:
    """Per product, the year with most distinct reviewers (earliest on ties)."""
    users = (_with_year(reviews).select("product_id", "year", "user_id").distinct()
             .groupBy("product_id", "year").agg(F.count(F.lit(1)).alias("n_users")))
    return best_per_group(users, ["product_id"], [F.col("n_users").desc(), "year"])


def _yearly_counts(reviews: DataFrame, first: int, last: int) -> DataFrame:
    return (_with_year(reviews.where(in_years_epoch("time", first, last)))
            .groupBy("product_id", "year").agg(F.count(F.lit(1)).alias("c")))


def repeat_best_sellers(reviews: DataFrame, first: int = 2010, last: int = 2019,
                        n: int = 2) -> DataFrame:
    """Products that were the year's most reviewed (ties included) in at
    least ``n`` years of ``first``..``last``."""
    best = rows_at_group_max(_yearly_counts(reviews, first, last), ["year"], "c")
    return (best.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_years"))
            .where(F.col("n_years") >= n))


def steady_reviewed_products(reviews: DataFrame, first: int = 2010, last: int = 2019,
                             n: int = 150) -> DataFrame:
    """Products reviewed at least ``n`` times in every year ``first``..``last``."""
    span = last - first + 1
    return (_yearly_counts(reviews, first, last).where(F.col("c") >= n)
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("years"))
            .where(F.col("years") == span).select("product_id"))


def ever_growing_products(reviews: DataFrame, first_year: int = 1980) -> DataFrame:
    """Products whose review count rises strictly across every pair of
    adjacent calendar years that both have reviews (at least one pair)."""
    counts = (_with_year(reviews).where(F.col("year") >= first_year)
              .groupBy("product_id", "year").agg(F.count(F.lit(1)).alias("c")))
    nxt = counts.select("product_id", (F.col("year") - 1).alias("year"), F.col("c").alias("c_next"))
    return (counts.join(nxt, ["product_id", "year"])
            .groupBy("product_id").agg(group_all(F.col("c_next") > F.col("c")).alias("rising"))
            .where("rising").select("product_id"))


def top_single_year_reviewer(reviews: DataFrame, year: int = 2010) -> DataFrame:
    """Among users whose reviews all fall in ``year``, the one with most
    reviews; ties to the smallest lower-cased id, then the id itself."""
    users = (_with_year(reviews).groupBy("user_id")
             .agg(group_all(F.col("year") == year).alias("only"), F.count(F.lit(1)).alias("n"))
             .where("only").select("user_id", "n"))
    return top_k(users, [F.col("n").desc(), F.lower("user_id"), "user_id"], 1)


def products_with_rising_reviews(reviews: DataFrame, y0: int = 2019, y1: int = 2020) -> DataFrame:
    counts = period_counts(_with_year(reviews.where(in_years_epoch("time", y0, y1))),
                           ["product_id"], F.col("year"), [y0, y1], ["c0", "c1"])
    return (counts.select("product_id", (F.col("c1") - F.col("c0")).alias("delta"))
            .where(F.col("delta") > 0))


# ---------------------------------------------------------------- text

def derive_text_features(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    text = F.col("text")
    return reviews.select("review_id",
                          space_token_count(text).cast("int").alias("n_words"),
                          F.length(text).cast("int").alias("n_chars"),
                          text.contains(keyword).alias("has_keyword"))


def filter_contains(reviews: DataFrame, term: str = KEYWORD) -> DataFrame:
    return reviews.where(F.col("text").contains(term)).select("review_id", "text")


def review_word_frequencies(reviews: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased word over all review texts."""
    return (reviews.where(F.col("text").isNotNull())
            .select(F.explode(words("text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("freq")))


def prefix_words(word_freq: DataFrame, prefix: str = "ho") -> DataFrame:
    """The frequency rows of words starting with ``prefix``, stored once.

    The prefix predicate is on the grouping key, so it is applied before
    the word counts are shuffled; the few rows left are written to the
    checkpoint folder, so the statistics below do not tokenize the texts
    again.
    """
    return materialize(word_freq.where(F.col("word").startswith(prefix)))


def prefix_word_stats(word_freq: DataFrame, prefix: str = "ho") -> DataFrame:
    """Words starting with ``prefix`` with their frequency, how many such words
    there are and the highest frequency among them."""
    hits = prefix_words(word_freq, prefix)
    stats = hits.select(F.struct(F.count(F.lit(1)).alias("n"), F.max("freq").alias("m"))).scalar()
    return hits.select("word", "freq", stats.getField("n").alias("n_words"),
                       stats.getField("m").alias("max_freq"))


def words_near_max_frequency(word_freq: DataFrame, prefix: str = "ho", frac: float = 0.8) -> DataFrame:
    hits = prefix_words(word_freq, prefix)
    max_freq = hits.select(F.max("freq")).scalar()
    return hits.where(F.col("freq") > F.lit(frac) * max_freq).select("word", "freq")


def words_near_max_report(spark: SparkSession, root: str) -> int:
    """Write the words near the top frequency and return their number."""
    near = words_near_max_frequency(review_word_frequencies(Tables(spark, root).reviews))
    return write_and_count(near, result_path(spark, "words_near_max_frequency", root),
                           "words_near_max_frequency")


# ------------------------------------------------------------------ jobs

def top_product_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_product_pairs(Tables(spark, root).reviews)


def product_peak_year_job(spark: SparkSession, root: str) -> DataFrame:
    return product_peak_year(Tables(spark, root).reviews)


def repeat_best_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_best_sellers(Tables(spark, root).reviews)


def steady_reviewed_products_job(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Products reviewed at least ``n`` times in every year 2010-2019. Tables
    far smaller than the full review history hold much fewer than 150
    reviews per product and year, so this job's default threshold is 2."""
    return steady_reviewed_products(Tables(spark, root).reviews, n=n)


def ever_growing_products_job(spark: SparkSession, root: str) -> DataFrame:
    return ever_growing_products(Tables(spark, root).reviews)


def top_single_year_reviewer_job(spark: SparkSession, root: str) -> DataFrame:
    return top_single_year_reviewer(Tables(spark, root).reviews)


def products_with_rising_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return products_with_rising_reviews(Tables(spark, root).reviews)


def derive_text_features_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_text_features(Tables(spark, root).reviews)


def filter_contains_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_contains(Tables(spark, root).reviews)


def review_word_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    return review_word_frequencies(Tables(spark, root).reviews)


def prefix_word_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return prefix_word_stats(review_word_frequencies(Tables(spark, root).reviews))


def words_near_max_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """The words near the top frequency; their number is reported when computed."""
    return report_rows(words_near_max_frequency(review_word_frequencies(Tables(spark, root).reviews)),
                       "words_near_max_frequency")


# ---------------------------------- the same results as DuckDB statements

_YEAR = "year(make_timestamp(time * 1000000))"

_PAIRS = """
WITH up AS (SELECT DISTINCT user_id, product_id FROM reviews
            WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_users
FROM up a JOIN up b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) > 1
"""

PRODUCT_PAIR_COUNTS_SQL = _PAIRS + " ORDER BY n_users DESC"

TOP_PRODUCT_PAIRS_SQL = _PAIRS + " ORDER BY n_users DESC, product_a, product_b LIMIT 10"

PRODUCT_PEAK_YEAR_SQL = f"""
SELECT product_id, CAST(y AS INTEGER) AS year, n_users FROM (
  SELECT product_id, {_YEAR} AS y, count(DISTINCT user_id) AS n_users FROM reviews GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n_users DESC, y) = 1
"""

_YEARLY = f"""
SELECT product_id, {_YEAR} AS y, count(*) AS c FROM reviews
WHERE {_YEAR} BETWEEN 2010 AND 2019 GROUP BY ALL
"""

REPEAT_BEST_SELLERS_SQL = f"""
WITH c AS ({_YEARLY})
SELECT product_id, count(*) AS n_years FROM c
WHERE c = (SELECT max(c) FROM c c2 WHERE c2.y = c.y)
GROUP BY product_id HAVING count(*) >= 2
"""

STEADY_REVIEWED_PRODUCTS_SQL = f"""
WITH c AS ({_YEARLY})
SELECT product_id FROM c WHERE c >= 2 GROUP BY product_id HAVING count(*) = 10
"""

EVER_GROWING_PRODUCTS_SQL = f"""
WITH c AS (SELECT product_id, {_YEAR} AS y, count(*) AS c FROM reviews
           WHERE {_YEAR} >= 1980 GROUP BY ALL)
SELECT a.product_id FROM c a JOIN c b ON a.product_id = b.product_id AND b.y = a.y + 1
GROUP BY a.product_id HAVING bool_and(b.c > a.c)
"""

TOP_SINGLE_YEAR_REVIEWER_SQL = f"""
SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id
HAVING bool_and({_YEAR} = 2010)
ORDER BY n DESC, lower(user_id), user_id LIMIT 1
"""

PRODUCTS_WITH_RISING_REVIEWS_SQL = f"""
SELECT product_id, count_if({_YEAR} = 2020) - count_if({_YEAR} = 2019) AS delta
FROM reviews GROUP BY product_id
HAVING count_if({_YEAR} = 2020) - count_if({_YEAR} = 2019) > 0
"""

DERIVE_TEXT_FEATURES_SQL = """
SELECT review_id, CAST(len(string_split(text, ' ')) AS INTEGER) AS n_words,
       CAST(length(text) AS INTEGER) AS n_chars, contains(text, 'Spark') AS has_keyword
FROM reviews
"""

FILTER_CONTAINS_SQL = "SELECT review_id, text FROM reviews WHERE contains(text, 'Spark')"

_WORDS = r"""
SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word
FROM reviews WHERE text IS NOT NULL
"""

REVIEW_WORD_FREQUENCIES_SQL = f"SELECT word, count(*) AS freq FROM ({_WORDS}) GROUP BY word"

PREFIX_WORD_STATS_SQL = f"""
WITH h AS (SELECT * FROM ({REVIEW_WORD_FREQUENCIES_SQL}) WHERE starts_with(word, 'ho'))
SELECT word, freq, (SELECT count(*) FROM h) AS n_words, (SELECT max(freq) FROM h) AS max_freq FROM h
"""

WORDS_NEAR_MAX_FREQUENCY_SQL = f"""
WITH h AS (SELECT * FROM ({REVIEW_WORD_FREQUENCIES_SQL}) WHERE starts_with(word, 'ho'))
SELECT word, freq FROM h WHERE freq > 0.8 * (SELECT max(freq) FROM h)
"""
