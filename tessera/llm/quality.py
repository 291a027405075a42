"""Quality rules for texts, compiled from a table of thresholds into column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

# frequent function words by language; add a language to have its texts judged by them
STOP_WORDS = {
    "en": "the a of and in to is was that for with on as at by it be are from this",
    "de": "der die das und in zu den von mit ist auf für im des dem ein eine nicht auch es sich",
    "fr": "le la les de des du et un une en que qui dans pour sur par est pas au aux",
    "es": "el los las de y que en un una por con para del se lo es su al",
}

# A document is kept when each measure lies within its bounds (None: no bound).
Rules = dict[str, tuple[float | None, float | None]]
RULES: Rules = {
    "n_words": (10, None),
    "mean_word_chars": (2, 15),
    "symbols_per_word": (None, 0.3),
    "stop_word_share": (0.02, None),  # in whole words, rounded down
    "duplicate_line_share": (None, 0.5),
    "repeated_word_share": (None, 0.2),
}


def _counts(docs: DataFrame, window: int, stop_words: dict[str, str]) -> DataFrame:
    """Base counts of every text, added as columns.

    Word windows are compared by hash. Sorted with their positions, equal
    windows are neighbours, and the words that they cover follow from the gaps
    between the positions.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS[1:], text)
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("hash"), (F.btrim(line, F.lit(BLANKS)) != "").alias("full"))), lambda line: line["full"])
    out = docs.withColumns({"_words": F.array_remove(F.split(spaced, " "), ""),
                            "_lines": F.transform(lines, lambda line: line["hash"])})
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    joined = ", ".join(f"get(_hashes, i + {k})" for k in range(window))
    out = out.withColumn("_windows", F.expr(
        f"transform(sequence(0, greatest(size(_hashes) - {window}, 0)), i -> xxhash64({joined}))"))
    # most texts repeat no window, which a set of the hashes tells without sorting
    out = out.withColumn("_sorted", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows)"
        " THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END"))
    twice = "filter(_sorted, (w, k) -> get(_sorted, k - 1).h = w.h OR get(_sorted, k + 1).h = w.h)"
    out = out.withColumn("_twice", F.expr(f"sort_array(transform({twice}, w -> w.i))"))
    covered = (f"coalesce(aggregate(_twice, named_struct('n', 0L, 'next', 0), (s, i) -> named_struct("
               f"'n', s.n + i + {window} - greatest(i, s.next), 'next', i + {window}), s -> s.n), 0L)")
    listed = " ".join(stop_words.values()).split()
    spellings = {*listed, *(w.capitalize() for w in listed)}
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(covered),
        "n_stop_words": F.size(F.filter("_hashes", lambda h: h.isin([F.xxhash64(F.lit(w)) for w in spellings]))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
    })


def _verdict(rules: Rules, languages: list[str]) -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }
    bounds = []
    for name, (least, most) in rules.items():
        if name == "stop_word_share":  # of a text in another language, nothing is known
            other = F.col("_lang").isNotNull() & ~F.col("_lang").isin(languages)
            bounds += [other | compare(F.col("n_stop_words"), F.floor(share * F.col("n_words")))
                       for share, compare in ((least, Column.__ge__), (most, Column.__le__)) if share is not None]
            continue
        bounds += [measures[name] >= least] if least is not None else []
        bounds += [measures[name] <= most] if most is not None else []
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def _judged(docs: DataFrame, rules: Rules, stop_words: dict[str, str]) -> DataFrame:
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = (_counts(docs, 5, stop_words).withColumn("base_failed", failed)
              .withColumn("kept", ~failed & _verdict(rules, list(stop_words))))
    # the row number keeps a reader's filter above the counts; pushed below them, it would repeat their expressions many times over
    return judged.withColumn("_number", F.monotonically_increasing_id()).where("_number >= 0")


def _language(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")).alias("_lang")


def quality_report(docs: DataFrame, rules: Rules = RULES, stop_words: dict[str, str] = STOP_WORDS) -> DataFrame:
    """Counts and verdict for every document, whatever its size.

    Words are runs of characters other than ASCII white space. word_chars
    counts their characters, n_symbols those of ``SYMBOLS`` in the text,
    n_dup_lines lines with a word that equal an earlier line, n_repeat_words
    the words inside a window of five words that occurs twice or more.
    ``base_failed``: under 10 words, or over a fifth of them repeated. ``kept``:
    not so, and all ``rules`` hold. Stop words are those of all languages in
    ``stop_words``; the rule on them passes texts whose ``lang``, if the table has
    it, names another language. A null or blank text has no words and fails.
    Repeated rows and null ids are judged like any other row.
    """
    return _judged(docs.select("doc_id", "text", _language(docs)), rules, stop_words).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(read_table(spark, root, "documents"))


def good_documents(docs: DataFrame, rules: Rules = RULES, stop_words: dict[str, str] = STOP_WORDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    row = docs.select(F.struct("*").alias("_row"), F.col("text").alias("text"), _language(docs))
    return _judged(row, rules, stop_words).where("kept").select("_row.*")
