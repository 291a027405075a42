"""Questions and answers side by side per conversation.

Chat turns stand in for a question-and-answer forum: turns by the user are
questions, turns by the assistant answers, keyed by conversation. One
grouped aggregation builds both sides, so no join of two grouped tables is
needed; each array is the result itself and holds one conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import Tables


def cogroup_texts(df: DataFrame, key: str, side: str, left: str, right: str, text: str = "text",
                  names: tuple[str, str] = ("questions", "answers")) -> DataFrame:
    """Per ``key`` with a row on either side: the sorted texts of the rows
    whose ``side`` is ``left`` and of those whose ``side`` is ``right``; an
    empty array where a side has none, nulls dropped, duplicates kept."""
    rows = df.where(F.col(side).isin(left, right))
    pick = lambda value: F.when(F.col(side) == F.lit(value), F.col(text))
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(pick(left))).alias(names[0]),
                                 F.sort_array(F.collect_list(pick(right))).alias(names[1]))


def cogroup_questions_answers(conversations: DataFrame) -> DataFrame:
    return cogroup_texts(conversations, "conv_id", "role", "user", "assistant")


def cogroup_questions_answers_job(spark: SparkSession, root: str) -> DataFrame:
    return cogroup_questions_answers(Tables(spark, root).conversations)


COGROUP_QUESTIONS_ANSWERS_SQL = """
SELECT conv_id,
       list_sort(coalesce(list(text) FILTER (WHERE role = 'user' AND text IS NOT NULL), [])) AS questions,
       list_sort(coalesce(list(text) FILTER (WHERE role = 'assistant' AND text IS NOT NULL), [])) AS answers
FROM conversations WHERE role IN ('user', 'assistant') GROUP BY conv_id
"""
