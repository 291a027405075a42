"""Chat transcripts as training examples: every assistant turn with all turns before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
# strings that a template, ours or a model's own, reads as control marks
CONTROL = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]")


def escaped(text: Column) -> Column:
    """``text`` without any control string: a backslash goes behind its first
    character, and backslashes of the text are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROL, doubled)


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    restored = reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), CONTROL, text)
    return F.replace(restored, F.lit("\\\\"), F.lit("\\"))


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Every turn in the template ``<|role|>text<|end|>``.

    Columns: conv_id, place (0, 1, ... in the conversation), role, head
    (``<|role|>``), body (the escaped text), context_chars (characters of the
    conversation before the body). Turns are ordered by turn, then role and
    text; repeated turns stay. Null roles and texts are empty; rows with a
    null conv_id are one conversation.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(CLOSE))
    return (turns.withColumns({"head": head, "body": escaped(F.col("text"))})
            .withColumn("chars", (F.length("head") + F.length("body") + len(END)).cast("long"))
            .select("conv_id", (F.row_number().over(order) - 1).alias("place"), "role", "head", "body",
                    (F.sum("chars").over(so_far) - F.length("body") - len(END)).alias("context_chars")))


def training_examples(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn, from ``formatted_turns``.

    Columns: conv_id, place (of the turn), text (all turns before it in the
    template, then the reply), context_chars, reply. Only what follows the first
    ``context_chars`` characters of the text, the reply, counts for the loss.
    """
    text = F.substr("formatted", F.lit(1), F.col("target.begin") + F.col("target.size"))
    return (packed_examples(turns).select("conv_id", "formatted", F.explode("targets").alias("target"))
            .select("conv_id", "target.place", text.alias("text"), F.col("target.begin").cast("long").alias("context_chars"))
            .withColumn("reply", F.substr("text", (F.col("context_chars") + 1).cast("int"))))


def packed_examples(turns: DataFrame) -> DataFrame:
    """All examples of a conversation in one row, from ``formatted_turns``.

    Columns: conv_id, formatted (the conversation), targets (begin and size in
    characters and the turn's place, one for each assistant turn). An example's
    context is what lies before its target, and the targets are the loss mask.
    """
    target = F.when(F.col("role") == "assistant", F.struct(
        F.col("context_chars").cast("int").alias("begin"), F.length("body").alias("size"), "place"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("piece"), target.alias("target")))).alias("all"))
    return whole.select("conv_id", F.array_join(F.col("all.piece"), "").alias("formatted"),
                        F.filter("all.target", lambda t: t.isNotNull()).alias("targets"))


def with_contexts(examples: DataFrame, turns: DataFrame) -> DataFrame:
    """``examples`` with ``context`` written out, for readers that take no shared text."""
    before = turns.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"),
                          F.concat("head", "body", F.lit(END)).alias("_piece"), "head")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_place") <= F.col("place"))
    piece = F.when(F.col("_place") < F.col("place"), F.col("_piece")).otherwise(F.col("head"))
    return (examples.join(before, same)
            .groupBy("conv_id", "place", "context_chars", "reply")
            .agg(F.sort_array(F.collect_list(F.struct("_place", piece.alias("piece")))).alias("_pieces"))
            .withColumn("context", F.array_join(F.col("_pieces.piece"), "")).drop("_pieces"))


def read_back(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say, as a reader of the template finds it.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed for each turn), loss_chars and loss_sha256 (of what counts for the loss in
    the conversation's training examples), formatted_chars. A conversation is put together in one row.
    """
    replies = (training_examples(turns).select(F.col("conv_id").alias("_conv"), "place", unescaped(F.col("reply")).alias("reply"))
               .groupBy("_conv").agg(F.sort_array(F.collect_list(F.struct("place", "reply"))).alias("all")))
    whole = (packed_examples(turns).join(replies, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
             .withColumn("loss", F.coalesce(F.array_join("all.reply", ""), F.lit(""))))
    pieces = F.split("formatted", r"\Q" + END + r"\E")
    read = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), _turn)
    return whole.withColumn("read", read).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _turn(piece: Column) -> Column:
    """Role, line feed, text and line feed of one formatted turn."""
    head = F.substring_index(piece, CLOSE, 1)
    role = F.substr(head, F.lit(len(OPEN) + 1))
    text = F.substr(piece, F.length(head) + len(CLOSE) + 1)
    return F.concat(unescaped(role), F.lit("\n"), unescaped(text), F.lit("\n"))
