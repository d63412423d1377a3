"""Format conversations for training, with a mask of the characters that count for the loss.

A conversation becomes ``<|start|>role<|text|>text<|turn|>text<|end|><|start|>...``: turns that
follow each other in one role share a block, with ``<|turn|>`` between their texts. Texts and
roles may hold anything: each ``<|`` in them gains a second bar, so no content can pass for a
marker, and reading back removes that bar again. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conv_id: formatted, and loss_spans, the trained texts' places in it.

    Spans are (start, end) in characters from 0, end exclusive. Turns are ordered by turn,
    null first, then role and text, so ties and repeated rows stay and come out alike each
    time. A null text or role is an empty one; rows with a null conv_id form one
    conversation; other columns are ignored; an empty table gives no rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    block = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT))
    opening = F.when(before.isNull(), block).when(before == F.col("role"), F.lit(TURN)).otherwise(F.concat(F.lit(END), block))
    pieces = rows.select("conv_id", "role", F.row_number().over(order).alias("place"), opening.alias("opening"),
                         escape(F.col("text")).alias("body"))
    upto = F.sum(F.length("opening") + F.length("body")).over(
        Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = pieces.select("conv_id", "place", F.concat("opening", "body").alias("piece"),
                           F.when(F.col("role").isin(*trained),
                                  F.struct((upto - F.length("body")).alias("start"), upto.alias("end"))).alias("span"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("parts"))
    return whole.select(
        "conv_id", F.concat(F.array_join("parts.piece", ""), F.lit(END)).alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that ``format_conversations`` wrote, in order."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(START) + 1, 2**31 - 1), TEXT, 1))
        texts = F.split(F.element_at(F.split(block, r"<\|text\|>", 2), 2), r"<\|turn\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text: turns and trained text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
