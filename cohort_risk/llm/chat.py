"""Formatting conversations with typed content parts for training.

A message is a list of parts: text, or an image, audio clip or document that is
referred to. A visitor flattens the parts in order: texts are written out, and each
attachment becomes a placeholder, with its reference and the number of tokens that
the placeholder stands for recorded beside the text. The template marks where a
turn starts, where its content starts and where it ends. Control strings inside a
text are escaped, so that no text can open or end a turn, and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: An image takes a token for each square of this many pixels a side.
PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 600

PART_TYPE = ("struct<type: string, text: string, ref: string, width: int, height: int, "
             "seconds: double, pages: int>")

#: What follows an opening bracket in the control strings of this and other templates.
_CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """One more tilde behind the bracket of every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(~*)" + _CONTROL, "$1~$2$3")


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])~(~*)" + _CONTROL, "$1$2$3")


def text_part(text: str) -> Column:
    """A message that is one text, null as the empty text."""
    fields = [F.lit("text").alias("type"),
              F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")]
    fields += [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"),
        ("pages", "int"))]
    return F.array(F.struct(*fields))


def part_tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for; unknown measures count as one unit."""
    side = lambda name: F.ceil(F.coalesce(part[name], F.lit(1)) / PATCH_PIXELS)
    return (F.when(part["type"] == "image", side("width") * side("height"))
            .when(part["type"] == "audio",
                  F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * TOKENS_PER_SECOND))
            .when(part["type"] == "document",
                  F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE)
            .otherwise(0).cast("long"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*PLACEHOLDERS), F.lit(False))


def _visited(parts: Column) -> Column:
    """The content of a message: escaped runs of text, and placeholders, in order."""
    def add(state: Column, part: Column) -> Column:
        mark = F.coalesce(*[F.when(part["type"] == kind, F.lit(sign))
                            for kind, sign in PLACEHOLDERS.items()])
        text = F.coalesce(part["text"], F.lit(""))
        return F.when(_is_attachment(part), F.struct(
            F.concat(state["done"], escaped(state["run"]), mark).alias("done"),
            F.lit("").alias("run"))).otherwise(F.struct(
                state["done"].alias("done"), F.concat(state["run"], text).alias("run")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("run"))
    return F.aggregate(parts, start, add,
                       lambda state: F.concat(state["done"], escaped(state["run"])))


def format_chats(messages: DataFrame, parts: str = "parts",
                 learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training text per conversation, with its loss mask and attachments.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and an array of ``PART_TYPE``. Turns
    follow ``turn``, nulls first; equal ones follow role and content. A null role or
    text is empty, a part of any other type counts as text, and rows that repeat a turn
    are turns of their own. Other columns are ignored.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length, in code points, of
    the content of every turn by one of ``learned_roles``), ``attachments`` in order
    (type, ref, tokens) and ``n_tokens_attached``, their sum.
    """
    attachments = F.transform(F.filter(F.col("items"), _is_attachment), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), part_tokens(p).alias("tokens")))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    turns = (messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>"))
                             .alias("items"))
             .withColumn("content", _visited(F.col("items")))
             .withColumn("head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(CONTENT)))
             .withColumn("piece", F.concat("head", "content", F.lit(END)))
             .withColumn("place", F.row_number().over(by_turn))
             .withColumn("end", F.sum(F.char_length("piece")).over(
                 by_turn.rowsBetween(Window.unboundedPreceding, 0))))
    start = F.col("end") - F.char_length("piece") + F.char_length("head")
    span = F.struct(start.alias("start"), F.char_length("content").cast("long").alias("length"))
    ordered = F.sort_array(F.collect_list(F.struct(
        "place", "piece", F.when(F.col("role").isin(*learned_roles), span).alias("span"),
        attachments.alias("attachments"))))
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
                    F.flatten("turns.attachments").alias("attachments"))
            .withColumn("n_tokens_attached", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def read_turns(formatted: Column) -> Column:
    """Role and content of every turn of a formatted text, restored."""
    turns = F.split(formatted, r"<\|end\|>")
    body = lambda t: F.split(F.regexp_replace(t, r"^<\|turn\|>", ""), r"<\|content\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        restored(body(t)[0]).alias("role"), restored(body(t)[1]).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, restored."""
    return F.array_join(F.transform(spans, lambda s: restored(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
