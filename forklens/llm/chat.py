"""Chat formatting: typed content parts to one training text per conversation.

A turn's content is a list of parts (type, text, ref, units).  Text parts
are written out; image, audio and document parts each become a numbered
placeholder in their place, and their reference and the number of tokens they
will expand to are recorded beside the text.

Template of a turn::

    <s>[INST]role[/INST]content</s>

The control strings cannot occur inside a role or a text: a backslash breaks
each one up (``</s>`` is written ``<\\/s>``), and backslashes are doubled, so
:func:`unescape` restores every text exactly.  All of it is built-in SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,units:bigint>"

# Tokens that one unit of an attachment takes: an image tile, a second of sound, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

OPEN, ROLE_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    """Double backslashes and break up control strings and placeholders."""
    return F.regexp_replace(text, r"\\|[<\[](?=/?s>|/?INST\]|(?:image|audio|document):)", r"$0\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def text_part(text: Column) -> Column:
    """Content of a single text part; a null text is empty."""
    part = F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units"),
    )
    return F.array(part)


def visit(part: Column, number: Column) -> Column:
    """What a part becomes in the text.  A part of an unknown type is written as text."""
    attached = part["type"].isin(*TOKENS_PER_UNIT)
    return F.when(attached, F.concat(F.lit("<"), part["type"], F.lit(":"), number.cast("string"), F.lit(">"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def attachments(parts: Column) -> Column:
    """The non-text parts in order: number of the part in its turn, type, ref and expanded tokens."""
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    numbered = F.transform(
        parts,
        lambda p, i: F.struct(
            i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)) * per_unit[p["type"]]).alias("tokens"),
        ),
    )
    return F.filter(numbered, lambda a: a["tokens"].isNotNull())


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conv_id from rows (conv_id, turn, role, parts).

    Returns ``segments``, an array of (text, loss) whose texts joined are the formatted
    conversation and whose ``loss`` marks what the model is trained to say;
    ``attachments`` with the turn each belongs to; and ``tokens``, what the
    attachments expand to.

    Turns follow ``turn``; equal numbers keep the order of the input rows and a
    null number comes first.  Repeated rows are separate turns.  Null roles,
    parts and texts are empty.  Rows with a null conv_id form one conversation.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    parts = F.coalesce(F.col("parts"), F.expr(f"cast(array() as array<{PART}>)"))
    content = F.concat_ws("", F.transform(parts, visit))
    one = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.monotonically_increasing_id().alias("row"),
            escape(role).alias("role"),
            content.alias("content"),
            (role == loss_role).alias("loss"),
            attachments(parts).alias("attached"),
        ).alias("t"),
    )
    gathered = one.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(OPEN), t["role"], F.lit(ROLE_END)), F.lit(False)),
            segment(t["content"], t["loss"]),
            segment(F.lit(CLOSE), F.lit(False)),
        ),
    )
    attached = F.flatten(
        F.transform("turns", lambda t, i: F.transform(t["attached"], lambda a: F.struct(
            i.alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))))
    )
    return gathered.select("conv_id", F.flatten(segments).alias("segments"), attached.alias("attachments")).withColumn(
        "tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations again, for audits of a written training set.

    Returns conv_id, n_turns, turns_sha256 (digest of role, newline, text,
    newline of each turn), loss_chars and loss_sha256 (length and digest of
    the text under the loss mask) and formatted_chars.  Roles and turns come from the
    text alone, split at its control strings.
    """
    whole = formatted.select(
        "conv_id",
        formatted_text(F.col("segments")).alias("text"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    )
    # The text ends with a control string, so the last piece of the split is empty.
    turns = F.filter(F.split("text", F.lit(CLOSE)), lambda x: x != "")
    inner = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(len(OPEN) + 1), F.length(t)), r"\[/INST\]", 2))
    plain = F.transform(inner, lambda x: F.concat(unescape(x[0]), F.lit("\n"), unescape(x[1]), F.lit("\n")))
    return whole.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(plain, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
