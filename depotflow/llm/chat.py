"""Formatting conversations of typed content parts for training.

A message is a list of parts: text, image, audio or document.  Text is escaped
and every other part becomes a placeholder, while its reference and the number of
tokens that it expands to are recorded in order.  The result is a list of
segments, each with a flag that says whether it counts for the loss; joined, they
are the formatted text.  Control strings inside texts are escaped with a
backslash that reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Tokens that a part expands to when it states none itself.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<kind:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``; strings that look escaped already get one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_parts(turns: DataFrame) -> DataFrame:
    """Plain messages (conv_id, turn, role, text) as messages of one text part."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def joined_texts(parts: Column) -> Column:
    """``parts`` with texts that follow each other made one, so that no control string can hide in a seam."""
    is_text = lambda p: ~F.coalesce(p["kind"], F.lit("text")).isin(*PART_TOKENS)

    def add(done: Column, part: Column) -> Column:
        last = F.element_at(done, -1)
        both = F.struct(F.lit("text").alias("kind"), F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))).alias("text"),
                        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"))
        follows = F.when(F.size(done) > 0, is_text(last) & is_text(part)).otherwise(False)
        return F.when(follows, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(part))).cast(PARTS)

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(PARTS), add))


def flatten_part(part: Column) -> Column:
    """A part as text: its escaped text, or a placeholder for an attachment."""
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    return F.when(part["kind"].isin(*PART_TOKENS), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def part_tokens(part: Column) -> Column:
    tokens = F.lit(0)
    for kind, default in PART_TOKENS.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(part["tokens"], F.lit(default))).otherwise(tokens)
    return tokens


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and attachments.

    Takes conv_id, turn, role and parts (see ``PARTS``); other columns are
    ignored.  Messages are ordered by turn, ties by role and content.  What
    assistants say counts for the loss, their headers and end marks don't.
    attachments lists turn, kind, ref and tokens of the parts that are not text.
    A NULL role is empty, a NULL text or list of parts too; parts of an unknown
    kind are text.  Roles are URL-encoded, so they can hold any character.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*PART_TOKENS)), lambda p: F.struct(
        F.col("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), part_tokens(p).alias("tokens")))
    flat = messages.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(joined_texts(parts), flatten_part), "").alias("body"),
        attached.alias("attached")).alias("m"))
    chats = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("ms"))

    def segments(m: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(START), F.url_encode(m["role"]), F.lit("\n"))
        return F.array(piece(head, F.lit(False)), piece(m["body"], m["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    return chats.select(
        "conv_id", F.flatten(F.transform("ms", segments)).alias("segments"), F.flatten(F.col("ms")["attached"]).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: array of (role, text) with the escapes taken out."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != ""), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and read them back: one row of counts and digests per conversation.

    turns_sha256 is of role, line break, text, line break per turn;
    loss_chars and loss_sha256 are of all text under the loss flag, unescaped.
    """
    chats = format_chats(text_parts(turns)).select(
        "conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    ).withColumn("read", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
