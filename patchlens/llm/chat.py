"""Formatting conversations for chat training, in DataFrame expressions only.

A turn's content is a list of typed parts. A visitor applies the rule of each
part's type: text is escaped, and an image, audio clip or document becomes a
placeholder. The attachments that the placeholders stand for are recorded in the
same order, each with the number of tokens that its placeholder expands to.
Control strings mark the turns; where a text holds one, it is escaped
reversibly, so the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

#: Tokens for one unit of an attachment: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

#: What follows the first character of a control string, this template's own and those of common instruct models.
_CONTROL_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where backslashes stand there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """Content that is one text part; null counts as empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            none.cast("string").alias("ref"), none.cast("bigint").alias("units")))


def _visit(part: Column, text, attachment) -> Column:
    """Apply the rule of the part's type; a missing or unknown type counts as text."""
    return F.when(part["kind"].isin(*UNIT_TOKENS), attachment(part)).otherwise(text(part))


def _tokens(part: Column) -> Column:
    each = F.element_at(F.create_map(*[F.lit(x) for item in UNIT_TOKENS.items() for x in item]), part["kind"])
    return each.cast("bigint") * F.coalesce(part["units"], F.lit(1))


def joined_texts(parts: Column) -> Column:
    """The parts with neighbouring text parts joined, so a control string can't hide in two of them."""
    def add(done: Column, p: Column) -> Column:
        own = _visit(p, lambda t: F.struct(F.lit("text").alias("kind"), F.coalesce(t["text"], F.lit("")).alias("text")),
                     lambda a: F.struct(a["kind"].alias("kind"), F.lit("").alias("text")))
        last = F.try_element_at(done, F.lit(-1))
        both = F.struct(F.lit("text").alias("kind"), F.concat(last["text"], own["text"]).alias("text"))
        return F.when((F.size(done) > 0) & (own["kind"] == "text") & (last["kind"] == "text"),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(own)))
    return F.aggregate(parts, F.array().cast("array<struct<kind:string,text:string>>"), add)


def flatten_parts(parts: Column) -> Column:
    """A turn's formatted content: escaped text with a placeholder for each attachment.

    Text parts that follow each other count as one text. After an attachment's
    placeholder a new text begins.
    """
    body = F.transform(joined_texts(parts), lambda p: _visit(
        p, lambda t: escape(t["text"]), lambda a: F.concat(F.lit("<|"), a["kind"], F.lit("|>"))))
    return F.coalesce(F.array_join(body, ""), F.lit(""))


def attachments(parts: Column) -> Column:
    """Kind, reference and expanded tokens of a turn's attachments, in the order of their placeholders."""
    own = F.filter(parts, lambda p: p["kind"].isin(*UNIT_TOKENS))
    found = F.transform(own, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    return F.coalesce(found, F.array())


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of `conv_id`, `turn`, `role` and `parts`.

    Returns `formatted`; `loss_spans`, the start and length in code points of
    each text of `learned_role`; `attachments`; and `expanded_tokens`, their sum.
    Turns go by `turn` (null first), ties by role and content; repeated rows are
    repeated turns. A null role counts as empty, null parts as no content, and
    rows without `conv_id` form one conversation.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(BODY))
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), flatten_parts(F.col("parts")).alias("body"),
                        attachments(F.col("parts")).alias("own"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("own"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    rows = rows.select("conv_id", F.struct(
        F.row_number().over(order).alias("at"), "role", "head", "body", "own",
        F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    learned = F.filter("t", lambda t: t["role"] == learned_role)
    return whole.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct((t["start"] + F.char_length(t["head"])).alias("start"),
                                                F.char_length(t["body"]).cast("bigint").alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("t", lambda t: t["own"])).alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: `role` and `text`, unescaped."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        unescape(F.substring_index(p, BODY, 1)).alias("role"),
        unescape(F.replace(F.substring_index(p, BODY, -1), F.lit(END), F.lit(""))).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations and describe what reads back from the output."""
    made = format_conversations(conversations.withColumn("parts", text_parts(F.col("text"))))
    return (made.withColumn("turns", read_back(F.col("formatted")))
            .withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
