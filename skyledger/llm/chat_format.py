"""Training text of conversations, rebuilt from a log of events.

A log holds messages as they were written: whole, in streamed pieces, edited or
generated anew.  Per conversation, events are sorted by sequence number and
folded into final messages; those are rendered with turn marks.  Each part of
the output says whether it counts for the loss: only what the assistant wrote.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that a model may take for control marks, this format's and other common ones.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: What an event does to its message: start it, add to it, replace it, start its answer again, or take it away.
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = "message", "delta", "edit", "regenerate", "delete"

_REST = "|".join("\\Q" + c[1:] + "\\E" for c in CONTROL)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string; one more if there are some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", r"$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line, without control strings."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) of each final message.

    ``events`` has conv_id, seq, message, role, action and text.  A message's text is
    that of its last start (message, edit or regenerate) and of the deltas after it; a
    message whose last start is a delete is gone.  Null texts and roles are empty, a
    null action starts a message.  Of one seq, starts come before deltas and those go
    by text, so the log's order doesn't matter.  Without a seq, a start comes first and
    a delta last.
    """
    action = F.coalesce("action", F.lit(MESSAGE))
    events = events.withColumn("seq", F.coalesce(F.col("seq").cast("long"), F.when(action == DELTA, (1 << 63) - 1).otherwise(-(1 << 63))))
    starts = F.max(F.when(action != DELTA, F.struct("seq", "text", action.alias("action"))))
    event = F.struct("seq", (action == DELTA).alias("adds"), "text")
    folded = events.withColumns({"text": F.coalesce("text", F.lit("")), "role": F.coalesce("role", F.lit(""))}).groupBy("conv_id", "message").agg(
        F.min_by("role", "seq").alias("role"), starts.alias("start"), F.sort_array(F.collect_list(event)).alias("events"))
    later = F.filter("events", lambda e: e["adds"] & (F.col("start").isNull() | (e["seq"] >= F.col("start")["seq"])))
    text = F.concat(F.coalesce(F.col("start")["text"], F.lit("")), F.array_join(F.transform(later, lambda e: e["text"]), ""))
    return folded.where(F.coalesce(F.col("start")["action"], F.lit("")) != DELETE).select("conv_id", "message", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, segments) of each conversation: parts of its text, each with whether it counts for the loss."""
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))

    def parts(turn: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(part(F.concat(F.lit(TURN), _role(turn["role"]), F.lit("\n")), F.lit(False)), part(escape(turn["text"]), turn["role"] == "assistant"), part(F.lit(END), F.lit(False)))

    return turns.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text that a model is trained on."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(text: Column) -> Column:
    """The turns (role, text) in a formatted text, as they were before it was rendered."""
    pieces = F.filter(F.split(text, "\\Q" + END + "\\E"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(_plain_role(F.substring(head, F.lit(len(TURN) + 1), F.lit(1 << 30))).alias("role"), unescape(F.substring(piece, F.char_length(head) + 2, F.lit(1 << 30))).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, and what is read back from the result.

    ``conversations`` has conv_id, turn, role and text; each row is a message, and
    rows of one turn go by role and text.  A null text or role is empty, a null turn
    comes first, a null conv_id is a conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", F.row_number().over(order).alias("seq"), "role", "text").select(
        "conv_id", "seq", F.col("seq").alias("message"), "role", F.lit(MESSAGE).alias("action"), "text")
    out = render(fold_events(events)).withColumn("formatted", formatted(F.col("segments")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = out.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), loss.alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
