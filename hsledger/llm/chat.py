"""Chat formatting that is proven by reading it back.

A turn is written as ``### role: text</turn>`` and a newline. ``parse_turns``
is the deterministic reader of that grammar. Every turn is first written as it
is and parsed again; only a text that does not come back identical is escaped,
so ordinary text stays readable and control strings inside a text can neither
start nor end a turn. The escaped form is parsed again too; a turn that did not
come back from it would be an error.

Null roles and texts count as empty. Turns are ordered by number, then role and
text (null numbers first); repeated rows are turns of their own. Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` reverses it."""
    out = text
    for plain, code in (("\\", "\\\\"), ("### ", "\\h## "), (": ", "\\c "), ("</turn>", "\\l/turn>")):
        out = F.replace(out, F.lit(plain), F.lit(code))
    return out


def unescape(text: Column) -> Column:
    """Reads ``\\\\``, ``\\h``, ``\\c`` and ``\\l`` from left to right; any other backslash stands for itself."""

    def codes(part: Column) -> Column:
        for code, plain in (("\\h", "#"), ("\\c", ":"), ("\\l", "<")):
            part = F.replace(part, F.lit(code), F.lit(plain))
        return part

    pairs = F.split(text, r"\\\\", -1)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(pairs, codes), "\\")).otherwise(text)


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """Array of (role, raw, text): every start marker opens a turn, the first end marker closes it.

    ``raw`` is the text as it stands in the output, ``text`` what it means.
    """

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END.strip(), 1)
        role = F.substring_index(body, MIDDLE, 1)
        raw = F.substring(body, F.length(role) + F.lit(len(MIDDLE) + 1), F.length(body))
        return F.struct(unescape(role).alias("role"), raw.alias("raw"), unescape(raw).alias("text"))

    pieces = F.split(formatted, START, -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def _comes_back(role: Column, text: Column, written_role: Column, written_text: Column) -> Column:
    turns = parse_turns(render_turn(written_role, written_text))
    return (F.size(turns) == 1) & (F.get(turns, F.lit(0))["role"] == role) & (F.get(turns, F.lit(0))["text"] == text)


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn_from: str = "assistant"
) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_runs.

    ``loss_runs`` is the loss mask as run lengths in characters, starting with a
    run outside the loss: outside, inside, outside, inside, ... Each turn has
    one run of each kind; that inside covers the text of ``learn_from`` turns.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    source = (F.col("role"), F.col("text"))
    escaped = tuple(escape(c) for c in source)
    # A text that survives as it is stays so; the escaped form holds no control string and should always survive.
    form = (
        F.when(_comes_back(*source, *source), F.struct(*(c.alias(n) for c, n in zip(source, ("role", "text")))))
        .when(_comes_back(*source, *escaped), F.struct(*(c.alias(n) for c, n in zip(escaped, ("role", "text")))))
        .otherwise(F.raise_error(F.lit("an escaped turn does not come back identical")))
    )
    written = rows.withColumn("form", form).select("conv_id", "turn", "role", "text", *(F.col(f"form.{c}").alias(f"written_{c}") for c in ("role", "text")))
    grouped = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written_role", "written_text"))).alias("turns"))
    text_length = lambda t: F.when(t["role"] == learn_from, F.length(t["written_text"])).otherwise(0)
    one = lambda t: render_turn(t["written_role"], t["written_text"])
    outside_before = lambda t: F.length(F.lit(START)) + F.length(t["written_role"]) + F.length(F.lit(MIDDLE))
    runs = lambda t: F.array(
        F.when(t["role"] == learn_from, outside_before(t)).otherwise(F.length(one(t))),
        text_length(t),
        F.when(t["role"] == learn_from, F.lit(len(END))).otherwise(0),
        F.lit(0),
    )
    return grouped.select(
        "conv_id", F.array_join(F.transform("turns", one), "").alias("formatted"), F.flatten(F.transform("turns", runs)).alias("loss_runs")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (role, text) and loss_text, recovered from the written form alone.

    ``loss_text`` is the meaning of every text under the loss mask, in order, with nothing between.
    A mask whose runs do not end where the turns end is an error.
    """

    def under_mask(piece: Column, i: Column) -> Column:
        before, inside, after, more = (F.get(F.col("loss_runs"), 4 * i + n) for n in range(4))
        whole = F.concat(F.lit(START), piece)
        fits = (before + inside + after == F.length(whole)) & (more == 0)
        return F.when(fits, unescape(F.substring(whole, before + 1, inside))).otherwise(F.raise_error(F.lit("the loss mask does not fit the turns")))

    # The mask has two pairs of runs per turn. Cutting turn by turn avoids counting from the conversation's start each time.
    pieces = F.split("formatted", START, -1)
    loss_texts = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), under_mask)
    return formatted.select("conv_id", "formatted", "loss_runs", parse_turns(F.col("formatted")).alias("turns")).select(
        "conv_id",
        "formatted",
        "loss_runs",
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.array_join(loss_texts, "").alias("loss_text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and sum up what was recovered."""
    back = read_back(format_conversations(turns))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
