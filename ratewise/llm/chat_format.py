"""Chat formatting that is checked by parsing its own output.

A conversation is rendered as turns of the form::

    ### role:
    text
    </turn>

The parser is deterministic: it cuts at every control string, ``### `` and
``</turn>``, that has no backslash before it, takes the role from the first
line and removes one backslash before every other control string.  A
conversation is first rendered as it is.  Where the parser does not give
back the same turns, because a text looks like the start or the end of one,
the control strings inside its texts are escaped with one more backslash,
after which it does; ``round_trip`` states the final comparison.

Turns are ordered by number, then role, then text, so repeated turn
numbers have a defined order.  Null roles and texts count as empty, and a
conversation is one row, null ids being one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
CONTROL = rf"({OPEN}|{CLOSE})"
#: Where turns are cut: at their ends, and wherever a text holds a control string of its own.
CUT = rf"\n{CLOSE}\n|(?<!\\){CLOSE}|(?<!\\)(?<!\n{CLOSE}\n)(?={OPEN})"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\{CONTROL}", "$1")


_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("#", "%23"), ("<", "%3C"))


def _role_line(role: Column) -> Column:
    """A role on one line and without control strings: line ends, # and < are percent-encoded, and so is the escape sign."""
    for sign, code in _ROLE_CODES:
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _role_of(line: Column) -> Column:
    for sign, code in reversed(_ROLE_CODES):
        line = F.replace(line, F.lit(code), F.lit(sign))
    return line


def _segments(turns: Column, loss_role: str, escaped: bool) -> Column:
    """The output in pieces; ``loss`` marks those that the loss mask covers."""
    def pieces(turn: Column) -> Column:
        text = _escape(turn["text"]) if escaped else turn["text"]
        return F.array(
            F.struct(F.concat(F.lit(OPEN), _role_line(turn["role"]), F.lit(":\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(text.alias("text"), (turn["role"] == loss_role).alias("loss")),
            F.struct(F.lit(f"\n{CLOSE}\n").alias("text"), F.lit(False).alias("loss")))
    return F.flatten(F.transform(turns, pieces))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns in a formatted conversation: array of (role, text)."""
    closed = F.split(formatted, CUT)
    bodies = F.slice(closed, 1, F.greatest(F.size(closed) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        head = F.substring_index(body, ":\n", 1)
        return F.struct(
            _role_of(F.substring(head, len(OPEN) + 1, 1 << 30)).alias("role"),
            _unescape(body.substr(F.length(head) + 3, F.length(body))).alias("text"))
    return F.transform(bodies, turn)


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments (text, loss), turns read back, round_trip."""
    empty = F.lit("")
    entry = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), empty).alias("role"),
                     F.coalesce(F.col(text_col), empty).alias("text"))
    source = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    source = source.select("conv_id", F.transform("entries", lambda e: F.struct(e["role"], e["text"])).alias("source"))
    plain = source.withColumn("plain", _segments(F.col("source"), loss_role, False))
    judged = plain.withColumn("fits", parse(_joined(F.col("plain"))) == F.col("source"))
    final = judged.withColumn("segments", F.when(F.col("fits"), F.col("plain"))
                              .otherwise(_segments(F.col("source"), loss_role, True)))
    read = final.withColumn("formatted", _joined(F.col("segments"))).withColumn("turns", parse(F.col("formatted")))
    return read.select("conv_id", "formatted", "segments", "turns", (F.col("turns") == F.col("source")).alias("round_trip"))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    covered = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(covered, lambda s: _unescape(s["text"])), "")


def turns_text(turns: Column) -> Column:
    """Role, line end, text, line end of every turn."""
    end = F.lit("\n")
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], end, t["text"], end)), "")
