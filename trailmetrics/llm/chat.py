"""Chat formatting by incremental rendering of a template treated as a black box.

A conversation is rendered turn by turn. Each output must begin with the previous one; what was
added is the new turn's span. A template that changes earlier output is reported, because no
loss mask can be laid over text that later turns rewrite.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


START, BREAK, END = "<|turn|>", "\n", "<|end|>\n"
#: Openings of control strings of common chat formats, with any backslashes already inside.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` with one backslash put into every control string."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]]) -> str:
    """The default template: every turn's role and text between control strings."""
    return "".join(f"{START}{escape_role(role)}{BREAK}{escape(text)}{END}" for role, text in turns)


def turn_spans(turns: list[tuple[str, str]], template: Callable = render) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the (start, end) of each turn in it.

    Raises ValueError when the template rewrites what it gave for fewer turns.
    """
    output, spans = template([]), []
    for n in range(1, len(turns) + 1):
        longer = template(turns[:n])
        if not longer.startswith(output):
            raise ValueError(f"the template rewrites earlier turns at turn {n}")
        spans.append((len(output), len(longer)))
        output = longer
    return output, spans


def text_span(output: str, span: tuple[int, int]) -> tuple[int, int]:
    """Where the text of a turn of the default template stands."""
    return output.index(BREAK, span[0]) + len(BREAK), span[1] - len(END)


def format_conversations(rows: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, turns, loss) per conversation of ``rows`` (conv_id, turn, role, text).

    ``turns`` holds start, text_start, text_end and role of each turn, ``loss`` the (start, end)
    code-point spans to learn from. Null roles and texts are empty. Rows with the same turn are
    ordered by role and text; repeated rows are turns of their own; a null turn comes first and
    null conv_ids form one conversation. A conversation must fit into one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))

    @F.pandas_udf(
        "formatted string, turns array<struct<start: long, text_start: long, text_end: long, role: string>>,"
        "loss array<struct<start: long, end: long>>"
    )
    def formatted(batch: pd.Series) -> pd.DataFrame:
        out = []
        for turns in batch:
            output, spans = turn_spans([(t["role"], t["text"]) for t in turns])
            marks, loss = [], []
            for span in spans:
                start, end = text_span(output, span)
                role = unescape_role(output[span[0] + len(START) : start - len(BREAK)])
                marks.append({"start": span[0], "text_start": start, "text_end": end, "role": role})
                if role == learn_role:
                    loss.append({"start": start, "end": end})
            out.append((output, marks, loss))
        return pd.DataFrame(out, columns=["formatted", "turns", "loss"])

    return grouped.select("conv_id", formatted("rows").alias("f")).select("conv_id", "f.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read from their text and spans alone."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, turns: pd.Series, loss: pd.Series) -> pd.DataFrame:
        out = []
        for text, marks, spans in zip(texts, turns, loss):
            said = "".join(f"{m['role']}\n{unescape(text[m['text_start'] : m['text_end']])}\n" for m in marks)
            learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            sha = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learnt)]
            out.append((len(marks), sha[0], len(learnt), sha[1], len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digests("formatted", "turns", "loss").alias("d")).select("conv_id", "d.*")
