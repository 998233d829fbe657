"""Preference formatting: one prompt and two masked completions per pair of conversations.

Preference training compares a chosen with a rejected answer to the same conversation. The turns
that both conversations begin with are rendered once, as the prompt; what follows in each is
rendered as its completion. Only assistant text is learned from: every completion comes with the
character spans that the loss covers.

Defined results: a null conversation counts as one without turns, a null role as ``user`` and a
null text as empty. If both conversations are equal, both completions are empty; if they differ
from the first turn on, the prompt is empty. Rows are formatted one by one, so repeated rows
repeat their result; an empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.llm.common import bind

TURNS = "array<struct<role:string,text:string>>"
LEARNED_ROLE = "assistant"


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _render(turn: Column) -> Column:
    return F.concat(_head(turn["role"]), turn["text"], F.lit("<|end|>\n"))


def _clean(turns: Column) -> Column:
    return F.transform(F.coalesce(turns.cast(TURNS), F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))


def common_turns(a: Column, b: Column) -> Column:
    """Number of turns that two conversations begin with in common."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first > 0, first - 1).otherwise(F.size(same))


def _spans(turns: Column) -> Column:
    """[start, end) of the assistant texts, with their end marks, in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, turn: Column) -> Column:
        begin = acc["at"] + F.length(_head(turn["role"]))
        end = acc["at"] + F.length(_render(turn))
        span = F.struct(begin.cast("int").alias("start"), (end - 1).cast("int").alias("end"))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == LEARNED_ROLE, F.concat(acc["spans"], F.array(span))
        ).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def format_preferences(pairs: DataFrame, key: str = "pair_id", chosen: str = "chosen",
                       rejected: str = "rejected") -> DataFrame:
    """Prompt, completions and learned spans of every pair.

    ``chosen`` and ``rejected`` are arrays of turns (role, text) in order.
    """
    def fields(p: Column) -> Column:
        n = common_turns(p["a"], p["b"])
        rest = lambda turns: F.slice(turns, n + 1, F.size(turns))
        text = lambda turns: F.array_join(F.transform(turns, _render), "")
        return F.struct(
            n.alias("prompt_turns"), text(F.slice(p["a"], F.lit(1), n)).alias("prompt"),
            text(rest(p["a"])).alias("chosen"), _spans(rest(p["a"])).alias("chosen_spans"),
            text(rest(p["b"])).alias("rejected"), _spans(rest(p["b"])).alias("rejected_spans"))

    pair = F.struct(_clean(F.col(chosen)).alias("a"), _clean(F.col(rejected)).alias("b"))
    return (pairs.select(F.col(key), F.explode(F.array(bind(pair, fields))).alias("_formatted"))
            .select(key, "_formatted.*"))
