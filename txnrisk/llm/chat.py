"""Render a dialogue from the view of each of its speakers.

A conversation of several people teaches a model once for every participant:
that speaker's turns become the assistant's, to be learned, and everyone else's
become turns of users under their own names, to be read only.

Very long conversations are cut into parts by turn number, so that no task has
to hold one whole.

Defined results: turns are ordered by number, then speaker, then text; a null
number comes first. Turns with a null or blank speaker are spoken by
``someone``, who gets a view like the rest. Null texts are empty messages.
Turns with a null conversation belong together as one. Repeated rows stay
repeated. Columns other than the four named ones are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def rotate_views(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """Each conversation (``conv_id, turn, role, text``) once for each participant.

    Returns ``conv_id``, ``assistant`` (whose view it is), ``part`` (turn
    numbers from ``part * part_turns`` on), ``n_turns``, the rendered ``text``,
    and ``learned``: the ranges of its characters, ``start`` to ``stop``, that the
    model is to produce. All else is masked.
    """
    said = turns.select(
        F.col("conv_id"),
        F.floor(F.coalesce("turn", F.lit(0)) / part_turns).alias("part"),
        F.struct(
            F.col("turn"),
            F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("someone")).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    # One short list of names for each conversation, however many turns it has.
    people = said.groupBy(F.col("conv_id").alias("of_conv")).agg(F.collect_set("said.speaker").alias("people"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("said"))
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of_conv"))).withColumn("assistant", F.explode("people"))

    def rendered(turn):
        own = turn.speaker == F.col("assistant")
        head = F.when(own, F.lit("<|assistant|>\n")).otherwise(F.concat(F.lit("<|user name="), turn.speaker, F.lit("|>\n")))
        # The end mark is learned with the text: the model has to know when to stop.
        return F.struct(head.alias("head"), F.concat(turn.text, F.lit("<|end|>")).alias("body"), own.alias("own"))

    def placed(done, message):
        start = done.at + F.length(message["head"])
        stop = start + F.length(message["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(message["own"], F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("spans"))
    return views.withColumn("messages", F.transform("said", rendered)).select(
        "conv_id",
        "assistant",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("messages", nothing, placed).spans.alias("learned"),
    )
