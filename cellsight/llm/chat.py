"""Chat training examples from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turns rendered in one row; longer conversations go on in further rows.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", context: str = "system",
                        part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once for every speaker, who becomes the assistant.

    The other speakers appear as users under their own names; turns by
    ``context`` keep that role and are nobody's point of view. ``text`` holds
    the dialogue in chat markup, and ``trained`` the character spans
    (``start``, ``stop``) of the assistant's words and end marks, which a loss
    mask keeps. Rows: conversation, ``perspective``, ``part``, ``n_turns``,
    ``text``, ``trained``. A part holds the turns numbered within one range of
    ``part_turns``, so no row or task has to hold a long conversation whole.

    Exact repeats of a turn count once; turns that share a number follow in
    order of speaker and text. A null turn number comes first, a null text is
    empty, and a null speaker is a user without a name and no point of view.
    Turns without a conversation are left out, as is a conversation in which
    nobody but ``context`` speaks. Markup inside a text is broken up by a space.
    """
    said = (turns.filter(F.col(conversation_col).isNotNull())
            .select(F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"),
                    F.replace(F.coalesce(text_col, F.lit("")), F.lit("<|im_"), F.lit("< |im_")).alias("content"))
            .distinct()
            .withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long")))
    views = said.filter(F.col("speaker") != context).select("conv", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (F.when(own, "assistant").when(F.col("speaker") == context, context)
            .when(F.col("speaker").isNull(), "user").otherwise(F.concat(F.lit("user name="), "speaker")))
    opening, closing = F.concat(F.lit("<|im_start|>"), head, F.lit("\n")), F.lit("<|im_end|>")
    order = Window.partitionBy("conv", "perspective", "part").orderBy("turn", "speaker", "content")
    lines = (said.join(views, "conv")
             .withColumn("opening", opening).withColumn("line", F.concat("opening", "content", closing, F.lit("\n")))
             .withColumn("at", F.row_number().over(order))
             .withColumn("begins", F.sum(F.length("line")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("line")))
    start = F.col("begins") + F.length("opening")
    span = F.when(own, F.struct(start.alias("start"), (F.col("begins") + F.length("line") - 1).alias("stop")))
    return (lines.groupBy("conv", "perspective", "part")
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("at", "line"))).alias("lines"),
                 F.sort_array(F.collect_list(span)).alias("trained"))
            .select(F.col("conv").alias(conversation_col), "perspective", "part", "n_turns",
                    F.array_join("lines.line", "").alias("text"), "trained"))
