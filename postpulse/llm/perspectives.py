"""Chat training texts from every speaker's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one text spans; longer dialogues continue in further parts.
TURNS = 512


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrator: str = "system",
) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as the assistant.

    Everyone else becomes a user with a name; turns of `narrator` stay system
    turns, and the narrator is no participant.  Returns (conv_id, speaker, part,
    n_turns, text, loss_spans): loss_spans holds the [start, stop) character
    positions of what the speaker says, closing mark included, which are the
    places to train on.  Where a dialogue opens with a turn of `narrator`, its later
    parts repeat that turn in front; n_turns does not count it there.

    A turn is `<|im_start|>assistant`, `<|im_start|>user name=...` or
    `<|im_start|>system`, a line break, the text and `<|im_end|>`.  `<|` in
    texts and names is written `< |`, and line breaks in names are blanks, so that
    nobody can forge a mark or a message.  Turns
    with equal numbers stand in order of speaker and text; repeated rows are
    kept.  A null text is empty, a null speaker is a user named `unknown` and no
    participant, a null turn number comes first.  Rows without a conversation id
    are dialogues of one turn each.  Other columns are not read.
    """
    rows = turns.select(
        F.col(f"`{conversation_col}`").alias("conv"),
        F.coalesce(F.col(f"`{turn_col}`").cast("long"), F.lit(-1)).alias("turn"),
        F.col(f"`{speaker_col}`").cast("string").alias("speaker"),
        F.coalesce(F.replace(F.col(f"`{text_col}`"), F.lit("<|"), F.lit("< |")), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("alone", F.when(F.col("conv").isNull(), F.xxhash64("turn", "speaker", "text")).otherwise(0))
    rows = rows.withColumn("part", F.greatest(F.floor(F.col("turn") / TURNS), F.lit(0)))
    keys = ["conv", "alone", "part"]
    dialogues = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    # Equal rows without a conversation share a group, but not a dialogue.
    single = F.transform("turns", lambda turn: F.array(turn))
    dialogues = dialogues.withColumn("turns", F.explode(F.when(F.col("conv").isNull(), single).otherwise(F.array("turns"))))
    first = F.min(F.struct("turn", "speaker", "text", "part")).alias("first")
    openings = rows.where(F.col("conv").isNotNull()).groupBy("conv").agg(first, F.max("part").alias("last"))
    openings = openings.where((F.col("first.speaker") == narrator) & (F.col("last") > F.col("first.part")))
    openings = openings.select("conv", F.col("first.part").alias("opened"), F.array(F.struct("first.turn", "first.speaker", "first.text")).alias("opening"))
    dialogues = dialogues.join(openings, "conv", "left").withColumn("n_turns", F.size("turns"))
    later = F.col("part") > F.col("opened")
    dialogues = dialogues.withColumn("turns", F.when(later, F.concat("opening", "turns")).otherwise(F.col("turns")))
    speakers = rows.where(F.col("speaker").isNotNull() & (F.col("speaker") != narrator))
    speakers = speakers.select("conv", "alone", F.col("speaker").alias("own")).distinct()
    same = dialogues["conv"].eqNullSafe(speakers["conv"]) & (dialogues["alone"] == speakers["alone"])
    rotated = dialogues.join(speakers, same).select(dialogues["conv"], "part", "own", "n_turns", "turns")

    def said(t):
        name = F.translate(F.coalesce(t["speaker"], F.lit("unknown")), "\r\n", "  ")
        name = F.replace(name, F.lit("<|"), F.lit("< |"))
        own = t["speaker"].eqNullSafe(F.col("own"))
        who = F.when(own, "assistant").when(t["speaker"] == narrator, "system").otherwise(F.concat(F.lit("user name="), name))
        return F.struct(
            F.concat(F.lit("<|im_start|>"), who, F.lit("\n")).alias("head"),
            F.concat(t["text"], F.lit("<|im_end|>\n")).alias("body"),
            own.alias("own"),
        )

    def step(state, t):
        start = state["at"] + F.length(t["head"])
        stop = start + F.length(t["body"])
        span = F.struct(start.alias("start"), (stop - 1).alias("stop"))
        return F.struct(stop.alias("at"), F.when(t["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, stop: int>>) AS spans)")
    rotated = rotated.withColumn("turns", F.transform("turns", said))
    return rotated.select(
        F.col("conv").alias("conv_id"),
        F.col("own").alias("speaker"),
        "part",
        "n_turns",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("turns", empty, step, lambda state: state["spans"]).alias("loss_spans"),
    )
