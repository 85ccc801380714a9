"""Dialogues of several speakers as chat data, once from the perspective of each.

For every participant of a dialogue, all its turns are rendered with that speaker as the assistant and the
others as users under their names. Only the assistant's own turns bear loss.

The result has one row per turn and perspective, ready to be joined in the order of ``turn``. No dialogue is
gathered into one row, so its length does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """``turns`` has conv_id, turn, role (the speaker) and text. Returns conv_id, perspective, turn, role
    (assistant, user or system), name, rendered, loss_start and loss_length.

    ``rendered`` is the turn as chat markup; its code points from ``loss_start`` on, ``loss_length`` of them,
    bear loss: the assistant's words and the end mark. ``narrators`` speak as the system in all
    perspectives and have none of their own. A turn without speaker comes from a user without name. A null
    text is empty. Turns without conv_id form one dialogue. Repeated turns stay repeated. A dialogue without
    participants has no perspective and gives no rows, as does an empty table. Other columns are ignored.
    """
    speaks = F.col("role").isNotNull() & ~F.col("role").isin(*narrators)
    speakers = turns.where(speaks).select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker").isin(*narrators), "system").when(own, "assistant").otherwise("user")
    name = F.when(F.col("role") == "user", F.col("speaker"))
    head = F.concat(F.lit("<|im_start|>"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    body = F.concat(F.coalesce("text", F.lit("")), F.lit("<|im_end|>"))
    trained = F.col("role") == "assistant"
    return (
        turns.select("conv_id", "turn", F.col("role").alias("speaker"), "text")
        .join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumn("role", role).withColumn("name", name).withColumns({"head": head, "body": body})
        .select(
            "conv_id", "perspective", "turn", "role", "name", F.concat("head", "body", F.lit("\n")).alias("rendered"),
            F.when(trained, F.length("head")).alias("loss_start"),
            F.when(trained, F.length("body")).otherwise(0).alias("loss_length"),
        )
    )
