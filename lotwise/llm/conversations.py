"""Conversations as one row each, the form that the conversation operators take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a turn's id: 12 of a hash of its role and text, then the text's code points.
ID_BYTES = 16


def gather(rows: DataFrame, null: str = "") -> DataFrame:
    """(conv_id, turns) of rows (conv_id, turn, role, text); other columns are left out.

    ``turns`` holds (turn, role, text) by turn, nulls first; rows of one turn follow by
    role and text. ``null`` stands in for a null role or text. Rows without a conv_id
    belong to no conversation. A conversation must fit into one row.
    """
    parts = F.struct("turn", *(F.coalesce(c, F.lit(null)).alias(c) for c in ("role", "text")))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(parts)).alias("turns")))


def with_key(conversations: DataFrame) -> DataFrame:
    """Adds ``key``: the turns' ids in a row, each of ``ID_BYTES`` bytes, big-endian.

    Keys order conversations so that those which share their first turns are neighbours.
    A null role or text counts as empty, a null array as one without turns.
    """
    def turn_id(t):
        role, text = F.coalesce(t.role, F.lit("")), F.coalesce(t.text, F.lit(""))
        # the hash of the role is of fixed length, so role and text can't run together
        same = F.sha2(F.concat(F.sha2(role, 256), text), 256)
        return F.concat(F.substring(same, 1, 24), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    ids = F.array_join(F.transform("turns", turn_id), "")
    return conversations.withColumn("key", F.unhex(F.coalesce(ids, F.lit(""))))
