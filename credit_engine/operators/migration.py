"""How things move between states from one period to the next."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credit_engine.functions.columns import col


def state_migration(df: DataFrame, key: str, time: str, state: str, preference: Column, steps: int) -> DataFrame:
    """Moves between all pairs of states, their shares, and the shares after ``steps`` periods.

    ``time`` is a whole number, and a move leads from one period to the next;
    staying is a move too, and gaps give none.  Of several states in one period
    the one with the largest ``preference`` counts.  Rows without key, time or
    state are left out.  A state without moves keeps all that is in it.

    The table is shuffled once, by key.  What reaches the driver is one number
    per pair of states.
    """
    rows = df.where(col(key).isNotNull() & col(time).isNotNull() & col(state).isNotNull()).repartition(col(key))
    periods = rows.groupBy(col(key).alias("key"), col(time).alias("time")).agg(F.max_by(col(state), preference).alias("state"))
    later = Window.partitionBy("key").orderBy("time")
    follows = F.lead("time").over(later) == F.col("time") + 1
    counts = periods.select("state", F.when(follows, F.lead("state").over(later)).alias("next")).groupBy("state", "next").count().collect()

    states = sorted({r["state"] for r in counts})
    place = {s: i for i, s in enumerate(states)}
    moves = np.zeros((len(states), len(states)), np.int64)
    for r in counts:
        if r["next"] is not None:
            moves[place[r["state"]], place[r["next"]]] = r["count"]
    total = moves.sum(axis=1, keepdims=True)
    share = np.where(total > 0, moves / np.maximum(total, 1), np.eye(len(states)))
    after = np.linalg.matrix_power(share, steps)
    table = [(a, b, int(moves[i, j]), float(share[i, j]), float(after[i, j])) for a, i in place.items() for b, j in place.items()]
    return df.sparkSession.createDataFrame(table, "from_status string, to_status string, moves long, share double, share_later double")
