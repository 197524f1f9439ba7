"""Streaming refresh of the training snapshot from recorded plays.

Each micro-batch is folded into the latest snapshot as a batch refresh would do it. The ids of
folded plays are stored with the snapshot, not in the stream's state, so a copy in a later
micro-batch, a replay after a restart or a batch refresh in between counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playrank.plans.recommender import CUTOFF, refresh_into


def start_refresh_stream(spark: SparkSession, plays: DataFrame, aliases: DataFrame, root: str,
                         cutoff: dt.datetime = CUTOFF, available_now: bool = True,
                         checkpoint: str | None = None) -> StreamingQuery:
    """Start the refresh stream over ``plays`` (a streaming frame of play events).

    The snapshot under ``root`` must exist. Progress is kept in ``checkpoint`` (default
    ``root``/_stream), so a restart resumes.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        refresh_into(spark, batch, aliases, root, cutoff, batch_id)

    writer = plays.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint or f"{root}/_stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()
