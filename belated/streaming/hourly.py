"""A model that is scored and updated hour by hour, as hours close.

Each call takes in the hours that have closed since the last one.  An hour is
scored with the model as it was, then trained on, and its scores and its model
are written, exactly once: a call that stopped is finished first, from the
last hour that it had written, and hours that are done are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.operators.training import TrainConfig, TrainState, last_state, walk_forward, written_scores
from belated.session import folders, mark_done, path_exists


def advance_hours(spark: SparkSession, rows: DataFrame, start: dict, config: TrainConfig, work: str,
                  until: int | None = None) -> DataFrame:
    """Walk the hours before ``until`` (None: all) that are not done yet; returns the scores of all done hours.

    ``rows`` come from ``prepare_rows``, with the hour as step.  Rows of an
    hour before ``until`` must be complete.
    """
    if until is None:
        last = rows.agg(F.max("step")).first()[0]
        until = 0 if last is None else last + 1
    state, done = TrainState.fresh(start), None
    unfinished = [int(name.split("=")[1]) for name in folders(spark, work)]
    for end in sorted({*unfinished, *([until] if until > max(unfinished, default=-1) else [])}):
        run = f"{work}/until={end:010d}"
        if not path_exists(spark, run + "/_DONE"):
            own = rows.where(F.col("step") < end)
            walk_forward(spark, own if done is None else own.where(F.col("step") >= done), state, config, run)
            mark_done(spark, run)
        state, done = last_state(spark, run, state), end
    return written_scores(spark, f"{work}/*")
