"""Label rules and time filters over clean clicks (one row per click)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.operators.symbols import DAY, HOUR, Symbols, as_int


def attribute_labels(clicks: DataFrame, attr_window: float | None = DAY) -> DataFrame:
    """True attributed label at click time: conv and d < W (strict)."""
    s = Symbols(attr_window=attr_window)
    return clicks.select("click_id", s.c.alias("sample_ts"), as_int(s.y).alias("label"))


def slice_time(samples: DataFrame, start_hour: int, end_hour: int, ts: str = "sample_ts",
               width: int = HOUR) -> DataFrame:
    """Rows with start_hour*width <= ts < end_hour*width, unchanged."""
    col = F.col(ts)
    return samples.where((col >= F.lit(start_hour * width)) & (col < F.lit(end_hour * width)))


def snapshot_labels(clicks: DataFrame, snapshot: int = 30 * DAY, obs_window: float = HOUR,
                    attr_window: float | None = None) -> DataFrame:
    """Clicks before the snapshot T labelled as known at T.

    label = y and v <= T (inclusive); delayed = y and late, not censored at T.
    """
    s = Symbols(obs_window, attr_window)
    return (clicks.where((s.c >= 0) & (s.c < F.lit(snapshot)))
            .select("click_id", s.c.alias("sample_ts"),
                    as_int(s.y & s.v_before(snapshot, inclusive=True)).alias("label"),
                    as_int(s.y & s.late).alias("delayed")))


def mask_unattributed(clicks: DataFrame, attr_window: float = DAY) -> DataFrame:
    """label = conv and d <= W (inclusive of the window end)."""
    s = Symbols(attr_window=attr_window)
    return clicks.select("click_id", s.c.alias("sample_ts"),
                         as_int(s.within(attr_window, inclusive=True)).alias("label"))


def converters_only(clicks: DataFrame, attr_window: float | None = DAY) -> DataFrame:
    """Only clicks with conv and d < W, labelled 1."""
    s = Symbols(attr_window=attr_window)
    return clicks.where(s.y).select("click_id", s.c.alias("sample_ts"), F.lit(1).alias("label"))


def true_negative_labels(clicks: DataFrame, obs_window: float = HOUR) -> DataFrame:
    """Drop early converters; label 1 for clicks that never convert."""
    s = Symbols(obs_window=obs_window)
    return clicks.where(~s.early).select("click_id", s.c.alias("sample_ts"),
                                         as_int(~s.conv).alias("label"))


def delayed_positive_labels(clicks: DataFrame, obs_window: float = HOUR) -> DataFrame:
    """label = conv and d > C."""
    s = Symbols(obs_window=obs_window)
    return clicks.select("click_id", s.c.alias("sample_ts"), as_int(s.late).alias("label"))


def survival_labels(clicks: DataFrame, width: int = HOUR, use_delay: bool = False) -> DataFrame:
    """Targets censored at the end of the click's slice T = (floor(c/width)+1)*width.

    event = v < T (strict); duration = T - c seconds for every row (the
    elapsed time, also for converted clicks).  With ``use_delay`` a
    converted click's duration is its delay d instead.
    """
    s = Symbols()
    cutoff = (F.floor(s.c / F.lit(width)) + F.lit(1)) * F.lit(width)
    event = F.coalesce(s.v < cutoff, F.lit(False))
    duration = F.when(event, s.d).otherwise(cutoff - s.c) if use_delay else cutoff - s.c
    return clicks.select("click_id", s.c.alias("sample_ts"), as_int(event).alias("event"),
                         duration.cast("double").alias("duration"))
