"""Pretraining and evaluation sets with a ``split`` column.

Train holds clicks with 0 <= c < T and test those with T <= c < 2T (T = day
30 by default), both with sample_ts = c.  A set is produced in one pass: each
click emits a train row, a test row, or (for the helper sets whose train
range overlaps test) both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.operators.symbols import DAY, HOUR, Symbols, as_int, emit

SNAPSHOT = 30 * DAY


def _in(c: Column, lo: float, hi: float) -> Column:
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def _split(clicks: DataFrame, s: Symbols, train: dict, test: dict, t: int,
           train_range: tuple[float, float] | None = None, keep: list[str] | None = None) -> DataFrame:
    lo, hi = train_range or (0, t)
    rows = [dict(_keep=_in(s.c, lo, hi), split=F.lit("train"), sample_ts=s.c, **train),
            dict(_keep=_in(s.c, t, 2 * t), split=F.lit("test"), sample_ts=s.c, **test)]
    passthrough = ["click_id"] + [c for c in (keep or []) if c != "click_id"]
    return emit(clicks, passthrough, rows)


def dataset_baseline(clicks: DataFrame, snapshot: int = SNAPSHOT, keep: list[str] | None = None) -> DataFrame:
    """label = conv, not censored at T; resolved_ts = v, or c + 30 days for
    unconverted train clicks (NULL for unconverted test clicks)."""
    s = Symbols(attr_window=None)
    label = as_int(s.conv)
    train = dict(label=label, resolved_ts=F.coalesce(s.v, s.c + F.lit(30 * DAY)).cast("bigint"))
    test = dict(label=label, resolved_ts=s.v.cast("bigint"))
    return _split(clicks, s, train, test, snapshot, keep=keep)


def dataset_baseline_censored(clicks: DataFrame, snapshot: int = SNAPSHOT, attr_window: float | None = DAY,
                              keep: list[str] | None = None) -> DataFrame:
    """Train label uses only conversions known at T: y and v <= T; test label y."""
    s = Symbols(attr_window=attr_window)
    train = dict(label=as_int(s.y & s.v_before(snapshot, inclusive=True)))
    test = dict(label=as_int(s.y))
    return _split(clicks, s, train, test, snapshot, keep=keep)


def dataset_survival(clicks: DataFrame, snapshot: int = SNAPSHOT, keep: list[str] | None = None) -> DataFrame:
    """event = conv (not censored); train duration = (v or T) - c seconds."""
    s = Symbols(attr_window=None)
    train = dict(event=as_int(s.conv),
                 duration=(F.coalesce(s.v, F.lit(snapshot).cast("bigint")) - s.c).cast("double"))
    test = dict(event=as_int(s.conv), duration=F.lit(None).cast("double"))
    return _split(clicks, s, train, test, snapshot, keep=keep)


def _tn_dp_test(s: Symbols) -> dict:
    return dict(tn=as_int(~s.conv), dp=as_int(s.late), pos=as_int(s.conv))


def dataset_tn_dp(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                  keep: list[str] | None = None) -> DataFrame:
    """tn = not conv, dp = late, pos = conv; train spans [0, 2T), overlapping test."""
    s = Symbols(obs_window, None)
    return _split(clicks, s, _tn_dp_test(s), _tn_dp_test(s), snapshot, train_range=(0, 2 * snapshot),
                  keep=keep)


def dataset_tn_dp_censored(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                           keep: list[str] | None = None) -> DataFrame:
    """Train as known at T: tn = not conv or v > T; dp = v < T and late; pos = conv."""
    s = Symbols(obs_window, None)
    train = dict(tn=as_int(~s.conv | s.v_after(snapshot)), dp=as_int(s.v_before(snapshot) & s.late),
                 pos=as_int(s.conv))
    return _split(clicks, s, train, _tn_dp_test(s), snapshot, keep=keep)


def dataset_tn_dp_attributed(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                             attr_window: float = DAY, keep: list[str] | None = None) -> DataFrame:
    """Train as known at T under W: tn = not conv or v > T or d > W;
    dp = v < T and C < d < W; pos = v < T and d < W."""
    s = Symbols(obs_window, attr_window)
    beyond = F.coalesce(s.d > F.lit(attr_window), F.lit(False))
    train = dict(tn=as_int(~s.conv | s.v_after(snapshot) | beyond),
                 dp=as_int(s.v_before(snapshot) & s.late & s.y),
                 pos=as_int(s.v_before(snapshot) & s.y))
    return _split(clicks, s, train, _tn_dp_test(s), snapshot, keep=keep)


def dataset_two_head(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                     keep: list[str] | None = None) -> DataFrame:
    """Train known at T: label = conv and v <= T, out_label = late and v <= T,
    in_label = label - out_label; test: conv, late and early."""
    s = Symbols(obs_window, None)
    known = s.v_before(snapshot, inclusive=True)
    label, out = as_int(s.conv & known), as_int(s.late & known)
    train = dict(label=label, in_label=label - out, out_label=out)
    test = dict(label=as_int(s.conv), in_label=as_int(s.early), out_label=as_int(s.late))
    return _split(clicks, s, train, test, snapshot, keep=keep)


def _converters(clicks: DataFrame, dp: Column, s: Symbols, snapshot: int, keep) -> DataFrame:
    train = dict(dp=as_int(dp), pos=F.lit(None).cast("int"))
    test = dict(dp=as_int(dp), pos=F.lit(1))
    return _split(clicks.where(s.conv), s, train, test, snapshot, keep=keep)


def dataset_delay_given_conversion(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                                   keep: list[str] | None = None) -> DataFrame:
    """Converters only; dp = late; pos = 1 in test, NULL in train."""
    s = Symbols(obs_window, None)
    return _converters(clicks, s.late, s, snapshot, keep)


def dataset_delay_attributed(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                             attr_window: float = DAY, keep: list[str] | None = None) -> DataFrame:
    """Converters only; dp = C < d < W."""
    s = Symbols(obs_window, attr_window)
    return _converters(clicks, s.late & s.y, s, snapshot, keep)


def dataset_two_head_eval(clicks: DataFrame, snapshot: int = SNAPSHOT, obs_window: float = HOUR,
                          keep: list[str] | None = None) -> DataFrame:
    """Test period only: label = conv, out_label = late (no W), in_label = early."""
    s = Symbols(obs_window, None)
    extra = [c for c in (keep or []) if c != "click_id"]
    return (clicks.where(_in(s.c, snapshot, 2 * snapshot))
            .select("click_id", *extra, s.c.alias("sample_ts"), as_int(s.conv).alias("label"),
                    as_int(s.late).alias("out_label"), as_int(s.early).alias("in_label")))
