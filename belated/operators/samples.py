"""Sample policies: how a click becomes one to three training rows.

A click's label is not final when the learner first sees it.  Each policy
decides when rows are shown (``sample_ts``) and with which label, and some
re-send a click as a positive once its conversion arrives.  All policies are
one narrow pass (``emit``): no shuffle, whole-stage codegen.

Every function takes clean clicks (``click_id, click_ts, conv_ts, ...``),
the observation window C and attribution window W in seconds (W None means
unbounded) and ``keep``, extra input columns copied to every output row
(for example the encoded features).  Output columns: ``click_id``, ``keep``,
``emission`` (the row's number within its click), ``sample_ts``, ``label``
and any policy flags.  With ``available=True`` they also give
``available_ts``: the later of ``sample_ts`` and the time at which the label is
known, so that training can avoid looking ahead.  A positive is known at its
conversion, a negative once no conversion can change it; under an unbounded
attribution window some negatives are never known (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.operators.symbols import DAY, HOUR, Symbols, as_int, emit


def _t() -> Column:
    return F.lit(True)


def _row(keep: Column, emission: int, ts: Column, label: Column, wait: float | None, **flags: Column) -> dict:
    """One output row; ``wait`` is how long after the click a label of 0 is settled (None: never)."""
    s = Symbols()
    settled = F.lit(None).cast("bigint") if wait is None else s.c + F.lit(int(wait))
    known = F.when(F.coalesce(label, F.lit(False)), s.v).otherwise(settled)
    row = {"_keep": keep, "emission": F.lit(emission), "sample_ts": ts.cast("bigint"),
           "available_ts": F.when(known.isNotNull(), F.greatest(ts, known)).cast("bigint"),
           "label": as_int(label)}
    row.update({k: as_int(v) for k, v in flags.items()})
    return row


def _pass(keep: list[str] | None) -> list[str]:
    return ["click_id"] + [c for c in (keep or []) if c != "click_id"]


def _emit(clicks: DataFrame, keep: list[str] | None, available: bool, rows: list[dict]) -> DataFrame:
    if not available:
        rows = [{k: v for k, v in r.items() if k != "available_ts"} for r in rows]
    return emit(clicks, _pass(keep), rows)


def _finite(attr_window: float | None, name: str) -> float:
    if attr_window is None:
        raise ValueError(f"{name} needs a finite attribution window")
    return attr_window


def samples_window_only(clicks: DataFrame, obs_window: float = HOUR, attr_window: float | None = DAY,
                        keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """One row at click time, positive only if y and early; never corrected."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [_row(_t(), 1, s.c, s.y & s.early, obs_window)])


def samples_fake_negative(clicks: DataFrame, obs_window: float = HOUR, attr_window: float | None = DAY,
                          keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Every click as a negative at c; attributed converters re-sent at v."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [
        _row(_t(), 1, s.c, F.lit(False), 0),
        _row(s.y, 2, s.v, _t(), 0)])


def samples_elapsed(clicks: DataFrame, obs_window: float = HOUR, attr_window: float | None = DAY,
                    keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Label after waiting C: (y and early) at c; late attributed ones re-sent at v."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [
        _row(_t(), 1, s.c, s.y & s.early, obs_window),
        _row(s.y & s.late, 2, s.v, _t(), 0)])


def samples_elapsed_flagged(clicks: DataFrame, obs_window: float = HOUR,
                            attr_window: float | None = DAY, keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """samples_elapsed with is_fake_negative and is_immediate on the first row."""
    s = Symbols(obs_window, attr_window)
    no = F.lit(False)
    return _emit(clicks, keep, available, [
        _row(_t(), 1, s.c, s.y & s.early, obs_window, is_fake_negative=s.y & s.late, is_immediate=s.y & s.early),
        _row(s.y & s.late, 2, s.v, _t(), 0, is_fake_negative=no, is_immediate=no)])


def samples_elapsed_true_label(clicks: DataFrame, obs_window: float = HOUR,
                               attr_window: float | None = DAY, keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Click-time rows carry y (hindsight); late attributed ones re-sent at v."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [_row(_t(), 1, s.c, s.y, attr_window), _row(s.y & s.late, 2, s.v, _t(), 0)])


def samples_two_head(clicks: DataFrame, obs_window: float = HOUR, attr_window: float | None = DAY,
                     keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """samples_elapsed with (out_label, in_mask) = (0, 1) first, (1, 0) on the copy."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [
        _row(_t(), 1, s.c, s.y & s.early, obs_window, out_label=F.lit(False), in_mask=_t()),
        _row(s.y & s.late, 2, s.v, _t(), 0, out_label=_t(), in_mask=F.lit(False))])


def samples_duplicate_all(clicks: DataFrame, obs_window: float = HOUR, attr_window: float | None = DAY,
                          keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Two rows per click: early label at c, then 1 at v if y, else 0 at c + W."""
    w = _finite(attr_window, "samples_duplicate_all")
    s = Symbols(obs_window, w)
    second_ts = F.when(s.y, s.v).otherwise(s.c + F.lit(int(w)))
    return _emit(clicks, keep, available, [_row(_t(), 1, s.c, s.early, obs_window), _row(_t(), 2, second_ts, s.y, w)])


def samples_duplicate_at_conversion(clicks: DataFrame, obs_window: float = HOUR,
                                    attr_window: float | None = DAY,
                                    keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Hindsight: 1 at v if early else 0 at c; then y at coalesce(v, c)."""
    s = Symbols(obs_window, attr_window)
    first_ts = F.when(s.early, s.v).otherwise(s.c)
    return _emit(clicks, keep, available, [
        _row(_t(), 1, first_ts, s.early, obs_window),
        _row(_t(), 2, F.coalesce(s.v, s.c), s.y, attr_window)])


def samples_duplicate_at_click(clicks: DataFrame, obs_window: float = HOUR,
                               attr_window: float | None = DAY, keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Hindsight: both rows at c, early label then y."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [_row(_t(), 1, s.c, s.early, obs_window), _row(_t(), 2, s.c, s.y, attr_window)])


def samples_wait_and_confirm(clicks: DataFrame, obs_window: float = HOUR,
                             attr_window: float | None = DAY, keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Each row once knowable: (y and early) at c + C; 1 at v if late (W not
    applied); 0 at c + W if the click never converts or converts after W."""
    w = _finite(attr_window, "samples_wait_and_confirm")
    s = Symbols(obs_window, w)
    unconfirmed = ~s.conv | F.coalesce(s.d > F.lit(w), F.lit(False))
    return _emit(clicks, keep, available, [
        _row(_t(), 1, s.c + F.lit(int(obs_window)), s.y & s.early, obs_window),
        _row(s.late, 2, s.v, _t(), 0),
        _row(unconfirmed, 3, s.c + F.lit(int(w)), F.lit(False), w)])


def samples_move_delayed(clicks: DataFrame, obs_window: float = HOUR, attr_window: float | None = DAY,
                         keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """One row: y at v if late, otherwise 0 at c (early converters get 0)."""
    s = Symbols(obs_window, attr_window)
    return _emit(clicks, keep, available, [_row(_t(), 1, F.when(s.late, s.v).otherwise(s.c), s.late & s.y, attr_window)])


def samples_horizon(clicks: DataFrame, obs_window: float = HOUR, horizon: float = DAY,
                    keep: list[str] | None = None, available: bool = False) -> DataFrame:
    """Labels known up to horizon H at c; conversions beyond H re-sent at v.

    W is unbounded (y = conv).  Flags (delayed, is_immediate) as in the
    elapsed policies; the re-sent row is (1, 1, 0).
    """
    s = Symbols(obs_window, None)
    in_h = F.coalesce(s.d <= F.lit(horizon), F.lit(False))
    beyond = F.coalesce(s.d > F.lit(horizon), F.lit(False))
    return _emit(clicks, keep, available, [
        _row(_t(), 1, s.c, s.y & in_h, horizon, delayed=s.y & s.late & in_h, is_immediate=s.y & s.early),
        _row(beyond, 2, s.v, _t(), 0, delayed=_t(), is_immediate=F.lit(False))])


POLICIES = {
    "samples_window_only": samples_window_only,
    "samples_fake_negative": samples_fake_negative,
    "samples_elapsed": samples_elapsed,
    "samples_elapsed_flagged": samples_elapsed_flagged,
    "samples_elapsed_true_label": samples_elapsed_true_label,
    "samples_two_head": samples_two_head,
    "samples_duplicate_all": samples_duplicate_all,
    "samples_duplicate_at_conversion": samples_duplicate_at_conversion,
    "samples_duplicate_at_click": samples_duplicate_at_click,
    "samples_wait_and_confirm": samples_wait_and_confirm,
    "samples_move_delayed": samples_move_delayed,
    "samples_horizon": samples_horizon,
}
