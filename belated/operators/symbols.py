"""The per-click symbols every label rule is written in.

With c = click time, v = conversion time (NULL if none) and d = v - c:
conv = v is not NULL; y = conv and d < W (W unbounded when None);
early = conv and d <= C; late = conv and d > C.  Every comparison with a
NULL v is false, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def _f(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


class Symbols:
    """Column expressions for c, v, d and the label predicates."""

    def __init__(self, obs_window: int | float = HOUR, attr_window: int | float | None = DAY,
                 click: str = "click_ts", conv: str = "conv_ts"):
        self.C = obs_window
        self.W = attr_window
        self.c = F.col(click)
        self.v = F.col(conv)
        self.d = self.v - self.c

    @property
    def conv(self) -> Column:
        return self.v.isNotNull()

    def within(self, w: int | float | None, inclusive: bool = False) -> Column:
        if w is None:
            return self.conv
        return _f(self.d <= F.lit(w)) if inclusive else _f(self.d < F.lit(w))

    @property
    def y(self) -> Column:
        return self.within(self.W)

    @property
    def early(self) -> Column:
        return _f(self.d <= F.lit(self.C))

    @property
    def late(self) -> Column:
        return _f(self.d > F.lit(self.C))

    def v_before(self, t: int | float, inclusive: bool = False) -> Column:
        return _f(self.v <= F.lit(t)) if inclusive else _f(self.v < F.lit(t))

    def v_after(self, t: int | float) -> Column:
        return _f(self.v > F.lit(t))


def as_int(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def emit(df: DataFrame, passthrough: list[str], rows: list[dict[str, Column]]) -> DataFrame:
    """Turn each input row into 0..len(rows) output rows in one pass.

    Each element of ``rows`` maps output column names to expressions and
    must contain ``_keep``, a boolean saying whether that row is emitted.
    The rows become an array of structs that ``inline`` unpacks: a narrow,
    single-stage generator with no shuffle.
    """
    names = list(rows[0].keys())
    structs = [F.struct(*[r[n].alias(n) for n in names]) for r in rows]
    out = df.select(*passthrough, F.inline(F.array(*structs)))
    return out.where(F.col("_keep")).drop("_keep")
