"""Training-set losses of stored models, to confirm that a fit improved on
its start model (the fits' own acceptance check)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.operators import datasets, losses

# Per fit job: training rows, loss, head names and target renames.
FITS = {
    "fit_conversion_model": (datasets.dataset_baseline, "loss_cross_entropy", ["logit"], {}),
    "fit_tn_dp_model": (datasets.dataset_tn_dp, "loss_tn_dp", ["tn_logit", "dp_logit"], {}),
    "fit_delay_model": (datasets.dataset_delay_given_conversion, "loss_cross_entropy", ["logit"], {"label": "dp"}),
    "fit_exponential_delay_model": (datasets.dataset_survival, "loss_exponential_delay",
                                    ["logit", "rate_logit"], {}),
    "fit_two_head_model": (datasets.dataset_two_head, "loss_two_head_pretrain", ["in_logit", "out_logit"], {}),
}


def as_tensors(rows: DataFrame, version: int | None = None) -> dict[str, np.ndarray]:
    if version is not None:
        rows = rows.where(F.col("version") == version)
    return {r["tensor"]: np.asarray(r["vals"]).reshape(r["shape"]) for r in rows.collect()}
