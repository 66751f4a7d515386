"""Loss values and gradients in the logits, for training inside tasks.

Each loss matches the Spark aggregate of the same name in
``belated.operators.losses``: the value is the batch mean, and the gradient
is taken with the sample weights held fixed (they are values only).  For the
weighted losses the gradient in a logit x is ((a + b) p - a) / B.
"""

from __future__ import annotations

import numpy as np


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _weighted(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[float, np.ndarray]:
    p = sigmoid(x)
    n = len(x)
    value = float(np.sum(a * softplus(-x) + b * softplus(x)) / n)
    return value, ((a + b) * p - a) / n


def _ce(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    return y * softplus(-x) + (1.0 - y) * softplus(x)


# Forms of the label-corrected loss: whether positives are weighted by their
# type (seen in time or sent again), and whether the share of fake negatives is
# estimated with the current model instead of the helper.
LABEL_CORRECTED = {"loss_label_corrected": (False, False), "loss_label_corrected_typed": (True, False),
                   "loss_label_corrected_by_model": (False, True),
                   "loss_label_corrected_typed_by_model": (True, True)}


def _weights(name: str, p: np.ndarray, pos: np.ndarray, cols: dict) -> tuple[np.ndarray, np.ndarray]:
    one, zero = np.ones_like(p), np.zeros_like(p)
    if name == "loss_cross_entropy" or name == "loss_delay_probability":
        return np.where(pos, one, zero), np.where(pos, zero, one)
    if name == "loss_fake_negative_weighted":
        return np.where(pos, 1.0 + p, zero), np.where(pos, zero, 1.0 - p * p)
    if name == "loss_fake_negative_corrected":
        return np.where(pos, one, p * p), np.where(pos, zero, 1.0 - p * p)
    if name == "loss_elapsed_weighted":
        q, t = cols["q"], cols["t"]
        return np.where(pos, 1.0 + q, zero), np.where(pos, zero, (1.0 + q) * t)
    if name in LABEL_CORRECTED:
        typed, by_model = LABEL_CORRECTED[name]
        q, t = cols["q"], cols["t"]
        den = q + 1.0 - p
        z = np.divide(q, den, out=np.zeros_like(p), where=den != 0) if by_model else 1.0 - t
        a_pos = np.where(cols["resent"] == 1, one, 1.0 + q) if typed else 2.0 + q
        return np.where(pos, a_pos, z * q), np.where(pos, zero, (1.0 - z) * (1.0 + q))
    if name == "loss_duplicate_weighted":
        r = cols["r"]
        den = 1.0 - p + r / 2.0
        neg_b = np.divide(1.0 - p, den, out=np.zeros_like(p), where=den != 0)
        return np.where(pos, 2.0 * (2.0 - r), zero), np.where(pos, zero, neg_b)
    if name == "loss_duplicate_weighted_ratios":
        q = p * cols["r"]
        a_pos = np.divide(p, p - q / 2.0, out=np.zeros_like(p), where=(p - q / 2.0) != 0)
        den = 1.0 - p + q / 2.0
        neg_b = np.divide(1.0 - p, den, out=np.zeros_like(p), where=den != 0)
        return np.where(pos, a_pos, zero), np.where(pos, zero, neg_b)
    if name == "loss_duplicate_corrected":
        r, t = cols["r"], cols["t"]
        z = 1.0 - t
        return np.where(pos, 2.0 + r, z * r), np.where(pos, zero, (1.0 - z) * (1.0 + r))
    if name == "loss_real_negative_weighted":
        q = cols["q"]
        k = 2.0 - p + q
        den = 2.0 * (1.0 - p) + q
        neg_b = np.divide(k * (1.0 - p), den, out=np.zeros_like(p), where=den != 0)
        return np.where(pos, k, zero), np.where(pos, zero, neg_b)
    raise KeyError(name)


SINGLE_HEAD = {"loss_cross_entropy", "loss_delay_probability", "loss_fake_negative_weighted",
               "loss_fake_negative_corrected", "loss_elapsed_weighted", "loss_label_corrected",
               "loss_duplicate_weighted", "loss_duplicate_weighted_ratios", "loss_duplicate_corrected",
               "loss_real_negative_weighted", *LABEL_CORRECTED}
TWO_HEAD = {"loss_exponential_delay", "loss_tn_dp", "loss_two_head_pretrain", "loss_two_head_corrected"}
# Extra per-row inputs each loss reads, besides the logits.
LOSS_INPUTS = {
    "loss_cross_entropy": ["label"], "loss_delay_probability": ["label"],
    "loss_fake_negative_weighted": ["label"], "loss_fake_negative_corrected": ["label"],
    "loss_elapsed_weighted": ["label", "q", "t"],
    **{name: ["label", "q", "t"] + (["resent"] if typed else []) for name, (typed, _) in LABEL_CORRECTED.items()},
    "loss_duplicate_weighted": ["label", "r"], "loss_duplicate_weighted_ratios": ["label", "r"],
    "loss_duplicate_corrected": ["label", "r", "t"],
    "loss_real_negative_weighted": ["label", "q"],
    "loss_exponential_delay": ["event", "duration"], "loss_tn_dp": ["tn", "dp", "pos"],
    "loss_two_head_pretrain": ["in_label", "out_label"],
    "loss_two_head_corrected": ["label", "out_label", "in_mask"],
}


def heads_for(name: str) -> int:
    return 2 if name in TWO_HEAD else 1


def head_sizes(name: str, cols: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """What the loss of each head is divided by: the number of rows, or the sum of the mask of a masked head."""
    sizes = np.full(heads_for(name), float(rows))
    if name == "loss_tn_dp":
        sizes[0] = np.sum(1.0 - cols["pos"] + cols["dp"])
    elif name == "loss_two_head_corrected":
        sizes[0] = np.sum(cols["in_mask"])
    return sizes


def loss_and_grad(name: str, logits: np.ndarray, cols: dict[str, np.ndarray],
                  duration_scale: float = 1.0) -> tuple[float, np.ndarray]:
    """Batch loss and its gradient in the logits [B, H]."""
    n = logits.shape[0]
    grad = np.zeros_like(logits)
    if name in SINGLE_HEAD:
        x = logits[:, 0]
        pos = cols["label"] == 1
        a, b = _weights(name, sigmoid(x), pos, cols)
        value, grad[:, 0] = _weighted(x, a, b)
        return value, grad
    if name == "loss_tn_dp":
        x_tn, x_dp = logits[:, 0], logits[:, 1]
        m = 1.0 - cols["pos"] + cols["dp"]
        total = m.sum()
        tn_val = float(np.sum(m * _ce(cols["tn"], x_tn)) / total) if total > 0 else 0.0
        if total > 0:
            grad[:, 0] = m * (sigmoid(x_tn) - cols["tn"]) / total
        grad[:, 1] = (sigmoid(x_dp) - cols["dp"]) / n
        return tn_val + float(np.mean(_ce(cols["dp"], x_dp))), grad
    if name == "loss_two_head_pretrain":
        x_in, x_out = logits[:, 0], logits[:, 1]
        grad[:, 0] = (sigmoid(x_in) - cols["in_label"]) / n
        grad[:, 1] = (sigmoid(x_out) - cols["out_label"]) / n
        return float(np.mean(_ce(cols["in_label"], x_in)) + np.mean(_ce(cols["out_label"], x_out))), grad
    if name == "loss_two_head_corrected":
        x_in, x_out = logits[:, 0], logits[:, 1]
        mask = cols["in_mask"].astype(np.float64)
        total = mask.sum()
        in_val = float(np.sum(mask * _ce(cols["label"], x_in)) / total) if total > 0 else 0.0
        if total > 0:
            grad[:, 0] = mask * (sigmoid(x_in) - cols["label"]) / total
        p_out = sigmoid(x_out)
        pos = cols["out_label"] == 1
        a = np.where(pos, 1.0, p_out * p_out)
        b = np.where(pos, 0.0, 1.0 - p_out * p_out)
        out_val, grad[:, 1] = _weighted(x_out, a, b)
        return in_val + out_val, grad
    if name == "loss_exponential_delay":
        x, w = logits[:, 0], logits[:, 1]
        u = cols["duration"] * duration_scale
        event = cols["event"] == 1
        lam = np.maximum(softplus(w), 1e-30)
        lam_u = lam * u
        sp_neg, sp_pos = softplus(-x), softplus(x)          # -ln p, -ln(1 - p)
        log_s = np.logaddexp(-sp_pos, -sp_neg - lam_u)
        value = np.where(event, sp_neg - np.log(lam) + lam_u, -log_s)
        p = sigmoid(x)
        dlam_dw = sigmoid(w)
        one_minus = -np.expm1(-lam_u)
        with np.errstate(divide="ignore"):
            gx_c = np.exp(-sp_neg - sp_pos + np.log(np.maximum(one_minus, 1e-300)) - log_s)
        glam_c = u * np.exp(-sp_neg - lam_u - log_s)
        grad[:, 0] = np.where(event, p - 1.0, gx_c) / n
        grad[:, 1] = np.where(event, (-1.0 / lam + u), glam_c) * dlam_dw / n
        return float(np.mean(value)), grad
    raise KeyError(f"unknown loss {name!r}")
