"""NumPy kernel of the linear conversion model, used inside Spark tasks.

The model maps a click's encoded inputs - 8 one-hot slots and up to 9
category buckets - to ``H`` logits:

    logit_h = bias_h + sum_j kernel[slot_j, h]
              + sum_k sum_e emb_k[bucket_k, e] * kernel[1488 + 8k + e, h]

Embeddings and kernel train together.  Parameters live in one flat float64
vector so that Adam and parameter averaging treat them uniformly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_SLOTS = 1488
EMBED_DIM = 8
CAT_BUCKETS = [512, 128, 256, 256, 64, 256, 256, 16, 256]
INPUT_DIM = NUM_SLOTS + EMBED_DIM * len(CAT_BUCKETS)
# The buckets of all categories, numbered through; the number after the last stands for a missing category.
BUCKETS = sum(CAT_BUCKETS)
CAT_STARTS = [sum(CAT_BUCKETS[:k]) for k in range(len(CAT_BUCKETS))]


@dataclass
class Layout:
    """Offsets of each tensor inside the flat parameter vector."""

    heads: int

    @property
    def names(self) -> list[str]:
        return ["dense/kernel", "dense/bias"] + [f"emb/cat_{k}" for k in range(len(CAT_BUCKETS))]

    def shapes(self) -> dict[str, tuple[int, ...]]:
        s = {"dense/kernel": (INPUT_DIM, self.heads), "dense/bias": (self.heads,)}
        for k, n in enumerate(CAT_BUCKETS):
            s[f"emb/cat_{k}"] = (n, EMBED_DIM)
        return s

    def offsets(self) -> dict[str, tuple[int, int]]:
        out, pos = {}, 0
        for name in self.names:
            size = int(np.prod(self.shapes()[name]))
            out[name] = (pos, pos + size)
            pos += size
        return out

    @property
    def size(self) -> int:
        return max(e for _, e in self.offsets().values())

    def flatten(self, tensors: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([np.asarray(tensors[n], dtype=np.float64).ravel() for n in self.names])

    def unflatten(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        shapes = self.shapes()
        return {n: flat[a:b].reshape(shapes[n]) for n, (a, b) in self.offsets().items()}


def heads_of(tensors: dict[str, np.ndarray]) -> int:
    return int(np.asarray(tensors["dense/bias"]).shape[0])


def effective_weights(tensors: dict[str, np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Collapse the embeddings: per head, one weight per one-hot slot and one
    per category bucket.  Returns (slot weights [1488, H], per-category bucket
    weights [n_k, H], bias [H])."""
    kernel = np.asarray(tensors["dense/kernel"], dtype=np.float64)
    slot_w = kernel[:NUM_SLOTS]
    cat_w = []
    for k in range(len(CAT_BUCKETS)):
        rows = kernel[NUM_SLOTS + EMBED_DIM * k: NUM_SLOTS + EMBED_DIM * (k + 1)]
        cat_w.append(np.asarray(tensors[f"emb/cat_{k}"], dtype=np.float64) @ rows)
    return slot_w, cat_w, np.asarray(tensors["dense/bias"], dtype=np.float64)


class LinearModel:
    """Forward and backward passes over a batch of encoded rows."""

    def __init__(self, layout: Layout):
        self.layout = layout
        self.off = layout.offsets()

    def view(self, flat: np.ndarray, name: str) -> np.ndarray:
        a, b = self.off[name]
        return flat[a:b].reshape(self.layout.shapes()[name])

    def forward(self, flat: np.ndarray, slots: np.ndarray, cats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """slots [B, 8] int, cats [B, 9] int (-1 = missing) -> logits [B, H], and the buckets numbered through.

        The model is linear in its inputs, so each slot and bucket has one weight per head, whatever the rows."""
        kernel = self.view(flat, "dense/kernel")
        weights = np.zeros((BUCKETS + 1, kernel.shape[1]))
        for k, lo in enumerate(CAT_STARTS):
            rows = kernel[NUM_SLOTS + EMBED_DIM * k: NUM_SLOTS + EMBED_DIM * (k + 1)]
            weights[lo:lo + CAT_BUCKETS[k]] = self.view(flat, f"emb/cat_{k}") @ rows
        buckets = cats + np.array(CAT_STARTS[:cats.shape[1]])
        buckets[cats < 0] = BUCKETS
        # Adding up columns takes a few long sums; along each row it would be many short ones.
        logits = [sum(kernel[:NUM_SLOTS, h].take(slots).T) + sum(weights[:, h].take(buckets).T) for h in range(kernel.shape[1])]
        return np.stack(logits, axis=1) + self.view(flat, "dense/bias"), buckets

    def backward(self, flat: np.ndarray, slots: np.ndarray, buckets: np.ndarray, grad_logits: np.ndarray,
                 l2: float) -> np.ndarray:
        """Gradient of sum(grad_logits * logits) + l2 * sum(kernel^2) in the flat vector."""
        grad = np.zeros_like(flat)
        kernel, g_kernel = self.view(flat, "dense/kernel"), self.view(grad, "dense/kernel")

        def summed(at: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(at.ravel(), weights=np.repeat(g, at.shape[1]), minlength=size)
                             for g in grad_logits.T], axis=1)

        # After these sums by slot and by bucket, the work does not depend on the number of rows.
        g_kernel[:NUM_SLOTS], sums = summed(slots, NUM_SLOTS), summed(buckets, BUCKETS + 1)
        self.view(grad, "dense/bias")[:] = grad_logits.sum(axis=0)
        for k, lo in enumerate(CAT_STARTS):
            rows = slice(NUM_SLOTS + EMBED_DIM * k, NUM_SLOTS + EMBED_DIM * (k + 1))
            own = sums[lo:lo + CAT_BUCKETS[k]]
            g_kernel[rows] = self.view(flat, f"emb/cat_{k}").T @ own
            self.view(grad, f"emb/cat_{k}")[:] = own @ kernel[rows].T
        if l2:
            g_kernel += 2.0 * l2 * kernel
        return grad


@dataclass
class Adam:
    """Adam with the bias correction folded into the step size and epsilon
    added to the root of the second moment."""

    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    def step(self, flat: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray, t: int) -> int:
        t += 1
        m *= self.beta1
        m += (1.0 - self.beta1) * grad
        v *= self.beta2
        v += (1.0 - self.beta2) * grad * grad
        lr_t = self.lr * np.sqrt(1.0 - self.beta2 ** t) / (1.0 - self.beta1 ** t)
        flat -= lr_t * m / (np.sqrt(v) + self.eps)
        return t
