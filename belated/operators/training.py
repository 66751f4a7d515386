"""Distributed training of linear conversion models.

Rows never leave the executors; only parameters and summed gradients, whose
size is that of the model, reach the driver.

A step (an hour of a backtest, or an epoch of a fit) scores its test rows with
the current parameters, then updates these with each mini-batch of its
training rows, in order.  Every row of a step has changed the model before the
next step is scored.  What is computed does not depend on how it is spread:

* all executors sort the rows and pack them into arrays, so that walking them
  costs little more than the arithmetic;
* consecutive steps that hold few rows are walked by one task, which a single
  Spark job starts;
* a larger step is walked by several tasks in turn.  Each takes whole
  mini-batches and hands the model on;
* a mini-batch that is too large for one task is spread over many.  Each sums
  the gradient of its share, Spark adds the sums up by parameter, and the
  driver updates the model once.

A step gives at most ``updates`` mini-batches; beyond that they grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated.functions.gradients import LOSS_INPUTS, head_sizes, heads_for, loss_and_grad
from belated.functions.linear import Adam, Layout, LinearModel, heads_of
from belated.operators.features import FEATURES, packed_features, unpacked_arrays
from belated.session import folders, mark_done, path_exists, ship_package

OUT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("click_id", T.LongType()),
    T.StructField("emission", T.IntegerType()),
    T.StructField("s0", T.DoubleType()),
    T.StructField("s1", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("flat", T.ArrayType(T.DoubleType())),
    T.StructField("m", T.ArrayType(T.DoubleType())),
    T.StructField("v", T.ArrayType(T.DoubleType())),
    T.StructField("t", T.LongType()),
    T.StructField("model", T.ArrayType(T.FloatType())),
])
GRADIENT_SCHEMA = "at int, g double"
SCORES = ["step", "click_id", "emission", "s0", "s1"]
# Consecutive rows of one step and role in one value; ``at`` numbers the packs in the order of their rows.
PACKED_SCHEMA = "at long, step long, role int, n long, data binary"
FLUSH_ROWS, FLUSH_MODELS = 50_000, 50
# Steps whose packs share a folder of a layout.
FOLDER_STEPS = 120
ORDER = ["step", "role", "o1", "o2", "o3", "click_id", "emission"]


@dataclass
class TrainConfig:
    """Optimiser and batching settings; defaults are the published ones.

    ``updates`` bounds the mini-batches of a step.  ``rows_per_task`` and
    ``steps_per_block`` bound what one task walks and writes at once; they do
    not change the result.
    """

    loss: str | None
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7
    batch_size: int = 1024
    l2: float = 1e-6
    updates: int = 256
    rows_per_task: int = 4_000_000
    steps_per_block: int = 120
    duration_scale: float = 1.0

    def batch_rows(self, rows: int) -> int:
        """Rows of each mini-batch of a step with so many training rows."""
        return max(self.batch_size, ceil(rows / self.updates))

    @property
    def inputs(self) -> list[str]:
        return LOSS_INPUTS.get(self.loss, []) if self.loss else []


@dataclass
class TrainState:
    """Parameters (flat), Adam moments and step count of one model."""

    heads: int
    flat: np.ndarray
    m: np.ndarray
    v: np.ndarray
    t: int = 0

    @classmethod
    def fresh(cls, tensors: dict[str, np.ndarray]) -> "TrainState":
        layout = Layout(heads_of(tensors))
        flat = layout.flatten(tensors)
        return cls(layout.heads, flat, np.zeros_like(flat), np.zeros_like(flat), 0)

    @property
    def layout(self) -> Layout:
        return Layout(self.heads)

    def tensors(self) -> dict[str, np.ndarray]:
        return {k: v.copy() for k, v in self.layout.unflatten(self.flat).items()}


@dataclass
class BlockResult:
    """What a block left: the state, all written rows, and the number and mean loss of its training rows."""

    state: TrainState
    output: DataFrame
    rows: int
    loss: float


ARROW_SCHEMA = pa.schema([
    ("kind", pa.string()), ("step", pa.int64()), ("click_id", pa.int64()), ("emission", pa.int32()), ("s0", pa.float64()),
    ("s1", pa.float64()), ("n", pa.int64()), ("loss", pa.float64()), ("flat", pa.list_(pa.float64())),
    ("m", pa.list_(pa.float64())), ("v", pa.list_(pa.float64())), ("t", pa.int64()), ("model", pa.list_(pa.float32()))])
Rows = dict[str, np.ndarray]


def _frame(kind: str, size: int, **cols) -> pa.RecordBatch:
    """Output rows with every output column; NaN and columns that are not given are null."""
    cols["kind"] = [kind] * size
    return pa.RecordBatch.from_arrays([
        pa.array(cols[f.name], f.type, from_pandas=True) if f.name in cols else pa.nulls(size, f.type)
        for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted rows of a task as packs in the form of PACKED_SCHEMA."""
    at = TaskContext.get().partitionId() << 32
    for batch in batches:
        step, role = (batch.column(c).to_numpy() for c in ("step", "role"))
        features = unpacked_arrays({c: batch.column(c).to_numpy() for c in FEATURES})
        lists = {c: pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]) for c, x in zip(("slots", "cats"), features)}
        own = {c: batch.column(c) for c in batch.schema.names if c not in ("step", "role", *FEATURES)}
        rows = pa.RecordBatch.from_pydict({**own, **lists})
        edges = np.flatnonzero(np.diff(step, prepend=-1, append=-1) | np.diff(role, prepend=-1, append=-1)).tolist() if len(step) else []
        for a, b in zip(edges[:-1], edges[1:]):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema) as writer:
                writer.write_batch(rows.slice(a, b - a))
            yield pa.RecordBatch.from_pydict({"at": [at], "step": [step[a]], "role": pa.array([role[a]], pa.int32()), "n": [b - a],
                                              "data": pa.array([out.getvalue().to_pybytes()], pa.binary())})
            at += 1


def packed(rows: DataFrame) -> DataFrame:
    """Rows of :func:`prepare_rows`, sorted and packed by all executors."""
    spread = rows.where("step IS NOT NULL").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    return spread.drop("o1", "o2", "o3").mapInArrow(_pack, PACKED_SCHEMA)


def _unpack(data: pa.Scalar) -> Rows:
    """The columns of a pack as arrays; lists become a matrix with a line for each row."""
    batch = pa.ipc.open_stream(data.as_buffer()).read_next_batch()
    return {name: column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if pa.types.is_fixed_size_list(column.type)
            else column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}


def _packs(batches: Iterator[pa.RecordBatch], cuts: dict[int, slice]) -> Iterator[tuple[int, int, Rows]]:
    """Step, role and rows of each pack; of those in ``cuts`` only a part."""
    for batch in batches:
        for at, step, role, data in zip(*(batch.column(c).to_pylist() for c in ("at", "step", "role")), batch.column("data")):
            yield step, role, _cut(_unpack(data), cuts.get(at, slice(None)))


def _cut(rows: Rows, part: slice) -> Rows:
    return {c: x[part] for c, x in rows.items()}


def _joined(parts: list[Rows]) -> Rows:
    return parts[0] if len(parts) == 1 else {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}


def _scores(step: np.ndarray, rows: Rows, logits: np.ndarray) -> pa.RecordBatch:
    second = {"s1": logits[:, 1]} if logits.shape[1] > 1 else {}
    return _frame("score", len(logits), step=step, click_id=rows["click_id"], emission=rows["emission"], s0=logits[:, 0], **second)


class _Walk:
    """One task's walk over the rows of some steps, in order."""

    def __init__(self, config: TrainConfig, heads: int, start: dict):
        self.config, self.model, self.batches = config, LinearModel(Layout(heads)), start["batches"]
        self.flat, self.m, self.v, self.t = start["flat"].copy(), start["m"].copy(), start["v"].copy(), int(start["t"])
        self.adam = Adam(config.lr, config.beta1, config.beta2, config.eps)
        self.n, self.loss_sum, self.step = 0, 0.0, None
        self.rest: list[Rows] = []
        self.waiting, self.scored, self.after = 0, [], {}

    def take(self, step: int, role: int, rows: Rows) -> None:
        """Score the rows or train on them; an unfinished mini-batch waits for more rows of its step."""
        if step != self.step:
            self.end_step()
            self.step = step
        n = len(rows["click_id"])
        if role == 0:
            own = {c: rows[c] for c in ("click_id", "emission")}
            self.scored.append({**own, "step": np.full(n, step), "logits": self.model.forward(self.flat, rows["slots"], rows["cats"])[0]})
        elif self.config.loss:
            self.rest.append(rows)
            self.waiting += n
            size = self.batches[step]
            if self.waiting >= size:
                rows, end = _joined(self.rest), self.waiting // size * size
                for lo in range(0, end, size):
                    self._train(_cut(rows, slice(lo, lo + size)))
                self.rest, self.waiting = [_cut(rows, slice(end, None))], self.waiting - end

    def end_step(self) -> None:
        if self.waiting:
            self._train(_joined(self.rest))
        self.rest, self.waiting = [], 0
        if self.step is not None:
            self.after[self.step] = self.flat.astype(np.float32)

    def _train(self, rows: Rows) -> None:
        logits, buckets = self.model.forward(self.flat, rows["slots"], rows["cats"])
        value, g = loss_and_grad(self.config.loss, logits, rows, self.config.duration_scale)
        grad = self.model.backward(self.flat, rows["slots"], buckets, g, self.config.l2)
        self.t = self.adam.step(self.flat, grad, self.m, self.v, self.t)
        self.loss_sum += value * len(logits)
        self.n += len(logits)

    def flush(self, rows: int = 0, models: int = 0) -> Iterator[pa.RecordBatch]:
        """Scores and models after each step, once there are more than so many: each frame costs more to pass on than to compute."""
        if sum(len(s["step"]) for s in self.scored) > rows:
            found, self.scored = _joined(self.scored), []
            yield _scores(found["step"], found, found["logits"])
        if len(self.after) > models:
            yield _frame("model", len(self.after), step=list(self.after), model=list(self.after.values()))
            self.after = {}

    def finish(self) -> Iterator[pa.RecordBatch]:
        self.end_step()
        yield from self.flush()
        yield _frame("state", 1, n=[self.n], flat=[self.flat], m=[self.m], v=[self.v], t=[self.t],
                     loss=[self.loss_sum / self.n if self.n else np.nan])


def _walk_task(config: TrainConfig, heads: int, start, cuts: dict[int, slice]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = _Walk(config, heads, start.value)
        for pack in _packs(batches, cuts):
            walk.take(*pack)
            yield from walk.flush(FLUSH_ROWS, FLUSH_MODELS)
        if walk.step is not None:
            yield from walk.finish()

    return run


def _score_task(config: TrainConfig, heads: int, start):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LinearModel(Layout(heads))
        for step, _, rows in _packs(batches, {}):
            logits = model.forward(start.value["flat"], rows["slots"], rows["cats"])[0]
            yield _scores(np.full(len(logits), step), rows, logits)

    return run


def _gradient_task(config: TrainConfig, heads: int, start, cuts: dict[int, slice]):
    """Sums of the gradient over a task's rows, one number for each head and parameter that they touch.

    Losses are means over the rows that a head counts, so each head is summed
    on its own, and behind the parameters stand the numbers of counted rows
    and the sum of the loss.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Layout(heads)
        model, flat = LinearModel(layout), start.value["flat"]
        sums = np.zeros(heads * layout.size + heads + 1)
        for _, _, rows in _packs(batches, cuts):
            logits, buckets = model.forward(flat, rows["slots"], rows["cats"])
            value, g = loss_and_grad(config.loss, logits, rows, config.duration_scale)
            counted = head_sizes(config.loss, rows, len(logits))
            for h in range(heads):
                own = np.zeros_like(g)
                own[:, h] = g[:, h] * counted[h]
                sums[h * layout.size:(h + 1) * layout.size] += model.backward(flat, rows["slots"], buckets, own, 0.0)
            sums[heads * layout.size:-1] += counted
            sums[-1] += value * len(logits)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"at": at.astype(np.int32), "g": sums[at]})

    return run


def prepare_rows(df: DataFrame, role: str, step, order: list, config: TrainConfig) -> DataFrame:
    """Project rows to the trainer's input layout.

    The encoded features come from ``slots`` and ``cat_buckets``, or as
    :func:`packed_features`, which cost less to move and to sort.

    ``role`` is 'train' or 'test'; ``step`` names the step column; ``order``
    up to three BIGINT-castable columns fixing the mini-batch order.
    """
    order = (list(order) + [F.lit(0)] * 3)[:3]
    ocols = [(F.col(o) if isinstance(o, str) else o).cast("bigint").alias(f"o{i + 1}")
             for i, o in enumerate(order)]
    inputs = [F.col(c).cast("double").alias(c) for c in config.inputs] if role == "train" else \
        [F.lit(None).cast("double").alias(c) for c in config.inputs]
    emission = F.col("emission") if "emission" in df.columns else F.lit(1)
    return df.select(
        F.lit(1 if role == "train" else 0).alias("role"),
        (F.col(step) if isinstance(step, str) else step).cast("bigint").alias("step"), *ocols,
        F.col("click_id"), emission.cast("int").alias("emission"),
        *(FEATURES if set(FEATURES) <= set(df.columns) else packed_features()), *inputs)


def _state(output: DataFrame, heads: int) -> tuple[TrainState, int, float] | None:
    """The state that a written block leaves, with the number and mean loss of its training rows; None if it had no rows."""
    r = output.where(F.col("kind") == "state").select("n", "flat", "m", "v", "t", "loss").first()
    return r and (TrainState(heads, *(np.asarray(r[c]) for c in ("flat", "m", "v")), int(r["t"])), int(r["n"]), r["loss"])


def _update(spark: SparkSession, rows: DataFrame, cuts: dict[int, slice], state: TrainState, config: TrainConfig) -> float:
    """Update the state with one mini-batch that is spread over many tasks; returns the sum of its loss."""
    start = spark.sparkContext.broadcast({"flat": state.flat})
    sums = np.zeros(state.heads * state.layout.size + state.heads + 1)
    for r in rows.mapInArrow(_gradient_task(config, state.heads, start, cuts), GRADIENT_SCHEMA).groupBy("at").agg(F.sum("g")).collect():
        sums[r[0]] = r[1]
    start.unpersist()
    by_head, counted = sums[:-state.heads - 1].reshape(state.heads, -1), sums[-state.heads - 1:-1]
    grad = sum(g / n for g, n in zip(by_head, counted) if n) + np.zeros_like(state.flat)
    a, b = state.layout.offsets()["dense/kernel"]
    grad[a:b] += 2.0 * config.l2 * state.flat[a:b]
    state.t = Adam(config.lr, config.beta1, config.beta2, config.eps).step(state.flat, grad, state.m, state.v, state.t)
    return float(sums[-1])


class _Shares:
    """Written packs of one step's training rows, to read any stretch of the rows from."""

    def __init__(self, packs: DataFrame):
        found = sorted(packs.select("at", "n").collect())
        self.packs, self.at = packs, [r["at"] for r in found]
        self.ends = np.cumsum([r["n"] for r in found])

    def rows(self, lo: int, hi: int) -> tuple[DataFrame, dict[int, slice]]:
        """The packs that hold the rows from number lo to before hi, and what to cut from the first and the last."""
        first, last = np.searchsorted(self.ends, [lo + 1, hi]).tolist()
        begin = {i: int(self.ends[i - 1]) if i else 0 for i in (first, last)}
        cuts = {self.at[i]: slice(max(lo - begin[i], 0), hi - begin[i]) for i in (first, last)}
        return self.packs.where(F.col("at").between(self.at[first], self.at[last])), cuts


def _walk(spark: SparkSession, packs: DataFrame, state: TrainState, config: TrainConfig, batches: dict[int, int],
          cuts: dict[int, slice]) -> DataFrame:
    """The output of one task that walks all packs."""
    start = spark.sparkContext.broadcast({"flat": state.flat, "m": state.m, "v": state.v, "t": state.t, "batches": batches})
    return packs.repartition(1).sortWithinPartitions("step", "role", "at").mapInArrow(_walk_task(config, state.heads, start, cuts), OUT_SCHEMA)


def _train_step(spark: SparkSession, packs: DataFrame, state: TrainState, config: TrainConfig, n: int, step: int) -> tuple[TrainState, float]:
    """Train on the n rows of a large step; returns the new state and the sum of the loss.

    Tasks walk some whole mini-batches each, one after the other.  A mini-batch too large for that is spread over many."""
    shares, size, loss = _Shares(packs), config.batch_rows(n), 0.0
    state = TrainState(state.heads, state.flat.copy(), state.m.copy(), state.v.copy(), state.t)
    each = max(config.rows_per_task // size, 1) * size
    for lo in range(0, n, each):
        own, cuts = shares.rows(lo, min(lo + each, n))
        if size > config.rows_per_task:
            loss += _update(spark, own, cuts, state, config)
        else:
            state, rows, mean = _state(_walk(spark, own, state, config, {step: size}, cuts), state.heads)
            loss += mean * rows
    return state, loss


def _spread_step(spark: SparkSession, packs: DataFrame, state: TrainState, config: TrainConfig, step: int, n: int, out_path: str) -> None:
    """One step, with n rows to train on, over many tasks."""
    start = spark.sparkContext.broadcast({"flat": state.flat})
    scores = packs.where("role = 0").mapInArrow(_score_task(config, state.heads, start), OUT_SCHEMA)
    scores.write.mode("overwrite").parquet(f"{out_path}/part=scores")
    start.unpersist()
    trained, loss = n if config.loss else 0, 0.0
    if trained:
        state, loss = _train_step(spark, packs.where("role = 1"), state, config, n, step)
    left = {"flat": state.flat.tolist(), "m": state.m.tolist(), "v": state.v.tolist(), "t": state.t}
    blank = dict.fromkeys(OUT_SCHEMA.names)
    states = [{**blank, "kind": "model", "step": step, "model": left["flat"]},
              {**blank, "kind": "state", "n": trained, "loss": loss / trained if trained else None, **left}]
    spark.createDataFrame([tuple(r.values()) for r in states], OUT_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{out_path}/part=state")


def step_sizes(packs: DataFrame) -> dict[int, tuple[int, int]]:
    """Rows of each step, and how many of them are for training."""
    found = packs.groupBy("step").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("role")).alias("train")).collect()
    return {r["step"]: (r["n"], r["train"]) for r in sorted(found)}


def written_packs(spark: SparkSession, rows: DataFrame, path: str) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Rows of :func:`prepare_rows` packed and written to ``path``, with their :func:`step_sizes`."""
    ship_package(spark)
    packed(rows).write.mode("overwrite").parquet(path)
    packs = spark.read.schema(PACKED_SCHEMA).parquet(path)
    return packs, step_sizes(packs)


def run_block(spark: SparkSession, rows: DataFrame, state: TrainState, config: TrainConfig, out_path: str,
              sizes: dict[int, tuple[int, int]] | None = None) -> BlockResult:
    """Score and train one step of any size, or several that one task can walk.

    ``rows`` come from :func:`prepare_rows`, or are written packs of such rows with their ``sizes``.

    Written to ``out_path``: 'score' rows (logits of test rows), a 'model' row
    for each step (its parameters after the step) and one 'state' row, from
    which later blocks go on.
    """
    ship_package(spark)
    if sizes is None:
        rows, sizes = written_packs(spark, rows, f"{out_path}-packed")
    if sum(n for n, _ in sizes.values()) > config.rows_per_task:
        if len(sizes) > 1:
            raise ValueError(f"{len(sizes)} steps hold more rows than one task may walk")
        step, (_, n) = next(iter(sizes.items()))
        _spread_step(spark, rows, state, config, step, n, out_path)
    else:
        batches = {step: config.batch_rows(train) for step, (_, train) in sizes.items()}
        _walk(spark, rows, state, config, batches, {}).write.mode("overwrite").parquet(f"{out_path}/part=walk")
    written = spark.read.schema(OUT_SCHEMA).parquet(out_path)
    left, n, loss = _state(written, state.heads) or (state, 0, None)
    mark_done(spark, out_path)
    return BlockResult(left, written, n, loss)


def check_heads(loss: str | None, tensors: dict[str, np.ndarray]) -> None:
    if loss and heads_for(loss) != heads_of(tensors):
        raise ValueError(f"loss {loss} needs {heads_for(loss)} heads, model has {heads_of(tensors)}")


def plan_blocks(sizes: dict[int, tuple[int, int]], config: TrainConfig) -> list[list[int]]:
    """Steps in order, cut into blocks that one task can walk; a step with more rows is a block of its own."""
    blocks: list[list[int]] = []
    held = 0
    for step, (n, _) in sorted(sizes.items()):
        if not blocks or held + n > config.rows_per_task or step // config.steps_per_block != blocks[-1][0] // config.steps_per_block:
            blocks.append([])
            held = 0
        blocks[-1].append(step)
        held += n
    return blocks


def lay_out(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Rows of :func:`prepare_rows` as packs, written to ``path`` unless they are there already.

    Each stretch of steps has a folder, so that a block reads only files near its own rows."""
    if not path_exists(spark, path + "/_DONE"):
        ship_package(spark)
        packed(rows).withColumn("folder", F.floor(F.col("step") / FOLDER_STEPS)).write.mode("overwrite").partitionBy("folder").parquet(path)
        mark_done(spark, path)  # Spark leaves no mark where it overwrites single folders.
    return spark.read.schema(f"{PACKED_SCHEMA}, folder long").parquet(path)


def walk_forward(spark: SparkSession, rows: DataFrame, start, config: TrainConfig, work: str, tests: DataFrame | None = None) -> DataFrame:
    """Score-then-train over consecutive steps; returns the 'score' rows.

    ``rows`` come from :func:`prepare_rows` (test and train rows with a
    ``step``).  They are written once to ``work/layout``.  ``tests`` are more
    test rows from :func:`lay_out`, which several runs can share.  Blocks of steps are
    written to ``work/blocks``, with the model after each step.  Rerunning
    with the same ``work`` and settings skips the finished blocks, so a
    stopped run goes on after the last of them with identical results.
    """
    state = start if isinstance(start, TrainState) else TrainState.fresh(start)
    if config.loss and heads_for(config.loss) != state.heads:
        raise ValueError(f"loss {config.loss} needs {heads_for(config.loss)} heads, model has {state.heads}")
    laid = lay_out(spark, rows, f"{work}/layout")
    laid = laid if tests is None else laid.unionByName(tests)
    sizes = step_sizes(laid)
    blocks = plan_blocks(sizes, config)
    for block in blocks:
        out_path = f"{work}/blocks/first={block[0]:08d}"
        if path_exists(spark, out_path + "/_DONE"):
            state = (_state(spark.read.schema(OUT_SCHEMA).parquet(out_path), state.heads) or [state])[0]
            continue
        part = laid.where(F.col("folder").between(block[0] // FOLDER_STEPS, block[-1] // FOLDER_STEPS) & F.col("step").between(block[0], block[-1]))
        state = run_block(spark, part.drop("folder"), state, config, out_path, {s: sizes[s] for s in block}).state
    return written_scores(spark, work) if blocks else spark.createDataFrame([], OUT_SCHEMA).select(*SCORES)


def _blocks(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(OUT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/blocks/*/part=*")


def laid_out(spark: SparkSession, work: str) -> DataFrame:
    """step, role, click_id and emission of the rows that a walk-forward run in ``work`` scores (role 0) or trains on (1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, role, rows in _packs(batches, {}):
            n = len(rows["click_id"])
            yield pa.RecordBatch.from_pydict({"step": np.full(n, step), "role": np.full(n, role, np.int32),
                                              "click_id": rows["click_id"], "emission": rows["emission"]})

    return spark.read.schema(PACKED_SCHEMA).parquet(f"{work}/layout").mapInArrow(
        run, "step long, role int, click_id long, emission int")


def written_scores(spark: SparkSession, work: str) -> DataFrame:
    """The scores that walk-forward runs have written in ``work``, which may be a glob."""
    return _blocks(spark, work).where(F.col("kind") == "score").select(*SCORES)


def last_state(spark: SparkSession, work: str, start: TrainState) -> TrainState:
    """The state that a finished walk-forward run has left; start if it had no rows."""
    if not folders(spark, f"{work}/blocks"):
        return start
    states = _blocks(spark, work).where(F.col("kind") == "state").orderBy(F.desc("t"))
    return (_state(states, start.heads) or [start])[0]


def model_after(spark: SparkSession, work: str, step: int, heads: int) -> dict[str, np.ndarray]:
    """The tensors (to single precision) that a walk-forward run in ``work`` had after ``step``."""
    row = _blocks(spark, work).where((F.col("kind") == "model") & (F.col("step") <= step)).select("step", "model") \
        .orderBy(F.desc("step")).first()
    if row is None:
        raise KeyError(f"no model at or before step {step}")
    return Layout(heads).unflatten(np.asarray(row["model"], dtype=np.float64))
