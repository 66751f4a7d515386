"""Gradients, fixed points and the distributed trainer."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from belated.functions.gradients import LOSS_INPUTS, heads_for, loss_and_grad, sigmoid
from belated.functions.linear import CAT_BUCKETS, Adam, Layout, LinearModel
from belated.operators import samples, training
from belated.operators.features import FEATURES, unpacked_arrays
from belated.operators.training import TrainConfig, TrainState, model_after, prepare_rows, run_block, walk_forward
from belated.plans import training as fits

ALL_LOSSES = sorted(LOSS_INPUTS)


def _inputs(name, n, rng):
    cols = {}
    for c in LOSS_INPUTS[name]:
        if c in ("q", "t", "r"):
            cols[c] = rng.uniform(0.05, 0.95, n)
        elif c == "duration":
            cols[c] = rng.uniform(0.1, 3.0, n)
        else:
            cols[c] = rng.integers(0, 2, n).astype(float)
    if name == "loss_tn_dp":
        cols["pos"] = 1.0 - cols["tn"]
    return cols


@pytest.mark.parametrize("name", ALL_LOSSES)
def test_gradient_matches_finite_difference(name):
    rng = np.random.default_rng(7)
    n, h = 9, heads_for(name)
    cols = _inputs(name, n, rng)
    x = rng.normal(0, 1.5, (n, h))
    _, g = loss_and_grad(name, x, cols)
    eps = 1e-6
    for i in range(n):
        for j in range(h):
            if name.endswith("_by_model") or name in ("loss_fake_negative_weighted", "loss_fake_negative_corrected", "loss_duplicate_weighted",
                        "loss_duplicate_weighted_ratios",
                        "loss_real_negative_weighted", "loss_two_head_corrected") and \
                    (name != "loss_two_head_corrected" or j == 1):
                continue  # weights depend on p but are held fixed; checked below instead
            up, dn = x.copy(), x.copy()
            up[i, j] += eps
            dn[i, j] -= eps
            num = (loss_and_grad(name, up, cols)[0] - loss_and_grad(name, dn, cols)[0]) / (2 * eps)
            assert abs(num - g[i, j]) < 1e-5, (name, i, j, num, g[i, j])


@pytest.mark.parametrize("name", ALL_LOSSES)
def test_losses_finite_at_extreme_logits(name):
    rng = np.random.default_rng(3)
    cols = _inputs(name, 6, rng)
    x = np.array([[1000.0], [-1000.0], [0.0], [1000.0], [-1000.0], [30.0]])
    x = np.repeat(x, heads_for(name), axis=1)
    value, g = loss_and_grad(name, x, cols)
    assert np.isfinite(value) and np.all(np.isfinite(g))


def test_linear_backward_matches_finite_difference():
    rng = np.random.default_rng(0)
    layout = Layout(2)
    model = LinearModel(layout)
    flat = rng.normal(0, 0.1, layout.size)
    slots = rng.integers(0, 1488, (5, 8))
    cats = np.stack([rng.integers(-1, n, 5) for n in CAT_BUCKETS], axis=1)
    gl = rng.normal(0, 1, (5, 2))
    logits, cache = model.forward(flat, slots, cats)
    grad = model.backward(flat, slots, cache, gl, l2=1e-3)

    def objective(f):
        lg, _ = model.forward(f, slots, cats)
        kernel = model.view(f, "dense/kernel")
        return float(np.sum(gl * lg) + 1e-3 * np.sum(kernel ** 2))

    for idx in rng.choice(layout.size, 40, replace=False).tolist() + [int(slots[0, 0])]:
        up, dn = flat.copy(), flat.copy()
        up[idx] += 1e-6
        dn[idx] -= 1e-6
        assert abs((objective(up) - objective(dn)) / 2e-6 - grad[idx]) < 1e-5


# Planted population: of every ten clicks one converts early, two late, seven never.
C, W = 3600, 86400


@pytest.fixture(scope="module")
def planted(spark):
    rows = []
    for i in range(10):
        c = 1000 * i
        v = c + 600 if i == 0 else (c + 7200 if i in (1, 2) else None)
        rows.append((i, c, v))
    return spark.createDataFrame(rows, "click_id bigint, click_ts bigint, conv_ts bigint")


def _fixed_point(name, labels, extra):
    """The common probability p where the mean gradient vanishes (bisection)."""
    lo, hi = -20.0, 20.0
    for _ in range(200):
        mid = (lo + hi) / 2
        x = np.full((len(labels), 1), mid)
        cols = {"label": labels, **{k: np.full(len(labels), v) for k, v in extra.items()}}
        g = loss_and_grad(name, x, cols)[1].sum()
        if g > 0:
            hi = mid
        else:
            lo = mid
    return float(sigmoid(np.array(mid)))


CASES = [
    ("samples_window_only", "loss_cross_entropy", {}, 0.1),
    ("samples_fake_negative", "loss_cross_entropy", {}, 0.230769),
    ("samples_elapsed", "loss_cross_entropy", {}, 0.25),
    ("samples_fake_negative", "loss_fake_negative_weighted", {}, 0.3),
    ("samples_fake_negative", "loss_fake_negative_corrected", {}, 0.3),
    ("samples_elapsed_flagged", "loss_elapsed_weighted", {"q": 0.2, "t": 7 / 9}, 0.3),
    ("samples_elapsed_flagged", "loss_label_corrected", {"q": 0.2, "t": 7 / 9}, 0.454545),
    ("samples_duplicate_all", "loss_duplicate_weighted", {"r": 2 / 3}, 0.533333),
    ("samples_duplicate_all", "loss_duplicate_weighted_ratios", {"r": 2 / 3}, 0.3),
    ("samples_wait_and_confirm", "loss_real_negative_weighted", {"q": 0.2}, 0.3),
]


@pytest.mark.parametrize("policy,loss,extra,expected", CASES)
def test_planted_fixed_points(planted, policy, loss, extra, expected):
    rows = samples.POLICIES[policy](planted, C, W).collect()
    labels = np.array([r["label"] for r in rows], dtype=float)
    assert _fixed_point(loss, labels, extra) == pytest.approx(expected, abs=1e-5)


def _tiny_rows(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    data = []
    for i in range(n):
        slots = [int(off + rng.integers(0, nb)) for off, nb in
                 zip([0, 64, 80, 208, 272, 400, 464, 976], [64, 16, 128, 64, 128, 64, 512, 512])]
        cats = [int(rng.integers(0, nb)) if rng.random() > 0.2 else None for nb in CAT_BUCKETS]
        label = int(rng.random() < (0.6 if slots[0] < 32 else 0.1))
        data.append((i, 1, i, slots, cats, label))
    return spark.createDataFrame(data, "click_id bigint, emission int, sample_ts bigint, slots array<int>, "
                                       "cat_buckets array<int>, label int")


def _start(heads=1, seed=2):
    rng = np.random.default_rng(seed)
    layout = Layout(heads)
    return layout.unflatten(rng.normal(0, 0.01, layout.size))


def _mean_loss(tensors, df):
    rows = df.orderBy("sample_ts").collect()
    model = LinearModel(Layout(1))
    flat = Layout(1).flatten(tensors)
    slots = np.array([r["slots"] for r in rows])
    cats = np.array([[-1 if c is None else c for c in r["cat_buckets"]] for r in rows])
    logits, _ = model.forward(flat, slots, cats)
    return loss_and_grad("loss_cross_entropy", logits, {"label": np.array([r["label"] for r in rows], float)})[0]


def test_trainer_equals_sequential_numpy_and_lowers_loss(spark, tmp_path):
    df = _tiny_rows(spark)
    start = _start()
    config = TrainConfig(loss="loss_cross_entropy", batch_size=64, lr=0.01)
    rows = prepare_rows(df, "train", F.lit(0), ["sample_ts", "emission", "click_id"], config)
    state = run_block(spark, rows, TrainState.fresh(start), config, str(tmp_path / "b")).state
    # Brute force: the same mini-batches in the same order, in plain NumPy.
    coll = df.orderBy("sample_ts").collect()
    layout = Layout(1)
    model, adam = LinearModel(layout), Adam(lr=0.01)
    flat = layout.flatten(start)
    m, v, t = np.zeros_like(flat), np.zeros_like(flat), 0
    slots = np.array([r["slots"] for r in coll])
    cats = np.array([[-1 if c is None else c for c in r["cat_buckets"]] for r in coll])
    y = np.array([r["label"] for r in coll], float)
    for lo in range(0, len(coll), 64):
        lg, cache = model.forward(flat, slots[lo:lo + 64], cats[lo:lo + 64])
        _, g = loss_and_grad("loss_cross_entropy", lg, {"label": y[lo:lo + 64]})
        t = adam.step(flat, model.backward(flat, slots[lo:lo + 64], cache, g, 1e-6), m, v, t)
    assert np.allclose(state.flat, flat, atol=1e-12)
    assert state.t == t
    assert _mean_loss(state.tensors(), df) < _mean_loss(start, df)


def _both_ways(spark, rows, start, config, folder):
    """The states after a pass by one task, and after one with gradients summed over many tasks."""
    one = run_block(spark, rows, TrainState.fresh(start), config, f"{folder}/one")
    many = run_block(spark, rows, TrainState.fresh(start), replace(config, rows_per_task=1), f"{folder}/many")
    return one, many


@pytest.mark.parametrize("loss", ["loss_cross_entropy", "loss_label_corrected", "loss_tn_dp", "loss_two_head_corrected",
                                  "loss_exponential_delay"])
def test_summed_gradients_equal_the_sequential_pass(spark, tmp_path, loss):
    extra = {c: (F.rand(k) if c in ("q", "t", "duration") else (F.rand(k) < 0.4).cast("int"))
             for k, c in enumerate(LOSS_INPUTS[loss]) if c != "label"}
    df = _tiny_rows(spark, n=500, seed=5).withColumns(extra).repartition(6)
    config = TrainConfig(loss=loss, batch_size=180, lr=0.01)
    rows = prepare_rows(df, "train", F.lit(0), ["sample_ts", "emission", "click_id"], config)
    one, many = _both_ways(spark, rows, _start(heads_for(loss)), config, tmp_path)
    assert one.rows == many.rows == 500 and one.state.t == many.state.t == 3
    assert np.allclose(one.state.flat, many.state.flat, atol=1e-9) and np.allclose(one.state.v, many.state.v, atol=1e-12)
    assert not np.allclose(one.state.flat, TrainState.fresh(_start(heads_for(loss))).flat, atol=1e-3)


def test_large_steps_take_larger_batches(spark, tmp_path):
    df = _tiny_rows(spark, n=500, seed=5)
    config = TrainConfig(loss="loss_cross_entropy", batch_size=10, updates=4, lr=0.01)
    rows = prepare_rows(df, "train", F.lit(0), ["sample_ts", "emission", "click_id"], config)
    one, many = _both_ways(spark, rows, _start(), config, tmp_path)
    assert one.state.t == many.state.t == 4 and np.allclose(one.state.flat, many.state.flat, atol=1e-9)
    assert one.loss == pytest.approx(many.loss) and _mean_loss(one.state.tensors(), df) < _mean_loss(_start(), df)


def test_tasks_that_take_turns_equal_the_sequential_pass(spark, tmp_path, monkeypatch):
    """A step with more rows than a task may walk needs a job for each task, not for each mini-batch."""
    jobs = []
    monkeypatch.setattr(training, "_update", lambda *args: jobs.append(args))
    df = _tiny_rows(spark, n=500, seed=5).repartition(6)
    config = TrainConfig(loss="loss_cross_entropy", batch_size=16, lr=0.01)
    rows = prepare_rows(df, "train", F.lit(0), ["sample_ts", "emission", "click_id"], config)
    one = run_block(spark, rows, TrainState.fresh(_start()), config, str(tmp_path / "one"))
    turns = run_block(spark, rows, TrainState.fresh(_start()), replace(config, rows_per_task=150), str(tmp_path / "turns"))
    assert not jobs and one.rows == turns.rows == 500 and one.state.t == turns.state.t == 32
    assert np.array_equal(one.state.flat, turns.state.flat) and one.loss == pytest.approx(turns.loss)


def test_the_same_model_on_any_partitions(spark, tmp_path):
    df = _tiny_rows(spark, n=400, seed=9)
    config = TrainConfig(loss="loss_cross_entropy", batch_size=16, lr=0.01)
    rows = prepare_rows(df, "train", F.lit(0), ["sample_ts", "emission", "click_id"], config)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions, batch in ((1, 10000), (8, 7)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            found.append(run_block(spark, rows, TrainState.fresh(_start()), config, str(tmp_path / str(partitions))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    one, eight = found
    assert one.rows == eight.rows == 400
    assert np.array_equal(one.state.flat, eight.state.flat) and np.array_equal(one.state.v, eight.state.v)


def test_test_rows_alone_keep_the_model(spark, tmp_path):
    df = _tiny_rows(spark, n=200, seed=3)
    config = TrainConfig(loss="loss_cross_entropy")
    rows = prepare_rows(df, "test", F.lit(0), ["sample_ts", "emission", "click_id"], config)
    state = run_block(spark, rows, TrainState.fresh(_start()), config, str(tmp_path / "b")).state
    assert np.allclose(state.flat, TrainState.fresh(_start()).flat, atol=1e-15)


def test_walk_forward_trains_on_each_step_before_the_next(spark, tmp_path, monkeypatch):
    """Small blocks, steps of their own and a restart all give the scores of one walk over everything."""
    df = _tiny_rows(spark, n=300, seed=8).withColumn("step", (F.col("sample_ts") % 5).cast("bigint"))
    config = TrainConfig(loss="loss_cross_entropy", batch_size=16, lr=0.01)
    tested = df.where(F.col("sample_ts") % 7 == 0)
    rows = prepare_rows(df, "train", "step", ["sample_ts", "emission", "click_id"], config).unionByName(
        prepare_rows(tested, "test", "step", ["sample_ts", "emission", "click_id"], config))

    def scores(name, stop_after=None, **settings):
        ran = []

        def stopping(*args):
            if len(ran) == stop_after:
                raise InterruptedError
            ran.append(args)
            return run_block(*args)

        monkeypatch.setattr(training, "run_block", stopping)
        found = walk_forward(spark, rows, _start(), replace(config, **settings), str(tmp_path / name))
        return {r["click_id"]: r["s0"] for r in found.collect()}, len(ran)

    whole, _ = scores("whole")
    assert set(whole) == {r["click_id"] for r in tested.collect()}
    for name, settings in [("blocks", {"steps_per_block": 2}), ("tasks", {"rows_per_task": 150}), ("spread", {"rows_per_task": 1})]:
        with pytest.raises(InterruptedError):
            scores(name, stop_after=2, **settings)
        again, ran = scores(name, **settings)
        assert ran == {"blocks": 1, "tasks": 1, "spread": 3}[name] and again.keys() == whole.keys()
        assert all(abs(again[c] - whole[c]) < 1e-9 for c in whole)
    # The model after step 2 is the one that scores step 3.
    tensors = model_after(spark, str(tmp_path / "whole"), 2, 1)
    row = tested.where("step = 3").first()
    logit, _ = LinearModel(Layout(1)).forward(Layout(1).flatten(tensors), np.array([row["slots"]]),
                                              np.array([[-1 if c is None else c for c in row["cat_buckets"]]]))
    assert logit[0, 0] == pytest.approx(whole[row["click_id"]], abs=1e-5)


def test_next_epoch_is_shuffled_while_one_is_walked(spark, tmp_path, monkeypatch):
    begun, epochs = [threading.Event() for _ in range(3)], iter(range(3))
    write, walk = fits.written_packs, fits.run_block

    def writing(*args):
        begun[next(epochs)].set()
        return write(*args)

    def walking(spark, packs, state, config, out_path, sizes):
        following = int(out_path[-1])
        assert following == 3 or begun[following].wait(60)
        return walk(spark, packs, state, config, out_path, sizes)

    monkeypatch.setattr(fits, "written_packs", writing)
    monkeypatch.setattr(fits, "run_block", walking)
    config = TrainConfig(loss="loss_cross_entropy", batch_size=64)
    state = fits.fit_epochs(spark, _tiny_rows(spark, n=200, seed=5), _start(), config, str(tmp_path / "fit"), "m", epochs=3)
    assert state.t == 3 * 4


def test_features_move_as_whole_numbers(spark):
    """Rows are sorted without lists, and the tasks get back the slots and buckets that went in, missing ones too."""
    df = _tiny_rows(spark, n=50, seed=4)
    rows = prepare_rows(df, "train", F.lit(0), ["sample_ts"], TrainConfig(loss="loss_cross_entropy"))
    assert not [f.name for f in rows.schema if f.dataType.typeName() == "array"]
    found = rows.orderBy("click_id").toPandas()
    slots, cats = unpacked_arrays({c: found[c].to_numpy() for c in FEATURES})
    expected = df.orderBy("click_id").collect()
    assert slots.tolist() == [r["slots"] for r in expected]
    assert cats.tolist() == [[-1 if c is None else c for c in r["cat_buckets"]] for r in expected]
