"""DuckDB SQL stating what the batch jobs return, used as independent checks.

Each constant is a query over views named after the tables (click_log,
prediction_log, model_params, method_presets).  The SQL is written
independently of the Spark code: policies as UNION ALL, areas with window
functions over whole groups, and so on.
"""

# Clean clicks: one row per click id, conv_ts <= 0 means none, conversions
# before their click removed.
CLEAN_CLICKS = """
clean AS (
  SELECT click_id, click_ts, CASE WHEN conv_ts > 0 THEN conv_ts END AS conv_ts,
         num_0, num_1, num_2, num_3, num_4, num_5, num_6, num_7,
         cat_0, cat_1, cat_2, cat_3, cat_4, cat_5, cat_6, cat_7, cat_8
  FROM (SELECT DISTINCT ON (click_id) * FROM click_log)
  WHERE NOT coalesce(conv_ts > 0 AND conv_ts < click_ts, false)
),
sym AS (
  SELECT click_id, click_ts AS c, conv_ts AS v, conv_ts - click_ts AS d,
         conv_ts IS NOT NULL AS conv FROM clean
)"""

# Logged scores without exact repeats.
PREDICTIONS = """
preds AS (SELECT DISTINCT ON (click_id, model) * FROM prediction_log)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


READ_CLICK_LOG_SQL = _with(CLEAN_CLICKS) + "SELECT * FROM clean"

READ_PREDICTION_LOG_SQL = _with(CLEAN_CLICKS, PREDICTIONS) + """
SELECT p.* FROM preds p WHERE p.click_id IN (SELECT click_id FROM clean)"""

IMPUTED_SELECT = """
SELECT click_id,
  CASE WHEN num_0 IS NULL OR isnan(num_0) THEN -1.0 ELSE num_0 END AS num_0,
  CASE WHEN num_1 IS NULL OR isnan(num_1) THEN -1.0 ELSE num_1 END AS num_1,
  CASE WHEN num_2 IS NULL OR isnan(num_2) THEN -1.0 ELSE num_2 END AS num_2,
  CASE WHEN num_3 IS NULL OR isnan(num_3) THEN -1.0 ELSE num_3 END AS num_3,
  CASE WHEN num_4 IS NULL OR isnan(num_4) THEN -1.0 ELSE num_4 END AS num_4,
  CASE WHEN num_5 IS NULL OR isnan(num_5) THEN -1.0 ELSE num_5 END AS num_5,
  CASE WHEN num_6 IS NULL OR isnan(num_6) THEN -1.0 ELSE num_6 END AS num_6,
  CASE WHEN num_7 IS NULL OR isnan(num_7) THEN -1.0 ELSE num_7 END AS num_7,
  coalesce(cat_0, '') AS cat_0, coalesce(cat_1, '') AS cat_1, coalesce(cat_2, '') AS cat_2,
  coalesce(cat_3, '') AS cat_3, coalesce(cat_4, '') AS cat_4, coalesce(cat_5, '') AS cat_5,
  coalesce(cat_6, '') AS cat_6, coalesce(cat_7, '') AS cat_7, coalesce(cat_8, '') AS cat_8
FROM clean"""
IMPUTE_FEATURES_SQL = _with(CLEAN_CLICKS) + IMPUTED_SELECT

def _scaled_cte() -> str:
    cols = ", ".join(
        f"CASE WHEN max(num_{k}) OVER () = min(num_{k}) OVER () THEN 0.0 ELSE "
        f"(num_{k} - min(num_{k}) OVER ()) / (max(num_{k}) OVER () - min(num_{k}) OVER ()) END AS x_{k}"
        for k in range(8))
    return f"scaled AS (SELECT click_id, {cols} FROM imputed)"


IMPUTED_CTE = "imputed AS (" + IMPUTED_SELECT + ")"
MINMAX_SCALE_SQL = _with(CLEAN_CLICKS, IMPUTED_CTE, _scaled_cte()) + "SELECT * FROM scaled"

# Bucket counts of the numeric features and hash bucket counts of the categories.
NUM_BUCKETS = [64, 16, 128, 64, 128, 64, 512, 512]
CAT_BUCKETS = [512, 128, 256, 256, 64, 256, 256, 16, 256]


def _bucket_expr(k: int, n: int) -> str:
    # Count the cut points j/(n-1), j = 0..n-2, at or below x.
    return (f"(SELECT count(*) FROM range(0, {n - 1}) AS r(j) "
            f"WHERE CAST(r.j AS DOUBLE) / {n - 1}.0 <= x_{k})::INT AS b_{k}")


BUCKETIZE_SQL = _with(CLEAN_CLICKS, IMPUTED_CTE, _scaled_cte()) + "SELECT click_id, " + ", ".join(
    _bucket_expr(k, n) for k, n in enumerate(NUM_BUCKETS)) + " FROM scaled"


def _hash_expr(k: int, n: int) -> str:
    return (f"CASE WHEN cat_{k} IS NULL OR cat_{k} = '' THEN NULL ELSE "
            f"(('0x' || substr(md5(cat_{k}), 1, 8))::BIGINT % {n})::INT END AS h_{k}")


HASH_BUCKET_SQL = _with(CLEAN_CLICKS) + "SELECT click_id, " + ", ".join(
    _hash_expr(k, n) for k, n in enumerate(CAT_BUCKETS)) + " FROM clean"

ATTRIBUTE_LABELS_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts, CASE WHEN conv AND d < 86400 THEN 1 ELSE 0 END AS label FROM sym"""

SLICE_TIME_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts, CASE WHEN conv AND d < 86400 THEN 1 ELSE 0 END AS label FROM sym
WHERE c >= 720 * 3600 AND c < 744 * 3600"""

SNAPSHOT_LABELS_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts,
  CASE WHEN conv AND v <= 2592000 THEN 1 ELSE 0 END AS label,
  CASE WHEN conv AND d > 3600 THEN 1 ELSE 0 END AS delayed
FROM sym WHERE c >= 0 AND c < 2592000"""

MASK_UNATTRIBUTED_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts, CASE WHEN conv AND d <= 86400 THEN 1 ELSE 0 END AS label FROM sym"""

CONVERTERS_ONLY_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts, 1 AS label FROM sym WHERE conv AND d < 86400"""

TRUE_NEGATIVE_LABELS_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts, CASE WHEN conv THEN 0 ELSE 1 END AS label FROM sym
WHERE NOT (conv AND d <= 3600)"""

DELAYED_POSITIVE_LABELS_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts, CASE WHEN conv AND d > 3600 THEN 1 ELSE 0 END AS label FROM sym"""

SURVIVAL_LABELS_SQL = _with(CLEAN_CLICKS) + """
SELECT click_id, c AS sample_ts,
  CASE WHEN conv AND v < (floor(c / 3600) + 1) * 3600 THEN 1 ELSE 0 END AS event,
  CAST((floor(c / 3600) + 1) * 3600 - c AS DOUBLE) AS duration
FROM sym"""

# Flags of the sample policies, with C = 3600 and W = 86400.
FLAGS = """
flags AS (
  SELECT click_id, c, v, d, conv,
    conv AND d < 86400 AS y,
    coalesce(conv AND d <= 3600, false) AS early,
    coalesce(conv AND d > 3600, false) AS late
  FROM sym
)"""


def _policy(body: str) -> str:
    return _with(CLEAN_CLICKS, FLAGS) + body


SAMPLES_WINDOW_ONLY_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label FROM flags""")

SAMPLES_FAKE_NEGATIVE_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, 0 AS label FROM flags
UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE y""")

SAMPLES_ELAPSED_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label FROM flags
UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE y AND late""")

SAMPLES_ELAPSED_FLAGGED_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label,
  CASE WHEN y AND late THEN 1 ELSE 0 END AS is_fake_negative,
  CASE WHEN y AND early THEN 1 ELSE 0 END AS is_immediate FROM flags
UNION ALL SELECT click_id, 2, v, 1, 0, 0 FROM flags WHERE y AND late""")

SAMPLES_ELAPSED_TRUE_LABEL_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN y THEN 1 ELSE 0 END AS label FROM flags
UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE y AND late""")

SAMPLES_TWO_HEAD_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label,
  0 AS out_label, 1 AS in_mask FROM flags
UNION ALL SELECT click_id, 2, v, 1, 1, 0 FROM flags WHERE y AND late""")

SAMPLES_DUPLICATE_ALL_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN early THEN 1 ELSE 0 END AS label FROM flags
UNION ALL SELECT click_id, 2, CASE WHEN y THEN v ELSE c + 86400 END, CASE WHEN y THEN 1 ELSE 0 END FROM flags""")

SAMPLES_DUPLICATE_AT_CONVERSION_SQL = _policy("""
SELECT click_id, 1 AS emission, CASE WHEN early THEN v ELSE c END AS sample_ts,
  CASE WHEN early THEN 1 ELSE 0 END AS label FROM flags
UNION ALL SELECT click_id, 2, coalesce(v, c), CASE WHEN y THEN 1 ELSE 0 END FROM flags""")

SAMPLES_DUPLICATE_AT_CLICK_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN early THEN 1 ELSE 0 END AS label FROM flags
UNION ALL SELECT click_id, 2, c, CASE WHEN y THEN 1 ELSE 0 END FROM flags""")

SAMPLES_WAIT_AND_CONFIRM_SQL = _policy("""
SELECT click_id, 1 AS emission, c + 3600 AS sample_ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label FROM flags
UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE late
UNION ALL SELECT click_id, 3, c + 86400, 0 FROM flags WHERE v IS NULL OR d > 86400""")

SAMPLES_MOVE_DELAYED_SQL = _policy("""
SELECT click_id, 1 AS emission, CASE WHEN late THEN v ELSE c END AS sample_ts,
  CASE WHEN late AND y THEN 1 ELSE 0 END AS label FROM flags""")

SAMPLES_HORIZON_SQL = _policy("""
SELECT click_id, 1 AS emission, c AS sample_ts,
  CASE WHEN conv AND d <= 86400 THEN 1 ELSE 0 END AS label,
  CASE WHEN conv AND d > 3600 AND d <= 86400 THEN 1 ELSE 0 END AS delayed,
  CASE WHEN early THEN 1 ELSE 0 END AS is_immediate FROM flags
UNION ALL SELECT click_id, 2, v, 1, 1, 0 FROM flags WHERE conv AND d > 86400""")


def _dataset(train_cols: str, test_cols: str, train_range: str = "c >= 0 AND c < 2592000",
             where: str = "true") -> str:
    return _with(CLEAN_CLICKS) + f"""
SELECT click_id, 'train' AS split, c AS sample_ts, {train_cols} FROM sym WHERE {train_range} AND {where}
UNION ALL
SELECT click_id, 'test', c, {test_cols} FROM sym WHERE c >= 2592000 AND c < 5184000 AND {where}"""


_I = "CASE WHEN {} THEN 1 ELSE 0 END"


def _i(cond: str) -> str:
    return _I.format(cond)


DATASET_BASELINE_SQL = _dataset(
    f"{_i('conv')} AS label, coalesce(v, c + 2592000) AS resolved_ts", f"{_i('conv')}, v")
DATASET_BASELINE_CENSORED_SQL = _dataset(
    f"{_i('conv AND d < 86400 AND v <= 2592000')} AS label", _i("conv AND d < 86400"))
DATASET_SURVIVAL_SQL = _dataset(
    f"{_i('conv')} AS event, CAST(coalesce(v, 2592000) - c AS DOUBLE) AS duration",
    f"{_i('conv')}, CAST(NULL AS DOUBLE)")
_TN_DP_TEST = f"{_i('NOT conv')}, {_i('conv AND d > 3600')}, {_i('conv')}"
DATASET_TN_DP_SQL = _dataset(
    f"{_i('NOT conv')} AS tn, {_i('conv AND d > 3600')} AS dp, {_i('conv')} AS pos", _TN_DP_TEST,
    train_range="c >= 0 AND c < 5184000")
DATASET_TN_DP_CENSORED_SQL = _dataset(
    f"{_i('NOT conv OR v > 2592000')} AS tn, {_i('v < 2592000 AND d > 3600')} AS dp, {_i('conv')} AS pos",
    _TN_DP_TEST)
DATASET_TN_DP_ATTRIBUTED_SQL = _dataset(
    f"{_i('NOT conv OR v > 2592000 OR d > 86400')} AS tn, {_i('v < 2592000 AND d > 3600 AND d < 86400')} AS dp, "
    f"{_i('v < 2592000 AND d < 86400')} AS pos", _TN_DP_TEST)
DATASET_TWO_HEAD_SQL = _dataset(
    f"{_i('conv AND v <= 2592000')} AS label, "
    f"{_i('conv AND v <= 2592000')} - {_i('conv AND d > 3600 AND v <= 2592000')} AS in_label, "
    f"{_i('conv AND d > 3600 AND v <= 2592000')} AS out_label",
    f"{_i('conv')}, {_i('conv AND d <= 3600')}, {_i('conv AND d > 3600')}")
DATASET_DELAY_GIVEN_CONVERSION_SQL = _dataset(
    f"{_i('d > 3600')} AS dp, CAST(NULL AS INT) AS pos", f"{_i('d > 3600')}, 1", where="conv")
DATASET_DELAY_ATTRIBUTED_SQL = _dataset(
    f"{_i('d > 3600 AND d < 86400')} AS dp, CAST(NULL AS INT) AS pos", f"{_i('d > 3600 AND d < 86400')}, 1",
    where="conv")
DATASET_TWO_HEAD_EVAL_SQL = _with(CLEAN_CLICKS) + f"""
SELECT click_id, c AS sample_ts, {_i('conv')} AS label, {_i('conv AND d > 3600')} AS out_label,
  {_i('conv AND d <= 3600')} AS in_label
FROM sym WHERE c >= 2592000 AND c < 5184000"""

TUMBLING_SLICES_SQL = _with(CLEAN_CLICKS, FLAGS) + """
SELECT *, CAST(floor(sample_ts / 3600) AS BIGINT) AS slice_id FROM (
  SELECT click_id, 1 AS emission, c AS sample_ts, 0 AS label FROM flags
  UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE y)"""

ORDERED_BATCHES_SQL = _with(CLEAN_CLICKS, FLAGS) + """
SELECT click_id, emission, slice_id, rk AS rank, CAST((rk - 1) // 1024 AS BIGINT) AS batch,
  CAST(rk - 1 - ((rk - 1) // 1024) * 1024 AS INT) AS pos
FROM (
  SELECT *, row_number() OVER (PARTITION BY slice_id ORDER BY sample_ts, emission, click_id) AS rk
  FROM (SELECT *, CAST(floor(sample_ts / 3600) AS BIGINT) AS slice_id FROM (
    SELECT click_id, 1 AS emission, c AS sample_ts, 0 AS label FROM flags
    UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE y)))"""

TRAIN_TEST_SCHEDULE_SQL = _with(CLEAN_CLICKS, FLAGS) + """
SELECT * FROM (
  SELECT CAST(floor(sample_ts / 3600) AS INT) AS step, 'train' AS role, click_id, emission, sample_ts, label
  FROM (SELECT click_id, 1 AS emission, c AS sample_ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label
        FROM flags UNION ALL SELECT click_id, 2, v, 1 FROM flags WHERE y AND late)
  UNION ALL
  SELECT CAST(floor(c / 3600) AS INT) - 1, 'test', click_id, 1, c, CASE WHEN conv THEN 1 ELSE 0 END FROM flags
) WHERE step BETWEEN 720 AND 1438"""

CONVERSION_RATE_SQL = _with(CLEAN_CLICKS) + """
SELECT CAST(floor(c / 86400) AS BIGINT) AS day, count(*) AS clicks, count_if(conv) AS conversions,
  count_if(conv AND d <= 3600) AS early_conversions, count_if(conv) / count(*) AS rate
FROM sym GROUP BY 1"""

WINDOW_COVERAGE_SQL = _with(CLEAN_CLICKS) + """
SELECT w.window_s, count(*) AS conversions, count_if(s.d <= w.window_s) AS within,
  count_if(s.d <= w.window_s) / count(*) AS share
FROM sym s, (VALUES (900), (1800), (3600), (86400), (604800), (2592000)) AS w(window_s)
WHERE s.conv GROUP BY w.window_s"""

OBSERVED_RATE_GAP_SQL = _with(CLEAN_CLICKS, FLAGS) + """
, rows AS (
  SELECT 'window_only' AS policy, c AS ts, CASE WHEN y AND early THEN 1 ELSE 0 END AS label FROM flags
  UNION ALL SELECT 'fake_negative', c, 0 FROM flags
  UNION ALL SELECT 'fake_negative', v, 1 FROM flags WHERE y
  UNION ALL SELECT 'elapsed', c, CASE WHEN y AND early THEN 1 ELSE 0 END FROM flags
  UNION ALL SELECT 'elapsed', v, 1 FROM flags WHERE y AND late
  UNION ALL SELECT 'duplicate_all', c, CASE WHEN early THEN 1 ELSE 0 END FROM flags
  UNION ALL SELECT 'duplicate_all', CASE WHEN y THEN v ELSE c + 86400 END, CASE WHEN y THEN 1 ELSE 0 END FROM flags
), truth AS (
  SELECT CAST(floor(c / 86400) AS BIGINT) AS day, avg(CASE WHEN y THEN 1.0 ELSE 0.0 END) AS true_rate
  FROM flags GROUP BY 1
)
SELECT r.policy, r.day, r.samples, r.positives, r.positives / r.samples AS observed_rate, t.true_rate,
  r.positives / r.samples - t.true_rate AS gap
FROM (SELECT policy, CAST(floor(ts / 86400) AS BIGINT) AS day, count(*) AS samples,
             CAST(sum(label) AS BIGINT) AS positives FROM rows GROUP BY 1, 2) r
LEFT JOIN truth t USING (day)"""

# Stable losses of a logit x: L+ = ln(1 + e^-x), L- = ln(1 + e^x).
_LP = "(greatest(-{x}, 0) + ln(1 + exp(-abs({x}))))"
_LM = "(greatest({x}, 0) + ln(1 + exp(-abs({x}))))"


def lplus(x: str) -> str:
    return _LP.format(x=x)


def lminus(x: str) -> str:
    return _LM.format(x=x)


def sig(x: str) -> str:
    return f"(CASE WHEN {x} >= 0 THEN 1 / (1 + exp(-{x})) ELSE exp({x}) / (1 + exp({x})) END)"


def _scored(source: str, needed: list[str]) -> str:
    cond = " AND ".join(f"p.{n} IS NOT NULL" for n in needed)
    return f"scored AS (SELECT s.*, p.model, {', '.join('p.' + n for n in needed)} FROM ({source}) s " \
           f"JOIN preds p USING (click_id) WHERE {cond})"


def _loss(source: str, needed: list[str], a: str, b: str, x: str = "logit") -> str:
    return _with(CLEAN_CLICKS, FLAGS, PREDICTIONS, _scored(source, needed)) + f"""
SELECT model, count(*) AS n, avg(({a}) * {lplus(x)} + ({b}) * {lminus(x)}) AS loss FROM scored GROUP BY model"""


_FN_SRC = "SELECT click_id, 0 AS label FROM flags UNION ALL SELECT click_id, 1 FROM flags WHERE y"
_EL_SRC = ("SELECT click_id, CASE WHEN y AND early THEN 1 ELSE 0 END AS label FROM flags "
           "UNION ALL SELECT click_id, 1 FROM flags WHERE y AND late")
_DUP_SRC = ("SELECT click_id, CASE WHEN early THEN 1 ELSE 0 END AS label FROM flags "
            "UNION ALL SELECT click_id, CASE WHEN y THEN 1 ELSE 0 END FROM flags")
_WAC_SRC = ("SELECT click_id, CASE WHEN y AND early THEN 1 ELSE 0 END AS label FROM flags "
            "UNION ALL SELECT click_id, 1 FROM flags WHERE late "
            "UNION ALL SELECT click_id, 0 FROM flags WHERE v IS NULL OR d > 86400")
P = sig("logit")
Q = sig("dp_logit")
TT = sig("tn_logit")

LOSS_CROSS_ENTROPY_SQL = _loss("SELECT click_id, CASE WHEN conv THEN 1 ELSE 0 END AS label FROM flags",
                               ["logit"], "label", "1 - label")
LOSS_FAKE_NEGATIVE_WEIGHTED_SQL = _loss(_FN_SRC, ["logit"], f"CASE WHEN label = 1 THEN 1 + {P} ELSE 0 END",
                                        f"CASE WHEN label = 1 THEN 0 ELSE 1 - {P} * {P} END")
LOSS_FAKE_NEGATIVE_CORRECTED_SQL = _loss(_FN_SRC, ["logit"], f"CASE WHEN label = 1 THEN 1 ELSE {P} * {P} END",
                                         f"CASE WHEN label = 1 THEN 0 ELSE 1 - {P} * {P} END")
LOSS_ELAPSED_WEIGHTED_SQL = _loss(_EL_SRC, ["logit", "tn_logit", "dp_logit"],
                                  f"CASE WHEN label = 1 THEN 1 + {Q} ELSE 0 END",
                                  f"CASE WHEN label = 1 THEN 0 ELSE (1 + {Q}) * {TT} END")
LOSS_LABEL_CORRECTED_SQL = _loss(_EL_SRC, ["logit", "tn_logit", "dp_logit"],
                                 f"CASE WHEN label = 1 THEN 2 + {Q} ELSE (1 - {TT}) * {Q} END",
                                 f"CASE WHEN label = 1 THEN 0 ELSE {TT} * (1 + {Q}) END")
LOSS_DUPLICATE_WEIGHTED_SQL = _loss(_DUP_SRC, ["logit", "dp_logit"],
                                    f"CASE WHEN label = 1 THEN 2 * (2 - {Q}) ELSE 0 END",
                                    f"CASE WHEN label = 1 THEN 0 ELSE (1 - {P}) / (1 - {P} + {Q} / 2) END")
LOSS_DUPLICATE_CORRECTED_SQL = _loss(_DUP_SRC, ["logit", "tn_logit", "dp_logit"],
                                     f"CASE WHEN label = 1 THEN 2 + {Q} ELSE (1 - {TT}) * {Q} END",
                                     f"CASE WHEN label = 1 THEN 0 ELSE {TT} * (1 + {Q}) END")
LOSS_REAL_NEGATIVE_WEIGHTED_SQL = _loss(
    _WAC_SRC, ["logit", "dp_logit"], f"CASE WHEN label = 1 THEN 2 - {P} + {Q} ELSE 0 END",
    f"CASE WHEN label = 1 THEN 0 ELSE (2 - {P} + {Q}) * (1 - {P}) / (2 * (1 - {P}) + {Q}) END")
LOSS_DELAY_PROBABILITY_SQL = _loss("SELECT click_id, CASE WHEN d > 3600 THEN 1 ELSE 0 END AS label "
                                   "FROM flags WHERE conv", ["dp_logit"], "label", "1 - label", x="dp_logit")

_LAM = "(greatest(rate_logit, 0) + ln(1 + exp(-abs(rate_logit))))"
LOSS_EXPONENTIAL_DELAY_SQL = _with(CLEAN_CLICKS, FLAGS, PREDICTIONS, _scored(
    "SELECT click_id, CASE WHEN conv AND v < (floor(c / 3600) + 1) * 3600 THEN 1 ELSE 0 END AS event, "
    "CAST((floor(c / 3600) + 1) * 3600 - c AS DOUBLE) AS duration FROM flags", ["logit", "rate_logit"])) + f"""
SELECT model, count(*) AS n, avg(CASE WHEN event = 1
  THEN {lplus('logit')} - ln({_LAM}) + {_LAM} * duration
  ELSE -(greatest(-{lminus('logit')}, -{lplus('logit')} - {_LAM} * duration)
         + ln(1 + exp(-abs(-{lminus('logit')} + {lplus('logit')} + {_LAM} * duration)))) END) AS loss
FROM scored GROUP BY model"""


def ce(y: str, x: str) -> str:
    return f"({y} * {lplus(x)} + (1 - {y}) * {lminus(x)})"


LOSS_TN_DP_SQL = _with(CLEAN_CLICKS, FLAGS, PREDICTIONS, _scored(
    "SELECT click_id, CASE WHEN conv THEN 0 ELSE 1 END AS tn, CASE WHEN late THEN 1 ELSE 0 END AS dp, "
    "CASE WHEN conv THEN 1 ELSE 0 END AS pos FROM flags", ["tn_logit", "dp_logit"])) + f"""
SELECT model, n, tn_loss, dp_loss, tn_loss + dp_loss AS loss FROM (
  SELECT model, count(*) AS n,
    CASE WHEN sum(1 - pos + dp) = 0 THEN NULL
         ELSE sum((1 - pos + dp) * {ce('tn', 'tn_logit')}) / sum(1 - pos + dp) END AS tn_loss,
    avg({ce('dp', 'dp_logit')}) AS dp_loss
  FROM scored GROUP BY model)"""

LOSS_TWO_HEAD_PRETRAIN_SQL = _with(CLEAN_CLICKS, FLAGS, PREDICTIONS, _scored(
    "SELECT click_id, CASE WHEN late THEN 1 ELSE 0 END AS out_label, CASE WHEN early THEN 1 ELSE 0 END AS in_label "
    "FROM flags WHERE c >= 2592000 AND c < 5184000", ["in_logit", "out_logit"])) + f"""
SELECT model, n, in_loss, out_loss, in_loss + out_loss AS loss FROM (
  SELECT model, count(*) AS n, avg({ce('in_label', 'in_logit')}) AS in_loss,
    avg({ce('out_label', 'out_logit')}) AS out_loss FROM scored GROUP BY model)"""

_PO = sig("out_logit")
LOSS_TWO_HEAD_CORRECTED_SQL = _with(CLEAN_CLICKS, FLAGS, PREDICTIONS, _scored(
    "SELECT click_id, CASE WHEN y AND early THEN 1 ELSE 0 END AS label, 0 AS out_label, 1 AS in_mask FROM flags "
    "UNION ALL SELECT click_id, 1, 1, 0 FROM flags WHERE y AND late", ["in_logit", "out_logit"])) + f"""
SELECT model, n, in_loss, out_loss, in_loss + out_loss AS loss FROM (
  SELECT model, count(*) AS n,
    CASE WHEN sum(in_mask) = 0 THEN NULL ELSE sum(in_mask * {ce('label', 'in_logit')}) / sum(in_mask) END AS in_loss,
    avg(CASE WHEN out_label = 1 THEN {lplus('out_logit')}
             ELSE {_PO} * {_PO} * {lplus('out_logit')} + (1 - {_PO} * {_PO}) * {lminus('out_logit')} END) AS out_loss
  FROM scored GROUP BY model)"""

# Scored clicks for the metric queries: y = converted.
SCORED_CLICKS = """
sc AS (SELECT p.*, s.c AS click_ts, CASE WHEN s.conv THEN 1 ELSE 0 END AS y
       FROM preds p JOIN sym s USING (click_id) WHERE p.logit IS NOT NULL)"""


def _areas(src: str, keys: str, score: str, label: str) -> str:
    """ROC and PR areas per group by windows over whole groups."""
    return f"""
g AS (SELECT {keys}, {score} AS s, sum({label}) AS pos, count(*) - sum({label}) AS neg FROM {src}
      GROUP BY {keys}, {score}),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
          sum(pos) OVER (PARTITION BY {keys}) AS P, sum(neg) OVER (PARTITION BY {keys}) AS N
        FROM g WINDOW w AS (PARTITION BY {keys} ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
areas AS (SELECT {keys}, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
  CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
       ELSE sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc,
  CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
       ELSE sum(pos / P * (tp / (tp + fp) + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0
                                               ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2) END AS pr_auc
  FROM cum GROUP BY {keys})"""


ROC_AUC_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS, _areas("sc", "model", "logit", "y")) + \
    "SELECT model, n, positives, auc FROM areas"
PR_AUC_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS, _areas("sc", "model", "logit", "y")) + \
    "SELECT model, n, positives, pr_auc FROM areas"
LOG_LOSS_FROM_LOGITS_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS) + \
    f"SELECT model, count(*) AS n, avg({ce('y', 'logit')}) AS log_loss FROM sc GROUP BY model"


def clip(x: str) -> str:
    return f"least(1.0, greatest(1e-20, {x}))"


LOG_LOSS_FROM_PROB_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS) + \
    f"SELECT model, count(*) AS n, -avg(y * ln({clip(P)}) + (1 - y) * ln({clip('1 - ' + P)})) AS log_loss " \
    "FROM sc GROUP BY model"
LOG_LOSS_FROM_LOG_NEGATIVE_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS) + \
    f"SELECT model, count(*) AS n, -avg((1 - y) * (-{lminus('logit')}) + " \
    f"y * ln({clip('1 - ' + clip('exp(-' + lminus('logit') + ')'))})) AS log_loss FROM sc GROUP BY model"
CALIBRATE_FAKE_NEGATIVE_SQL = _with(PREDICTIONS) + \
    f"SELECT click_id, model, score_ts, {P} / (1 - {P} + 1e-8) AS score FROM preds WHERE logit IS NOT NULL"
_CAL = f"({P} / (1 - {P} + 1e-8))"
EVALUATE_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS, _areas("sc", "model", "logit", "y")) + f"""
SELECT a.model, a.n, a.positives, a.auc, a.pr_auc, l.log_loss, l.calibrated_log_loss FROM areas a JOIN (
  SELECT model, avg({ce('y', 'logit')}) AS log_loss,
    -avg(y * ln({clip(_CAL)}) + (1 - y) * ln({clip('1 - ' + _CAL)})) AS calibrated_log_loss
  FROM sc GROUP BY model) l USING (model)"""

RUNNING_WEIGHTED_MEAN_SQL = _with(
    CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS,
    "hsc AS (SELECT *, CAST(floor(click_ts / 3600) AS BIGINT) AS hour FROM sc)",
    _areas("hsc", "model, hour", "logit", "y")) + f"""
, hourly AS (SELECT a.model, a.hour, a.n, a.auc, a.pr_auc, l.log_loss FROM areas a JOIN (
    SELECT model, hour, avg({ce('y', 'logit')}) AS log_loss FROM hsc GROUP BY model, hour) l USING (model, hour))
SELECT model, hour, n, auc, pr_auc, log_loss,
  sum(auc * n) OVER w / (1e-8 + sum(CASE WHEN auc IS NOT NULL THEN n END) OVER w) AS cum_auc,
  sum(pr_auc * n) OVER w / (1e-8 + sum(CASE WHEN pr_auc IS NOT NULL THEN n END) OVER w) AS cum_pr_auc,
  sum(log_loss * n) OVER w / (1e-8 + sum(CASE WHEN log_loss IS NOT NULL THEN n END) OVER w) AS cum_log_loss
FROM hourly WINDOW w AS (PARTITION BY model ORDER BY hour ROWS UNBOUNDED PRECEDING)"""

VALIDATE_PRESETS_SQL = """
WITH names AS (SELECT list(DISTINCT model) AS models FROM model_params),
checks AS (
  SELECT method, list_filter([
    CASE WHEN policy IS NOT NULL AND policy NOT IN ('samples_window_only', 'samples_fake_negative',
      'samples_elapsed', 'samples_elapsed_flagged', 'samples_elapsed_true_label', 'samples_two_head',
      'samples_duplicate_all', 'samples_duplicate_at_conversion', 'samples_duplicate_at_click',
      'samples_wait_and_confirm', 'samples_move_delayed', 'samples_horizon', 'attribute_labels',
      'survival_labels') THEN 'unknown policy ' || policy END,
    CASE WHEN loss IS NOT NULL AND loss NOT IN ('loss_cross_entropy', 'loss_fake_negative_weighted',
      'loss_fake_negative_corrected', 'loss_elapsed_weighted', 'loss_label_corrected',
      'loss_duplicate_weighted', 'loss_duplicate_corrected', 'loss_real_negative_weighted',
      'loss_exponential_delay', 'loss_tn_dp', 'loss_delay_probability', 'loss_two_head_pretrain',
      'loss_two_head_corrected') THEN 'unknown loss ' || loss END,
    CASE WHEN NOT list_contains(models, start_model) THEN 'start model ' || start_model || ' not stored' END,
    CASE WHEN len(list_filter(helpers, lambda h: NOT list_contains(models, h))) > 0
         THEN 'helper not stored: ' || array_to_string(list_filter(helpers, lambda h: NOT list_contains(models, h)), ', ')
    END,
    CASE WHEN attr_window_days IS NOT NULL AND attr_window_days * 24 <= obs_window_hours
         THEN 'attribution window not longer than observation window' END], lambda x: x IS NOT NULL) AS r
  FROM method_presets, names)
SELECT method, len(r) = 0 AS valid, CASE WHEN len(r) = 0 THEN NULL ELSE array_to_string(r, '; ') END AS reason
FROM checks"""

DELAY_SURVIVAL_CURVE_SQL = _with(CLEAN_CLICKS) + """
SELECT CAST(floor(s.c / 86400) AS BIGINT) AS day, h.elapsed_hours, count(*) AS conversions,
  count_if(s.d <= h.elapsed_hours * 3600) AS seen, count_if(s.d <= h.elapsed_hours * 3600) / count(*) AS share
FROM sym s, (VALUES (1), (2), (4), (8), (12), (24), (48), (72), (168), (336), (720)) AS h(elapsed_hours)
WHERE s.conv GROUP BY 1, 2"""

CALIBRATION_BY_DECILE_SQL = _with(CLEAN_CLICKS, PREDICTIONS, SCORED_CLICKS) + f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY logit, click_id) AS rk,
          count(*) OVER (PARTITION BY model) AS n_all FROM sc)
SELECT model, CAST(floor((rk - 1) * 10 / n_all) AS INT) AS bin, count(*) AS n, avg({P}) AS mean_prob,
  avg(y) AS observed_rate, avg({P}) - avg(y) AS gap
FROM r GROUP BY 1, 2"""

# Oracle SQL by job name.
CONVERSION_NOWCAST_SQL = _with(CLEAN_CLICKS) + """
, x AS (SELECT cat_0 AS advertiser, click_ts // 86400 AS i, conv_ts // 86400 - click_ts // 86400 AS lag, conv_ts < 2592000 AS known
        FROM clean WHERE click_ts >= 0 AND click_ts < 2592000),
g AS (SELECT k, coalesce(count_if(known AND lag <= k) / nullif(count_if(known AND lag < k), 0), 1.0) AS growth
      FROM range(1, 30) r(k) JOIN x ON i <= 29 - k GROUP BY k)
SELECT advertiser, i AS day, count(*) AS clicks, count_if(coalesce(known, false)) AS known,
  count_if(coalesce(known, false)) * coalesce((SELECT product(growth) FROM g WHERE k >= 30 - i), 1.0) AS expected,
  count_if(coalesce(lag <= 29, false)) AS actual
FROM x GROUP BY advertiser, i"""

ORACLE_SQL = {
    "conversion_nowcast": CONVERSION_NOWCAST_SQL,
    "read_click_log": READ_CLICK_LOG_SQL,
    "read_prediction_log": READ_PREDICTION_LOG_SQL,
    "impute_features": IMPUTE_FEATURES_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "bucketize": BUCKETIZE_SQL,
    "hash_bucket": HASH_BUCKET_SQL,
    "attribute_labels": ATTRIBUTE_LABELS_SQL,
    "slice_time": SLICE_TIME_SQL,
    "snapshot_labels": SNAPSHOT_LABELS_SQL,
    "mask_unattributed": MASK_UNATTRIBUTED_SQL,
    "converters_only": CONVERTERS_ONLY_SQL,
    "true_negative_labels": TRUE_NEGATIVE_LABELS_SQL,
    "delayed_positive_labels": DELAYED_POSITIVE_LABELS_SQL,
    "survival_labels": SURVIVAL_LABELS_SQL,
    "samples_window_only": SAMPLES_WINDOW_ONLY_SQL,
    "samples_fake_negative": SAMPLES_FAKE_NEGATIVE_SQL,
    "samples_elapsed": SAMPLES_ELAPSED_SQL,
    "samples_elapsed_flagged": SAMPLES_ELAPSED_FLAGGED_SQL,
    "samples_elapsed_true_label": SAMPLES_ELAPSED_TRUE_LABEL_SQL,
    "samples_two_head": SAMPLES_TWO_HEAD_SQL,
    "samples_duplicate_all": SAMPLES_DUPLICATE_ALL_SQL,
    "samples_duplicate_at_conversion": SAMPLES_DUPLICATE_AT_CONVERSION_SQL,
    "samples_duplicate_at_click": SAMPLES_DUPLICATE_AT_CLICK_SQL,
    "samples_wait_and_confirm": SAMPLES_WAIT_AND_CONFIRM_SQL,
    "samples_move_delayed": SAMPLES_MOVE_DELAYED_SQL,
    "samples_horizon": SAMPLES_HORIZON_SQL,
    "dataset_baseline": DATASET_BASELINE_SQL,
    "dataset_baseline_censored": DATASET_BASELINE_CENSORED_SQL,
    "dataset_survival": DATASET_SURVIVAL_SQL,
    "dataset_tn_dp": DATASET_TN_DP_SQL,
    "dataset_tn_dp_censored": DATASET_TN_DP_CENSORED_SQL,
    "dataset_tn_dp_attributed": DATASET_TN_DP_ATTRIBUTED_SQL,
    "dataset_two_head": DATASET_TWO_HEAD_SQL,
    "dataset_delay_given_conversion": DATASET_DELAY_GIVEN_CONVERSION_SQL,
    "dataset_delay_attributed": DATASET_DELAY_ATTRIBUTED_SQL,
    "dataset_two_head_eval": DATASET_TWO_HEAD_EVAL_SQL,
    "tumbling_slices": TUMBLING_SLICES_SQL,
    "ordered_batches": ORDERED_BATCHES_SQL,
    "train_test_schedule": TRAIN_TEST_SCHEDULE_SQL,
    "conversion_rate": CONVERSION_RATE_SQL,
    "window_coverage": WINDOW_COVERAGE_SQL,
    "observed_rate_gap": OBSERVED_RATE_GAP_SQL,
    "loss_cross_entropy": LOSS_CROSS_ENTROPY_SQL,
    "loss_fake_negative_weighted": LOSS_FAKE_NEGATIVE_WEIGHTED_SQL,
    "loss_fake_negative_corrected": LOSS_FAKE_NEGATIVE_CORRECTED_SQL,
    "loss_elapsed_weighted": LOSS_ELAPSED_WEIGHTED_SQL,
    "loss_label_corrected": LOSS_LABEL_CORRECTED_SQL,
    "loss_duplicate_weighted": LOSS_DUPLICATE_WEIGHTED_SQL,
    "loss_duplicate_corrected": LOSS_DUPLICATE_CORRECTED_SQL,
    "loss_real_negative_weighted": LOSS_REAL_NEGATIVE_WEIGHTED_SQL,
    "loss_delay_probability": LOSS_DELAY_PROBABILITY_SQL,
    "loss_exponential_delay": LOSS_EXPONENTIAL_DELAY_SQL,
    "loss_tn_dp": LOSS_TN_DP_SQL,
    "loss_two_head_pretrain": LOSS_TWO_HEAD_PRETRAIN_SQL,
    "loss_two_head_corrected": LOSS_TWO_HEAD_CORRECTED_SQL,
    "roc_auc": ROC_AUC_SQL,
    "pr_auc": PR_AUC_SQL,
    "log_loss_from_logits": LOG_LOSS_FROM_LOGITS_SQL,
    "log_loss_from_prob": LOG_LOSS_FROM_PROB_SQL,
    "log_loss_from_log_negative": LOG_LOSS_FROM_LOG_NEGATIVE_SQL,
    "calibrate_fake_negative": CALIBRATE_FAKE_NEGATIVE_SQL,
    "evaluate": EVALUATE_SQL,
    "running_weighted_mean": RUNNING_WEIGHTED_MEAN_SQL,
    "validate_presets": VALIDATE_PRESETS_SQL,
    "delay_survival_curve": DELAY_SURVIVAL_CURVE_SQL,
    "calibration_by_decile": CALIBRATION_BY_DECILE_SQL,
}
