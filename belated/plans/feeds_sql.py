"""DuckDB SQL stating what the feed jobs return, over views click_feed and
conversion_feed, used as independent checks of the streamed results."""

# Clean feed clicks and clean conversions (first delivery, delivery counts).
CLEAN_FEEDS = """
fc AS (
  SELECT click_id, event_id, user_id, click_time, arrival_time, campaign, num, cat, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY arrival_time, event_id) AS rn,
           count(*) OVER (PARTITION BY click_id) AS deliveries
    FROM click_feed WHERE num IS NOT NULL AND len(num) = 8 AND cat IS NOT NULL AND len(cat) = 9)
  WHERE rn = 1),
cv AS (
  SELECT event_id, click_id, user_id, conv_time, arrival_time, sends, click_id IS NOT NULL AS attributed FROM (
    SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY click_id, conv_time,
             CASE WHEN click_id IS NULL THEN user_id END) AS sends
    FROM conversion_feed
    WINDOW w AS (PARTITION BY click_id, conv_time, CASE WHEN click_id IS NULL THEN user_id END
                 ORDER BY arrival_time, event_id))
  WHERE rn = 1)"""


def secs(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 1000000.0) AS BIGINT)"


ATTRIBUTION = """
att AS (
  SELECT fc.click_id, fc.click_time,
    (SELECT min(cv.conv_time) FROM cv WHERE cv.click_id = fc.click_id AND cv.conv_time >= fc.click_time
       AND cv.conv_time < fc.click_time + INTERVAL 1 DAY) AS conv_time
  FROM fc)"""

INGEST_CLICK_FEED_SQL = "WITH" + CLEAN_FEEDS + "\nSELECT * FROM fc"
INGEST_CONVERSION_FEED_SQL = "WITH" + CLEAN_FEEDS + "\nSELECT * FROM cv"

CLICKS_FROM_EVENTS_SQL = "WITH" + CLEAN_FEEDS + f"""
, m AS (SELECT fc.click_id, fc.user_id, fc.click_time,
    (SELECT min(cv.conv_time) FROM cv WHERE cv.user_id = fc.user_id AND cv.conv_time >= fc.click_time)
      AS matched_conv_time FROM fc)
SELECT click_id, user_id, click_time, matched_conv_time, {secs('matched_conv_time', 'click_time')} AS delay_s
FROM m"""

STREAM_ATTRIBUTION_SQL = "WITH" + CLEAN_FEEDS + "," + ATTRIBUTION + """
SELECT click_id, click_time, conv_time, CASE WHEN conv_time IS NOT NULL THEN 1 ELSE 0 END AS label FROM att"""

UPSERT_CLICK_CONVERSIONS_SQL = "WITH" + CLEAN_FEEDS + """
SELECT fc.click_id, fc.click_time, min(cv.conv_time) AS first_conv_time, count(cv.conv_time) AS conversions,
  greatest(fc.arrival_time, coalesce(max(cv.arrival_time), fc.arrival_time)) AS last_arrival
FROM fc LEFT JOIN cv ON cv.click_id = fc.click_id AND cv.conv_time >= fc.click_time
GROUP BY fc.click_id, fc.click_time, fc.arrival_time"""

STREAM_SAMPLES_SQL = "WITH" + CLEAN_FEEDS + "," + ATTRIBUTION + """
, a AS (SELECT *, epoch_us(conv_time) - epoch_us(click_time) AS d_us FROM att)
SELECT click_id, 1 AS emission, click_time AS sample_time,
  CASE WHEN conv_time IS NOT NULL AND d_us <= 3600000000 THEN conv_time ELSE click_time + INTERVAL 1 HOUR END
    AS available_time,
  CASE WHEN conv_time IS NOT NULL AND d_us <= 3600000000 THEN 1 ELSE 0 END AS label FROM a
UNION ALL
SELECT click_id, 2, conv_time, conv_time, 1 FROM a WHERE conv_time IS NOT NULL AND d_us > 3600000000"""

STREAM_SLICE_METRICS_SQL = "WITH" + CLEAN_FEEDS + "," + ATTRIBUTION + """
, h AS (SELECT date_trunc('hour', click_time) AS window_start, count(*) AS clicks,
          count(conv_time) AS conversions, count(conv_time) / count(*) AS rate FROM att GROUP BY 1)
SELECT h.window_start, h.clicks, h.conversions, h.rate,
  CASE WHEN p.rate IS NULL THEN NULL ELSE
    -(h.conversions * ln(least(1.0, greatest(1e-20, p.rate)))
      + (h.clicks - h.conversions) * ln(least(1.0, greatest(1e-20, 1 - p.rate)))) / h.clicks END AS log_loss
FROM h LEFT JOIN h p ON p.window_start = h.window_start - INTERVAL 1 HOUR"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT 'click' AS feed, date_trunc('hour', click_time) AS event_hour, {secs('arrival_time', 'click_time')} AS lag_s,
         click_id, CAST(NULL AS TIMESTAMPTZ) AS conv_time FROM click_feed
  UNION ALL
  SELECT 'conversion', date_trunc('hour', conv_time), {secs('arrival_time', 'conv_time')}, click_id, conv_time
  FROM conversion_feed)
SELECT feed, event_hour, count(*) AS rows, count_if(lag_s > 600) AS late_rows, max(lag_s) AS max_lag_s,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT click_id, conv_time FROM r r2
              WHERE r2.feed = r.feed AND r2.event_hour = r.event_hour)) AS redeliveries
FROM r GROUP BY feed, event_hour"""

FEED_CLICK_LOG_SQL = "WITH" + CLEAN_FEEDS + f"""
, o AS (SELECT date_trunc('day', min(click_time)) AS origin FROM fc),
first AS (SELECT fc.click_id, min(cv.conv_time) AS conv_time FROM fc JOIN cv
          ON cv.click_id = fc.click_id AND cv.attributed AND cv.conv_time >= fc.click_time GROUP BY fc.click_id)
SELECT fc.click_id, {secs('fc.click_time', 'o.origin')} AS click_ts, {secs('first.conv_time', 'o.origin')} AS conv_ts,
  num[1] AS num_0, num[2] AS num_1, num[3] AS num_2, num[4] AS num_3, num[5] AS num_4, num[6] AS num_5,
  num[7] AS num_6, num[8] AS num_7, cat[1] AS cat_0, cat[2] AS cat_1, cat[3] AS cat_2, cat[4] AS cat_3,
  cat[5] AS cat_4, cat[6] AS cat_5, cat[7] AS cat_6, cat[8] AS cat_7, cat[9] AS cat_8
FROM fc CROSS JOIN o LEFT JOIN first USING (click_id)"""

ORACLE_SQL = {
}
