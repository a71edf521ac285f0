"""Reference SQL (DuckDB dialect) stating what jobs return, used to test them.

Each statement reads the input tables as views named ``bar_feed``,
``bar_files`` and ``instruments`` and follows the written definitions the
plain way: row-numbered windows, self-joins for gap filling, full-frame
aggregates. None of it is tuned; it exists to be obviously right on small
inputs. Statements are built from shared common-table expressions so every
query starts from the same cleaning steps.
"""

from __future__ import annotations

# Typed feed lines: trading date from the first ten characters of the date
# text, NaN turned into null.
TYPED_LINES = """
typed AS (
    SELECT bar_feed.symbol AS symbol,
           CAST(substr(bar_feed.date, 1, 10) AS DATE) AS date,
           bar_feed.date AS date_text,
           CASE WHEN isnan(open) THEN NULL ELSE CAST(open AS DOUBLE) END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE CAST(high AS DOUBLE) END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE CAST(low AS DOUBLE) END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE CAST(close AS DOUBLE) END AS close,
           CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS adj_close,
           CASE WHEN isnan(volume) THEN NULL ELSE CAST(volume AS DOUBLE) END AS volume,
           CAST(file_id AS BIGINT) AS file_id,
           CAST(line_no AS INTEGER) AS line_no,
           received_at
    FROM bar_feed
)"""

# One row per distinct (file_id, line_no); copies of a line are identical.
DISTINCT_LINES = TYPED_LINES + """,
lines AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY received_at) = 1
)"""

# Earliest line in arrival order per (symbol, date), then the validity checks.
VALID_FIRST_LINES = DISTINCT_LINES + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY received_at, file_id, line_no) AS arrival_rank
    FROM lines
),
first_lines AS (SELECT * FROM ranked WHERE arrival_rank = 1),
valid AS (
    SELECT symbol, date, open, high, low, close, adj_close, volume
    FROM first_lines
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND volume > 0
)"""

# Monday-Friday grid between each symbol's first and last valid date.
WEEKDAY_GRID = VALID_FIRST_LINES + """,
bounds AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM valid GROUP BY symbol),
offsets AS (SELECT symbol, lo, unnest(range(0, CAST(hi - lo AS BIGINT) + 1)) AS i FROM bounds),
calendar_days AS (SELECT symbol, CAST(lo + CAST(i AS INTEGER) AS DATE) AS date FROM offsets),
grid AS (
    SELECT c.symbol, c.date, v.symbol IS NULL AS filled
    FROM calendar_days c LEFT JOIN valid v ON v.symbol = c.symbol AND v.date = c.date
    WHERE isodow(c.date) <= 5
)"""

# Gap filling by grid position between the nearest real rows on each side.
CLEAN_BARS_CTE = WEEKDAY_GRID + """,
positioned AS (
    SELECT g.symbol, g.date, NOT g.filled AS is_real,
           v.open, v.high, v.low, v.close, v.adj_close, v.volume,
           row_number() OVER (PARTITION BY g.symbol ORDER BY g.date) AS pos
    FROM grid g LEFT JOIN valid v ON v.symbol = g.symbol AND v.date = g.date
),
anchors AS (
    SELECT *,
           max(CASE WHEN is_real THEN pos END) OVER (
               PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos,
           min(CASE WHEN is_real THEN pos END) OVER (
               PARTITION BY symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pos
    FROM positioned
),
clean AS (
    SELECT x.symbol, x.date,
           CASE WHEN x.is_real THEN x.open WHEN n.pos IS NULL THEN a.open
                ELSE (n.open - a.open) / CAST(n.pos - a.pos AS DOUBLE) * CAST(x.pos - a.pos AS DOUBLE) + a.open
           END AS open,
           CASE WHEN x.is_real THEN x.high WHEN n.pos IS NULL THEN a.high
                ELSE (n.high - a.high) / CAST(n.pos - a.pos AS DOUBLE) * CAST(x.pos - a.pos AS DOUBLE) + a.high
           END AS high,
           CASE WHEN x.is_real THEN x.low WHEN n.pos IS NULL THEN a.low
                ELSE (n.low - a.low) / CAST(n.pos - a.pos AS DOUBLE) * CAST(x.pos - a.pos AS DOUBLE) + a.low
           END AS low,
           CASE WHEN x.is_real THEN x.close WHEN n.pos IS NULL THEN a.close
                ELSE (n.close - a.close) / CAST(n.pos - a.pos AS DOUBLE) * CAST(x.pos - a.pos AS DOUBLE) + a.close
           END AS close,
           CASE WHEN x.is_real THEN x.adj_close END AS adj_close,
           CASE WHEN x.is_real THEN x.volume ELSE 0.0 END AS volume,
           NOT x.is_real AS filled
    FROM anchors x
    JOIN positioned a ON a.symbol = x.symbol AND a.pos = x.prev_pos
    LEFT JOIN positioned n ON n.symbol = x.symbol AND n.pos = x.next_pos
)"""

# Clean rows with the per-row inputs of the indicators.
CLEAN_WITH_CHANGE = CLEAN_BARS_CTE + """,
series AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS t,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
           lag(volume) OVER (PARTITION BY symbol ORDER BY date) AS prev_volume,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change
    FROM clean
),
moves AS (
    SELECT *,
           CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0.0 END AS gain,
           CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0.0 END AS loss,
           high - low AS volatility_abs,
           greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr
    FROM series
)"""

# The rolling statistics behind the trend views (null unless the window is complete).
TREND_INPUTS = CLEAN_WITH_CHANGE + """,
rolling AS (
    SELECT *,
           CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_close_30d,
           CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS avg_gain,
           CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS avg_loss
    FROM moves
    WINDOW w30 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
trend AS (
    SELECT symbol, date, close, ma_close_30d,
           CASE WHEN avg_gain + avg_loss <> 0 THEN 100.0 * avg_gain / (avg_gain + avg_loss) END AS rsi_14
    FROM rolling
    WHERE close IS NOT NULL AND ma_close_30d IS NOT NULL
      AND avg_gain IS NOT NULL AND avg_loss IS NOT NULL AND avg_gain + avg_loss <> 0
)"""

# Whole-history range statistics per symbol and the one-sided spike flag.
SPIKE_INPUTS = CLEAN_WITH_CHANGE + """,
range_stats AS (
    SELECT symbol, count(*) AS rows, avg(volatility_abs) AS volatility_mean,
           stddev_samp(volatility_abs) AS volatility_std
    FROM moves GROUP BY symbol
),
spikes AS (
    SELECT m.symbol, m.date, m.volatility_abs,
           coalesce(m.volatility_abs > s.volatility_mean + 2.0 * s.volatility_std, false) AS is_spike
    FROM moves m JOIN range_stats s USING (symbol)
)"""

# Reason a distinct line is not used by cleaning; appended to a chain that has ``ranked``.
QUARANTINE_STEP = """,
quarantine AS (
    SELECT file_id, line_no, symbol, date,
           CASE WHEN arrival_rank > 1 THEN 'duplicate'
                WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                    THEN 'incomplete'
                WHEN volume <= 0 THEN 'not_traded'
                WHEN isodow(date) >= 6 THEN 'weekend'
           END AS reason
    FROM ranked
)"""


def _with(cte: str, body: str) -> str:
    return "WITH" + cte + "\n" + body.strip() + "\n"


NORMALIZE_BAR_TYPES = _with(TYPED_LINES, """
SELECT symbol, date, open, high, low, close, adj_close, volume, file_id, line_no, received_at FROM typed
""")

INGEST_RAW_BARS = _with(DISTINCT_LINES, """
SELECT symbol, date, date_text, open, high, low, close, adj_close, volume, file_id, line_no, received_at FROM lines
""")

DEDUPE_FIRST_PER_DATE = _with(VALID_FIRST_LINES, """
SELECT symbol, date, open, high, low, close, adj_close, volume, file_id, line_no, received_at FROM first_lines
""")

BUSINESS_DAY_GRID = _with(WEEKDAY_GRID, "SELECT symbol, date, filled FROM grid")

CLEAN_BARS = _with(CLEAN_BARS_CTE, """
SELECT symbol, date, open, high, low, close, adj_close, volume FROM clean
""")

QUARANTINE_REJECTED_BARS = _with(VALID_FIRST_LINES + QUARANTINE_STEP, """
SELECT file_id, line_no, symbol, date, reason FROM quarantine WHERE reason IS NOT NULL
""")

DATA_QUALITY_REPORT = _with(CLEAN_BARS_CTE + QUARANTINE_STEP, """
SELECT f.symbol,
       coalesce(l.lines, 0) AS lines,
       f.feed_rows - coalesce(l.lines, 0) AS repeated_lines,
       coalesce(q.duplicate, 0) AS duplicate,
       coalesce(q.incomplete, 0) AS incomplete,
       coalesce(q.not_traded, 0) AS not_traded,
       coalesce(q.weekend, 0) AS weekend,
       coalesce(c.clean_rows, 0) AS clean_rows,
       coalesce(c.filled_rows, 0) AS filled_rows,
       c.first_date, c.last_date
FROM (SELECT symbol, count(*) AS feed_rows FROM bar_feed GROUP BY symbol) f
LEFT JOIN (SELECT symbol, count(*) AS lines FROM lines GROUP BY symbol) l USING (symbol)
LEFT JOIN (
    SELECT symbol,
           count(*) FILTER (WHERE reason = 'duplicate') AS duplicate,
           count(*) FILTER (WHERE reason = 'incomplete') AS incomplete,
           count(*) FILTER (WHERE reason = 'not_traded') AS not_traded,
           count(*) FILTER (WHERE reason = 'weekend') AS weekend
    FROM quarantine GROUP BY symbol
) q USING (symbol)
LEFT JOIN (
    SELECT symbol, count(*) AS clean_rows, count(*) FILTER (WHERE filled) AS filled_rows,
           min(date) AS first_date, max(date) AS last_date
    FROM clean GROUP BY symbol
) c USING (symbol)
""")

GAP_RUNS = _with(WEEKDAY_GRID, """
SELECT symbol, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS weekdays,
       min(date) > min(grid_start) AS anchored
FROM (
    SELECT *, grid_pos - row_number() OVER (PARTITION BY symbol ORDER BY date) AS island
    FROM (
        SELECT symbol, date, filled,
               row_number() OVER (PARTITION BY symbol ORDER BY date) AS grid_pos,
               min(date) OVER (PARTITION BY symbol) AS grid_start
        FROM grid
    ) numbered
    WHERE filled
) runs
GROUP BY symbol, island
""")

CONFLICTING_REVISIONS = _with(VALID_FIRST_LINES, """
SELECT a.symbol, a.date, a.lines, v.versions, a.first_received, a.last_received,
       (f.open IS NOT NULL AND f.high IS NOT NULL AND f.low IS NOT NULL AND f.close IS NOT NULL
        AND f.volume IS NOT NULL) AS first_is_complete
FROM (
    SELECT symbol, date, count(*) AS lines, min(received_at) AS first_received, max(received_at) AS last_received
    FROM lines GROUP BY symbol, date
) a
JOIN (
    SELECT symbol, date, count(*) AS versions
    FROM (SELECT DISTINCT symbol, date, open, high, low, close, adj_close, volume FROM lines) d
    GROUP BY symbol, date HAVING count(*) >= 2
) v USING (symbol, date)
JOIN first_lines f USING (symbol, date)
""")

LATE_ARRIVALS = _with(DISTINCT_LINES, """
SELECT l.file_id, l.line_no, l.symbol, l.date, l.received_at, m.watermark,
       CAST(m.watermark - l.date AS INTEGER) AS days_late
FROM lines l
JOIN (
    SELECT symbol, file_id,
           max(file_max) OVER (PARTITION BY symbol ORDER BY received_at, file_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM (SELECT symbol, file_id, received_at, max(date) AS file_max FROM lines
          GROUP BY symbol, file_id, received_at) per_file
) m USING (symbol, file_id)
WHERE m.watermark - l.date > 3
""")

RECONCILE_FILE_ROW_COUNTS = """
SELECT f.file_id, f.source_file, f.declared_rows,
       coalesce(l.loaded_rows, 0) AS loaded_rows,
       coalesce(l.distinct_lines, 0) AS distinct_lines,
       CASE WHEN coalesce(l.loaded_rows, 0) = 0 THEN 'missing'
            WHEN l.loaded_rows > l.distinct_lines THEN 'reloaded'
            WHEN f.declared_rows IS NULL THEN 'no_trailer'
            WHEN f.declared_rows <> l.distinct_lines THEN 'count_mismatch'
            ELSE 'ok'
       END AS status
FROM bar_files f
LEFT JOIN (
    SELECT file_id, count(*) AS loaded_rows, count(DISTINCT line_no) AS distinct_lines
    FROM bar_feed GROUP BY file_id
) l USING (file_id)
"""

BARS_OUTSIDE_LISTING = _with(CLEAN_BARS_CTE, """
SELECT c.symbol, c.date,
       CASE WHEN i.symbol IS NULL THEN 'unknown_symbol'
            WHEN c.date < i.listed_on THEN 'before_listing'
            WHEN i.delisted_on IS NOT NULL AND c.date > i.delisted_on THEN 'after_delisting'
       END AS reason
FROM clean c LEFT JOIN instruments i ON i.symbol = c.symbol
WHERE i.symbol IS NULL OR c.date < i.listed_on OR (i.delisted_on IS NOT NULL AND c.date > i.delisted_on)
""")

SUSPECT_BARS = _with(CLEAN_BARS_CTE, """
SELECT * FROM (
    SELECT symbol, date, open, high, low, close,
           CASE WHEN high < low THEN 'high_below_low'
                WHEN low <= 0 THEN 'low_not_positive'
                WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
           END AS problem
    FROM clean
) checked WHERE problem IS NOT NULL
""")

VOLATILITY_COLUMNS = _with(CLEAN_BARS_CTE, """
SELECT symbol, date, high - low AS volatility_abs,
       CASE WHEN low <> 0 THEN (high - low) / low END AS volatility_pct
FROM clean
""")

CALENDAR_FEATURES = _with(CLEAN_BARS_CTE, """
SELECT symbol, date, CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(dayofyear(date) AS INTEGER) AS day_of_year
FROM clean
""")

LAG_FEATURES = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date, prev_close AS lag_close, prev_volume AS lag_volume FROM series
""")

PRICE_CHANGE = _with(CLEAN_WITH_CHANGE, "SELECT symbol, date, change FROM series")

TRUE_RANGE = _with(CLEAN_WITH_CHANGE, "SELECT symbol, date, tr AS true_range FROM moves")

OBV = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date,
       sum(sign(change) * volume) OVER (PARTITION BY symbol ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
FROM series
""")

TARGET_UP_LABEL = _with(CLEAN_BARS_CTE, """
SELECT symbol, date,
       CAST(coalesce(lead(close) OVER (PARTITION BY symbol ORDER BY date) > close, false) AS INTEGER) AS target_up
FROM clean
""")

MOVING_AVERAGE = _with(CLEAN_BARS_CTE, """
SELECT symbol, date,
       CASE WHEN count(close) OVER w = 10 THEN avg(close) OVER w END AS moving_average
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
""")

ROLLING_STD = _with(CLEAN_BARS_CTE, """
SELECT symbol, date,
       CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS rolling_std
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
""")

AVERAGE_GAIN_LOSS = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date,
       CASE WHEN count(gain) OVER w = 14 THEN avg(gain) OVER w END AS avg_gain,
       CASE WHEN count(loss) OVER w = 14 THEN avg(loss) OVER w END AS avg_loss
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
""")

RSI = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date,
       CASE WHEN g + l <> 0 THEN 100.0 * g / (g + l) END AS rsi
FROM (
    SELECT symbol, date,
           CASE WHEN count(gain) OVER w = 14 THEN avg(gain) OVER w END AS g,
           CASE WHEN count(loss) OVER w = 14 THEN avg(loss) OVER w END AS l
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
) means
""")

BOLLINGER_BANDS = _with(CLEAN_BARS_CTE, """
SELECT symbol, date, m + 2.0 * s AS bb_upper, m - 2.0 * s AS bb_lower
FROM (
    SELECT symbol, date,
           CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS m,
           CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS s
    FROM clean
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) bands
""")

ATR = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date, CASE WHEN count(tr) OVER w = 14 THEN avg(tr) OVER w END AS atr
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
""")

DAILY_TREND = _with(TREND_INPUTS, "SELECT symbol, date, close, ma_close_30d, rsi_14 FROM trend")

TREND_CROSSOVERS = _with(TREND_INPUTS, """
SELECT symbol, date, CASE WHEN above THEN 'up' ELSE 'down' END AS direction, close, ma_close_30d
FROM (
    SELECT *, close - ma_close_30d > 1e-12 * abs(ma_close_30d) AS above,
           lag(close - ma_close_30d > 1e-12 * abs(ma_close_30d)) OVER (PARTITION BY symbol ORDER BY date) AS was_above
    FROM trend
) flagged
WHERE was_above IS NOT NULL AND above <> was_above
""")

RSI_ZONES = _with(TREND_INPUTS, """
SELECT symbol, date, rsi_14,
       CASE WHEN rsi_14 - 70 > 1e-12 * 70 THEN 'overbought' WHEN 30 - rsi_14 > 1e-12 * abs(rsi_14) THEN 'oversold'
            ELSE 'neutral' END AS zone
FROM trend
""")

SERIES_VOLATILITY_STATS = _with(SPIKE_INPUTS, """
SELECT symbol, rows, volatility_mean, volatility_std FROM range_stats
""")

VOLATILITY_SPIKES = _with(SPIKE_INPUTS, "SELECT symbol, date, volatility_abs, is_spike FROM spikes")

SPIKE_DAYS = _with(SPIKE_INPUTS, "SELECT symbol, date, volatility_abs FROM spikes WHERE is_spike")

WEEKLY_SUMMARY = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, CAST(date_trunc('week', date) + INTERVAL 6 DAY AS DATE) AS date,
       arg_min(close, date) AS close_first, arg_max(close, date) AS close_last, avg(close) AS close_mean,
       sum(volume) AS volume_sum, max(volatility_abs) AS volatility_abs_max
FROM moves
GROUP BY symbol, date_trunc('week', date)
""")

MONTHLY_SUMMARY = _with(CLEAN_BARS_CTE, """
SELECT symbol, last_day(date) AS date,
       arg_min(close, date) AS close_first, arg_max(close, date) AS close_last, avg(close) AS close_mean,
       sum(volume) AS volume_sum
FROM clean
GROUP BY symbol, last_day(date)
""")

WEEKLY_VOLUME = _with(CLEAN_BARS_CTE, """
SELECT symbol, CAST(date_trunc('week', date) + INTERVAL 6 DAY AS DATE) AS date, sum(volume) AS volume_sum
FROM clean
GROUP BY symbol, date_trunc('week', date)
""")

CALENDAR_RESAMPLE = _with(CLEAN_BARS_CTE, """
SELECT symbol, CAST(date_trunc('week', date) + INTERVAL 6 DAY AS DATE) AS date,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       sum(volume) AS volume, CAST(count(*) AS INTEGER) AS rows
FROM clean
GROUP BY symbol, date_trunc('week', date)
""")

DAILY_RETURNS = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date,
       CASE WHEN prev_close <> 0 THEN close / prev_close END - 1.0 AS return_1d,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return_1d
FROM series
""")

VENDOR_DELIVERY_TIMELINESS = _with(DISTINCT_LINES, """
SELECT f.vendor, CAST(timezone('UTC', f.received_at) AS DATE) AS delivery_day,
       count(*) AS files,
       CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS lines,
       CASE WHEN sum(p.lines) > 0 THEN sum(p.delay_sum) / sum(p.lines) END AS mean_delay_days,
       CAST(max(p.delay_max) AS INTEGER) AS max_delay_days,
       CAST(coalesce(sum(p.late), 0) AS BIGINT) AS late_lines
FROM bar_files f
LEFT JOIN (
    SELECT file_id, count(*) AS lines,
           sum(CAST(timezone('UTC', received_at) AS DATE) - date) AS delay_sum,
           max(CAST(timezone('UTC', received_at) AS DATE) - date) AS delay_max,
           count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - date > 3) AS late
    FROM lines GROUP BY file_id
) p USING (file_id)
GROUP BY f.vendor, CAST(timezone('UTC', f.received_at) AS DATE)
""")

MERGE_BAR_REVISIONS = _with(DISTINCT_LINES, """
SELECT symbol, date, open, high, low, close, adj_close, volume, file_id, line_no, received_at
FROM lines
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
""")

APPROX_TRADED_SYMBOLS_PER_DAY = _with(WEEKDAY_GRID, """
SELECT date, count(DISTINCT symbol) AS symbols FROM grid WHERE NOT filled GROUP BY date
""")

# Complete training rows need no EMA value: the exponential means are never null.
TRAINING_LABEL_BALANCE = _with(TREND_INPUTS, """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, count(*) AS rows, CAST(sum(target_up) AS BIGINT) AS up_rows,
       sum(target_up) / count(*) AS up_share
FROM (
    SELECT symbol, date, t, adj_close, low, avg_gain, avg_loss,
           CAST(coalesce(lead(close) OVER (PARTITION BY symbol ORDER BY date) > close, false) AS INTEGER) AS target_up
    FROM rolling
) labelled
WHERE t >= 30 AND adj_close IS NOT NULL AND low <> 0 AND avg_gain IS NOT NULL AND avg_gain + avg_loss <> 0
GROUP BY symbol, year(date)
""")

SPIKES_BY_EXCHANGE_MONTH = _with(SPIKE_INPUTS, """
SELECT i.exchange_code, last_day(s.date) AS month, count(*) AS spike_days, count(DISTINCT s.symbol) AS symbols
FROM spikes s LEFT JOIN instruments i ON i.symbol = s.symbol
WHERE s.is_spike
GROUP BY i.exchange_code, last_day(s.date)
""")

WEEKLY_TURNOVER_BY_EXCHANGE = _with(CLEAN_BARS_CTE, """
SELECT i.exchange_code, e.currency, CAST(date_trunc('week', c.date) + INTERVAL 6 DAY AS DATE) AS date,
       sum(c.close * c.volume) AS turnover, count(DISTINCT c.symbol) AS symbols
FROM clean c
LEFT JOIN instruments i ON i.symbol = c.symbol
LEFT JOIN exchanges e ON e.exchange_code = i.exchange_code
GROUP BY i.exchange_code, e.currency, date_trunc('week', c.date)
""")

ADJUSTED_CLOSE_BREAKS = _with(CLEAN_BARS_CTE, """
SELECT symbol, date, previous_date, previous_ratio, ratio,
       CASE WHEN previous_ratio <> 0 THEN ratio / previous_ratio END AS factor
FROM (
    SELECT symbol, date, ratio, lag(date) OVER w AS previous_date, lag(ratio) OVER w AS previous_ratio
    FROM (SELECT symbol, date, adj_close / close AS ratio FROM clean WHERE adj_close IS NOT NULL AND close <> 0) ratios
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
) steps
WHERE abs(ratio - previous_ratio) > 0.001 * abs(previous_ratio)
""")

ROLLING_VOLATILITY_REGIME = _with(CLEAN_WITH_CHANGE, """
SELECT symbol, date, volatility,
       CASE WHEN volatility IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY symbol, volatility IS NULL ORDER BY round(volatility, 10)) END AS percentile
FROM (
    SELECT symbol, date, CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS volatility
    FROM (SELECT symbol, date, CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS r FROM series) returns
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) rolling
""")

VOLUME_CALENDAR_PROFILE = _with(CLEAN_BARS_CTE, """
SELECT symbol, pattern, bucket, count(*) AS days, avg(volume) AS volume_mean, avg(volume) / min(mean) AS relative_volume
FROM (
    SELECT symbol, volume, avg(volume) OVER (PARTITION BY symbol) AS mean, 'month_end' AS pattern,
           CAST(len(list_filter(range(1, CAST(last_day(date) - date AS BIGINT) + 1),
                                lambda i: isodow(date + CAST(i AS INTEGER)) <= 5)) AS INTEGER) AS bucket
    FROM clean WHERE volume > 0
    UNION ALL
    SELECT symbol, volume, avg(volume) OVER (PARTITION BY symbol), 'weekday', CAST(isodow(date) - 1 AS INTEGER)
    FROM clean WHERE volume > 0
) days
GROUP BY symbol, pattern, bucket
""")

EXPLAIN_SPIKE_DAYS = _with(SPIKE_INPUTS, """,
days AS (
    SELECT s.*, i.sector FROM spikes s
    JOIN clean c ON c.symbol = s.symbol AND c.date = s.date AND c.volume > 0
    LEFT JOIN instruments i ON i.symbol = s.symbol
)
SELECT d.symbol, d.date, d.volatility_abs, count(p.symbol) AS peers, count(*) FILTER (WHERE p.is_spike) AS spiking_peers,
       d.sector,
       CASE WHEN d.sector IS NOT NULL THEN count(*) FILTER (WHERE p.sector = d.sector) END AS sector_peers,
       CASE WHEN d.sector IS NOT NULL THEN count(*) FILTER (WHERE p.sector = d.sector AND p.is_spike) END AS spiking_sector_peers
FROM days d LEFT JOIN days p ON p.date = d.date AND p.symbol <> d.symbol
WHERE d.is_spike
GROUP BY d.symbol, d.date, d.volatility_abs, d.sector
""")

BACKTEST_CROSSOVER_SIGNALS = _with(TREND_INPUTS, """,
crossovers AS (
    SELECT symbol, date, above FROM (
        SELECT symbol, date, close - ma_close_30d > 1e-12 * abs(ma_close_30d) AS above,
               lag(close - ma_close_30d > 1e-12 * abs(ma_close_30d)) OVER (PARTITION BY symbol ORDER BY date) AS was_above
        FROM trend
    ) flagged WHERE above <> was_above
),
traded AS (SELECT symbol, date, close FROM clean WHERE volume > 0),
ends AS (SELECT symbol, arg_max(close, date) AS last_close FROM traded GROUP BY symbol),
acted AS (
    SELECT c.symbol, c.above, t.close AS price, lead(t.close) OVER (PARTITION BY c.symbol ORDER BY c.date) AS next_price
    FROM crossovers c ASOF JOIN traded t ON t.symbol = c.symbol AND c.date <= t.date
),
trades AS (SELECT symbol, price, coalesce(next_price, last_close) AS sale FROM acted JOIN ends USING (symbol) WHERE above),
results AS (
    SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE sale > price) AS wins,
           CASE WHEN count(*) FILTER (WHERE price = 0) = 0 THEN product(sale / price) END AS growth
    FROM trades GROUP BY symbol
),
starts AS (
    SELECT s.symbol, t.close AS first_close
    FROM (SELECT symbol, min(date) AS date FROM trend GROUP BY symbol) s
    ASOF JOIN traded t ON t.symbol = s.symbol AND s.date <= t.date
)
SELECT s.symbol, coalesce(r.trades, 0) AS trades, coalesce(r.wins, 0) AS wins,
       CASE WHEN r.symbol IS NULL THEN 1.0 ELSE r.growth END AS strategy_growth,
       CASE WHEN f.first_close <> 0 THEN e.last_close / f.first_close END AS hold_growth
FROM (SELECT DISTINCT symbol FROM trend) s
LEFT JOIN results r USING (symbol) LEFT JOIN starts f USING (symbol) LEFT JOIN ends e USING (symbol)
""")

_BY_JOB = {
    "adjusted_close_breaks": ADJUSTED_CLOSE_BREAKS,
    "rolling_volatility_regime": ROLLING_VOLATILITY_REGIME,
    "volume_calendar_profile": VOLUME_CALENDAR_PROFILE,
    "explain_spike_days": EXPLAIN_SPIKE_DAYS,
    "backtest_crossover_signals": BACKTEST_CROSSOVER_SIGNALS,
    "normalize_bar_types": NORMALIZE_BAR_TYPES,
    "ingest_raw_bars": INGEST_RAW_BARS,
    "dedupe_first_per_date": DEDUPE_FIRST_PER_DATE,
    "business_day_grid": BUSINESS_DAY_GRID,
    "clean_bars": CLEAN_BARS,
    "quarantine_rejected_bars": QUARANTINE_REJECTED_BARS,
    "data_quality_report": DATA_QUALITY_REPORT,
    "gap_runs": GAP_RUNS,
    "conflicting_revisions": CONFLICTING_REVISIONS,
    "late_arrivals": LATE_ARRIVALS,
    "reconcile_file_row_counts": RECONCILE_FILE_ROW_COUNTS,
    "bars_outside_listing": BARS_OUTSIDE_LISTING,
    "suspect_bars": SUSPECT_BARS,
    "volatility_columns": VOLATILITY_COLUMNS,
    "calendar_features": CALENDAR_FEATURES,
    "lag_features": LAG_FEATURES,
    "price_change": PRICE_CHANGE,
    "true_range": TRUE_RANGE,
    "obv": OBV,
    "target_up_label": TARGET_UP_LABEL,
    "moving_average": MOVING_AVERAGE,
    "rolling_std": ROLLING_STD,
    "average_gain_loss": AVERAGE_GAIN_LOSS,
    "rsi": RSI,
    "bollinger_bands": BOLLINGER_BANDS,
    "atr": ATR,
    "daily_trend": DAILY_TREND,
    "trend_crossovers": TREND_CROSSOVERS,
    "rsi_zones": RSI_ZONES,
    "series_volatility_stats": SERIES_VOLATILITY_STATS,
    "volatility_spikes": VOLATILITY_SPIKES,
    "spike_days": SPIKE_DAYS,
    "weekly_summary": WEEKLY_SUMMARY,
    "monthly_summary": MONTHLY_SUMMARY,
    "weekly_volume": WEEKLY_VOLUME,
    "calendar_resample": CALENDAR_RESAMPLE,
    "merge_bar_revisions": MERGE_BAR_REVISIONS,
    "approx_traded_symbols_per_day": APPROX_TRADED_SYMBOLS_PER_DAY,
    "training_label_balance": TRAINING_LABEL_BALANCE,
    "spikes_by_exchange_month": SPIKES_BY_EXCHANGE_MONTH,
    "weekly_turnover_by_exchange": WEEKLY_TURNOVER_BY_EXCHANGE,
    "daily_returns": DAILY_RETURNS,
    "vendor_delivery_timeliness": VENDOR_DELIVERY_TIMELINESS,
}


def oracle_queries() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return dict(_BY_JOB)
