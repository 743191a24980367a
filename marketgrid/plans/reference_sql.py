"""Building blocks of the reference SQL (DuckDB dialect) that tests compare jobs with.

Each job module defines its own ``*_SQL`` constants from these blocks. They
state the rules of the jobs in plain SQL over the landed tables, computed the
slow and simple way (cross joins, no islands), independently of the Spark code.
"""

from __future__ import annotations

# sessions, iv (normalised intervals) and clean_bars (latest delivery, NaN as NULL)
BASE = """
WITH sessions AS (SELECT DISTINCT session_date AS date FROM trading_sessions WHERE session_date IS NOT NULL),
iv AS (SELECT universe, symbol AS raw_symbol,
              replace(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '.', '-') AS symbol,
              start_date, end_date FROM membership_intervals),
raw AS (
  SELECT batch_id, fetched_at, date, symbol,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM price_bars WHERE date IN (SELECT date FROM sessions)
),
clean_bars AS (
  SELECT date, symbol, open, high, low, close, adj_close, volume, fetched_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, batch_id DESC) AS rn FROM raw
  ) WHERE rn = 1
),
default_as_of AS (SELECT CAST(max(date) + 1 AS DATE) AS d FROM sessions)
"""

DEFAULT_AS_OF = "(SELECT d FROM default_as_of)"
HISTORY_START = "DATE '2010-01-01'"


def padded(p: str, start: str, end: str, symbols: str, price: str = "adj_close") -> str:
    """CTEs ``{p}_cal`` and ``{p}_w``: padded returns of ``symbols`` (a query returning
    a symbol column) over sessions in [start, end); columns date, idx, symbol,
    close, arith_ret, log_ret."""
    return f""",
{p}_cal AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM sessions WHERE date >= {start} AND date < {end}),
{p}_px AS (SELECT b.symbol, c.idx, b.{price} AS price FROM clean_bars b JOIN {p}_cal c USING (date)),
{p}_syms AS (SELECT DISTINCT symbol FROM {p}_px WHERE price IS NOT NULL AND symbol IN ({symbols})),
{p}_grid AS (SELECT c.date, c.idx, s.symbol, x.price FROM {p}_syms s CROSS JOIN {p}_cal c
             LEFT JOIN {p}_px x ON x.symbol = s.symbol AND x.idx = c.idx),
{p}_f AS (SELECT *,
    last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f,
    last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gp,
    lag(price) OVER (PARTITION BY symbol ORDER BY idx) AS pp
  FROM {p}_grid),
{p}_w AS (SELECT date, idx, symbol, price AS close,
    CASE WHEN gp <> 0 THEN f / gp - 1 END AS arith_ret,
    CASE WHEN pp > 0 AND price > 0 THEN ln(price / pp) END AS log_ret
  FROM {p}_f)"""


def members_open(p: str, day: str) -> str:
    """CTE ``{p}_members``: distinct (universe, symbol) open on ``day``."""
    return f""",
{p}_members AS (SELECT DISTINCT universe, symbol FROM iv
  WHERE start_date <= {day} AND (end_date IS NULL OR {day} < end_date))"""


def backfill(p: str, as_of: str = DEFAULT_AS_OF, start: str = HISTORY_START) -> str:
    """CTE ``{p}_truth``: the full backfill at ``as_of``."""
    last = f"(SELECT max(date) FROM sessions WHERE date < {as_of})"
    return (
        members_open(p, last)
        + padded(p, start, as_of, f"SELECT symbol FROM {p}_members")
        + f""",
{p}_truth AS (SELECT w.date, m.universe, w.symbol, w.close, w.arith_ret, w.log_ret
  FROM {p}_w w JOIN {p}_members m USING (symbol))"""
    )


TIMELINE = """,
timeline AS (SELECT DISTINCT s.date, iv.universe, iv.symbol FROM iv JOIN sessions s
  ON iv.start_date <= s.date AND (iv.end_date IS NULL OR s.date < iv.end_date))"""

# Prediction files parsed the way ingestion parses them: lines, header positions
# and typed cells. CTE ``lines`` has one row per non-empty data line.
PREDICTION_LINES = """,
pf_body AS (SELECT file_id, path, landed_at,
    list_transform(string_split(regexp_replace(body, '^\\x{FEFF}', ''), chr(10)), lambda x: regexp_replace(x, chr(13) || '$', '')) AS ls
  FROM prediction_files),
pf_head AS (SELECT *, list_position(list_transform(ls, lambda x: x <> ''), true) AS hpos FROM pf_body),
pf_hdr AS (SELECT *, list_transform(string_split(coalesce(ls[hpos], ''), ','), lambda x: trim(x)) AS h FROM pf_head),
pf_pos AS (SELECT *,
    CASE WHEN regexp_extract(path, '(^|/)predictions/([^/]+)/', 2) <> '' THEN regexp_extract(path, '(^|/)predictions/([^/]+)/', 2) ELSE 'UNKNOWN' END AS universe,
    coalesce(nullif(list_position(h, 'date'), 0), nullif(list_position(h, 'Date'), 0), nullif(list_position(h, 'as_of'), 0), nullif(list_position(h, 'timestamp'), 0)) AS dpos,
    coalesce(nullif(list_position(h, 'symbol'), 0), nullif(list_position(h, 'ticker'), 0), nullif(list_position(h, 'SYM'), 0), nullif(list_position(h, 'Symbol'), 0), nullif(list_position(h, 'Ticker'), 0)) AS spos,
    coalesce(nullif(list_position(h, 'pred_log_ret'), 0), nullif(list_position(h, 'pred'), 0), nullif(list_position(h, 'pred_ret'), 0), nullif(list_position(h, 'predicted'), 0), nullif(list_position(h, 'y_hat'), 0), nullif(list_position(h, 'y_pred'), 0), nullif(list_position(h, 'prediction'), 0)) AS ppos,
    nullif(list_position(h, 'model_name'), 0) AS mpos,
    nullif(list_position(h, 'version'), 0) AS vpos,
    nullif(list_position(h, 'run_timestamp'), 0) AS tpos
  FROM pf_hdr),
run_stamp AS (SELECT max(landed_at) AS t FROM prediction_files),
pf_lines AS (SELECT p.*, i AS line_no, string_split(ls[i], ',') AS cells
  FROM pf_pos p, LATERAL (SELECT unnest(generate_series(1, len(p.ls))) AS i) g
  WHERE i > hpos AND ls[i] <> ''),
lines AS (SELECT file_id, path, line_no, universe, ppos IS NOT NULL AS has_prediction, dpos IS NOT NULL AS has_date,
    cells[dpos] AS date_text,
    coalesce(
      try_cast(regexp_extract(trim(cells[dpos]), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9:.]+([zZ]|[+-][0-9]{2}:?[0-9]{2})?)?$', 1) AS DATE),
      CASE WHEN regexp_matches(trim(cells[dpos]), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_cast(try_strptime(trim(cells[dpos]), '%m/%d/%Y') AS DATE) END
    ) AS date,
    upper(cells[spos]) AS symbol,
    CASE WHEN regexp_matches(trim(cells[ppos]), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(cells[ppos]) AS DOUBLE) END AS pred_log_ret,
    CASE WHEN mpos IS NULL THEN 'baseline' ELSE nullif(cells[mpos], '') END AS model_name,
    CASE WHEN vpos IS NULL THEN 'v1' ELSE nullif(cells[vpos], '') END AS version,
    CASE WHEN tpos IS NULL THEN (SELECT t FROM run_stamp) ELSE try_cast(nullif(trim(cells[tpos]), '') AS TIMESTAMPTZ) END AS run_timestamp
  FROM pf_lines),
preds AS (SELECT date, universe, symbol, pred_log_ret, model_name, version, run_timestamp FROM lines
  WHERE has_prediction AND date IS NOT NULL AND symbol IS NOT NULL AND symbol <> '' AND pred_log_ret IS NOT NULL),
pred_keys AS (SELECT DISTINCT date, symbol, universe FROM lines WHERE date IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, universe, symbol, model_name, version
    ORDER BY run_timestamp DESC NULLS LAST, pred_log_ret DESC NULLS LAST) AS rn FROM preds) WHERE rn = 1)"""

# Truth at the predicted keys: adjusted close on the key's date and on the session before.
TRUTH_AT_KEYS = """,
cal_prev AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM sessions),
key_truth AS (SELECT k.date, k.universe, k.symbol, b.adj_close AS close, b.adj_close / q.adj_close - 1 AS arith_ret,
    ln(b.adj_close / q.adj_close) AS log_ret
  FROM pred_keys k JOIN cal_prev c ON c.date = k.date
  JOIN clean_bars b ON b.date = k.date AND b.symbol = k.symbol
  JOIN clean_bars q ON q.date = c.prev_date AND q.symbol = k.symbol
  WHERE b.adj_close > 0 AND q.adj_close > 0)"""


def risk(lookback: int = 252, step: int = 21, limit: int = 5, coverage: float = 0.9, min_symbols: int = 20,
         since: str = HISTORY_START) -> str:
    """CTEs of the rolling-window chain computed naively, one copy of every
    session per window: windows, wx (grid rows per window), stats, dropped,
    eligible, cov (pairs a <= b with cov and corr)."""
    return f""",
gcal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS gi FROM sessions),
rcal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS r FROM sessions WHERE date >= {since}),
nwin AS (SELECT CASE WHEN max(r) >= {lookback} THEN (max(r) - {lookback}) // {step} + 1 ELSE 0 END AS k FROM rcal),
win AS (SELECT CAST(k AS INTEGER) AS window_id, k * {step} + 1 AS sr, k * {step} + {lookback} AS er FROM range(0, (SELECT k FROM nwin)) t(k)),
windows AS (SELECT w.window_id, s.date AS window_start, e.date AS window_end, {lookback} AS n_sessions, w.sr, w.er
  FROM win w JOIN rcal s ON s.r = w.sr JOIN rcal e ON e.r = w.er),
gsyms AS (SELECT DISTINCT symbol FROM clean_bars),
ggrid AS (SELECT c.date, c.gi, s.symbol, b.adj_close AS close FROM gsyms s CROSS JOIN gcal c
  LEFT JOIN clean_bars b ON b.symbol = s.symbol AND b.date = c.date),
gff AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY gi ROWS BETWEEN {limit} PRECEDING AND CURRENT ROW) AS cf FROM ggrid),
gpx AS (SELECT *, lag(cf) OVER (PARTITION BY symbol ORDER BY gi) AS pcf FROM gff),
gx AS (SELECT *, CASE WHEN pcf > 0 AND cf > 0 THEN ln(cf / pcf) END AS x FROM gpx),
wx AS (SELECT w.window_id, w.window_end, rc.r, g.symbol, g.close, g.cf, g.pcf, g.x
  FROM gx g JOIN rcal rc USING (date) JOIN windows w ON rc.r BETWEEN w.sr AND w.er),
stats AS (SELECT window_id, symbol, count(close) AS n_obs, count(*) FILTER (WHERE cf IS NULL) AS n_null_filled FROM wx GROUP BY window_id, symbol),
dropped AS (SELECT window_id, symbol, CAST(n_null_filled AS INTEGER) AS null_sessions FROM stats WHERE n_obs >= 1 AND n_null_filled > 0),
tl_end AS (SELECT DISTINCT w.window_id, w.window_end, iv.universe, iv.symbol FROM iv JOIN windows w
  ON iv.start_date <= w.window_end AND (iv.end_date IS NULL OR w.window_end < iv.end_date)),
elig0 AS (SELECT t.universe, t.window_id, t.window_end, t.symbol FROM tl_end t JOIN stats s USING (window_id, symbol)
  WHERE s.n_obs >= {coverage} * {lookback} AND s.n_null_filled = 0),
eligible AS (SELECT * FROM elig0 WHERE (universe, window_id) IN
  (SELECT universe, window_id FROM elig0 GROUP BY universe, window_id HAVING count(*) >= {min_symbols})),
ex AS (SELECT e.universe, e.window_id, e.symbol, wx.r, coalesce(wx.x, 0.0) AS x FROM eligible e JOIN wx USING (window_id, symbol)),
pc AS (SELECT p.universe, p.window_id, p.symbol AS a, q.symbol AS b, covar_pop(p.x, q.x) AS cov
  FROM ex p JOIN ex q ON p.universe = q.universe AND p.window_id = q.window_id AND p.r = q.r AND p.symbol <= q.symbol
  GROUP BY p.universe, p.window_id, p.symbol, q.symbol),
vars AS (SELECT universe, window_id, a AS symbol, cov AS v FROM pc WHERE a = b),
cov AS (SELECT pc.universe, pc.window_id, pc.a, pc.b, pc.cov,
    CASE WHEN va.v > 1e-18 AND vb.v > 1e-18 THEN CASE WHEN pc.a = pc.b THEN 1.0 ELSE greatest(-1.0, least(1.0, pc.cov / sqrt(va.v * vb.v))) END END AS corr
  FROM pc JOIN vars va ON va.universe = pc.universe AND va.window_id = pc.window_id AND va.symbol = pc.a
  JOIN vars vb ON vb.universe = pc.universe AND vb.window_id = pc.window_id AND vb.symbol = pc.b)"""


LEDOIT_WOLF = """,
lw_g AS (SELECT universe, window_id, count(*) FILTER (WHERE a = b) AS n, sum(cov) FILTER (WHERE a = b) AS tr,
    sum(CASE WHEN a = b THEN cov * cov ELSE 2 * cov * cov END) AS f FROM cov GROUP BY universe, window_id),
lw_m AS (SELECT universe, window_id, symbol, avg(x) AS m FROM ex GROUP BY universe, window_id, symbol),
lw_q AS (SELECT universe, window_id, sum(s * s) AS q FROM (
    SELECT ex.universe, ex.window_id, ex.r, sum((ex.x - lw_m.m) ^ 2) AS s FROM ex JOIN lw_m USING (universe, window_id, symbol)
    GROUP BY ex.universe, ex.window_id, ex.r) GROUP BY universe, window_id),
lw_p AS (SELECT g.universe, g.window_id, g.tr / g.n AS mu, g.f / g.n - (g.tr / g.n) ^ 2 AS d,
    (q.q - {lookback} * g.f) / ({lookback} * {lookback} * g.n) AS b FROM lw_g g JOIN lw_q q USING (universe, window_id)),
lw_s AS (SELECT universe, window_id, mu, CASE WHEN d > 0 THEN least(b, d) / d ELSE 0.0 END AS shrinkage FROM lw_p),
shrunk AS (SELECT c.universe, c.window_id, c.a, c.b,
    (1 - s.shrinkage) * c.cov + CASE WHEN c.a = c.b THEN s.shrinkage * s.mu ELSE 0 END AS cov, s.shrinkage
  FROM cov c JOIN lw_s s USING (universe, window_id))"""
