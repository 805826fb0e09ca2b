"""Plain-SQL statements of the risk and deal-history jobs, for checking them with DuckDB.

They continue :mod:`optmargin.plans.sql_statements`, with the same views and default parameters.
"""

from __future__ import annotations

from optmargin.plans.sql_statements import _LOG_RETURNS_OF, _PRICES, RATE, TODAY, _book, _cdf, _valuations

_VALUED = _valuations(extra=", underlying, volatility, s0 AS price_today, t0, is_put, sp0, d10")
_RETURNS = _LOG_RETURNS_OF.format(src=_PRICES)


def _revalued(rows: str) -> str:
    """``rows`` with ``value``: the option's value at price ``s`` and time ``t``."""
    return f"""
    SELECT *, CASE WHEN NOT ok THEN NULL
                   WHEN sp = 0 THEN CASE WHEN is_put THEN greatest(disc - s, 0.0) ELSE greatest(s - disc, 0.0) END
                   WHEN is_put THEN disc * {_cdf('(-(d1 - sp))')} - s * {_cdf('(-d1)')}
                   ELSE s * {_cdf('d1')} - disc * {_cdf('(d1 - sp)')} END AS value
    FROM (
      SELECT *, CASE WHEN ok AND sp > 0 THEN (ln(s / strike) + ({RATE} + volatility * volatility / 2.0) * t) / sp END AS d1
      FROM (
        SELECT *, CASE WHEN ok THEN volatility * sqrt(t) END AS sp, strike * exp(-{RATE} * t) AS disc
        FROM (SELECT *, coalesce(s > 0 AND strike > 0 AND volatility >= 0 AND t >= 0, false) AS ok FROM ({rows}))
      )
    )"""


DEAL_GAINS_SQL = f"""
SELECT deal_id, price_date, s AS trade_price,
       floor(volume * lot_size * (value_today - value) * 100.0 + 0.5) / 100.0 AS gain
FROM ({_revalued(f'''
  SELECT b.deal_id, b.volume, b.lot_size, v.strike, v.volatility, v.is_put, v.value_today,
         p.date AS price_date, p.price AS s,
         date_diff('day', CAST(b.trade_time AS DATE), v.expiry) / CAST(365 AS DOUBLE) AS t
  FROM ({_book()}) b JOIN ({_VALUED}) v ON b.isin = v.isin
  ASOF LEFT JOIN ({_PRICES}) p ON p.equity = v.underlying AND CAST(b.trade_time AS DATE) >= p.date''')})"""

REVERSED_DEALS_SQL = f"""
SELECT a.deal_id, b.deal_id AS reversal_id, a.isin, a.buyer_id, a.seller_id,
       CASE WHEN a.volume IS NOT NULL AND b.volume IS NOT NULL THEN least(a.volume, b.volume) END AS reversed_volume
FROM ({_book()}) a JOIN ({_book()}) b
  ON a.isin = b.isin AND a.buyer_id = b.seller_id AND a.seller_id = b.buyer_id AND a.buyer_id <> a.seller_id
WHERE (b.trade_time > a.trade_time OR (b.trade_time = a.trade_time AND b.deal_id > a.deal_id))
  AND b.trade_time <= a.trade_time + INTERVAL 1 HOUR"""

_SIDES = f"""
  SELECT buyer_id AS cpty_id, isin, volume * lot_size AS shares FROM ({_book()})
  UNION ALL SELECT seller_id, isin, -volume * lot_size FROM ({_book()})"""

_DELTA = f"""
  SELECT isin, underlying, price_today, CASE WHEN value_today IS NULL THEN NULL
           WHEN sp0 = 0 THEN CASE WHEN value_today > 0 THEN CASE WHEN is_put THEN -1.0 ELSE 1.0 END ELSE 0.0 END
           ELSE {_cdf('d10')} - CASE WHEN is_put THEN 1.0 ELSE 0.0 END END AS delta,
         CASE WHEN value_today IS NULL THEN NULL WHEN sp0 = 0 THEN 0.0
           ELSE price_today * exp(-d10 * d10 / 2.0) / sqrt(2 * pi()) * sqrt(t0) END AS vega
  FROM ({_VALUED})"""

COUNTERPARTY_RISK_SQL = f"""
WITH legs AS (
  SELECT s.cpty_id, d.underlying, s.shares * d.delta * d.price_today AS exposure, s.shares * d.vega AS vega
  FROM ({_SIDES}) s JOIN ({_DELTA}) d ON s.isin = d.isin
), totals AS (
  SELECT cpty_id, count(*) = count(exposure) AS complete, sum(exposure) AS exposure, sum(vega) AS vega FROM legs GROUP BY cpty_id
), days AS (
  SELECT DISTINCT date FROM ({_PRICES}) WHERE date <= {TODAY} ORDER BY date DESC LIMIT 100
), held AS (
  SELECT cpty_id, underlying, sum(exposure) AS exposure FROM legs GROUP BY ALL
), gains AS (
  SELECT h.cpty_id, d.date, sum(h.exposure * coalesce(r.log_return, 0.0)) AS gain
  FROM held h CROSS JOIN days d LEFT JOIN ({_RETURNS}) r ON r.equity = h.underlying AND r.date = d.date
  GROUP BY ALL
), risk AS (SELECT cpty_id, stddev_pop(gain) AS daily_risk FROM gains GROUP BY cpty_id)
SELECT cpty_id, CASE WHEN complete THEN floor(exposure * 100.0 + 0.5) / 100.0 END AS exposure,
       CASE WHEN complete THEN floor(vega * 100.0 + 0.5) / 100.0 END AS vega,
       CASE WHEN complete THEN floor(daily_risk * 100.0 + 0.5) / 100.0 END AS daily_risk
FROM totals JOIN risk USING (cpty_id)"""

INITIAL_MARGIN_SQL = f"""
WITH days AS (
  SELECT date FROM (SELECT DISTINCT date FROM ({_PRICES}) WHERE date <= {TODAY}) ORDER BY date OFFSET 1
), changes AS (
  SELECT isin, date, value - value_today AS change
  FROM ({_revalued(f'''
    SELECT v.isin, v.strike, v.volatility, v.is_put, v.value_today, v.t0 AS t, d.date,
           v.price_today * exp(coalesce(r.log_return, 0.0)) AS s
    FROM ({_VALUED}) v CROSS JOIN days d LEFT JOIN ({_RETURNS}) r ON r.equity = v.underlying AND r.date = d.date''')})
), held AS (
  SELECT cpty_id, isin, CASE WHEN count(*) = count(shares) THEN sum(shares) END AS shares FROM ({_SIDES}) GROUP BY cpty_id, isin
), gains AS (
  SELECT h.cpty_id, c.date, count(*) = count(h.shares * c.change) AS complete,
         floor(sum(h.shares * c.change) * 100.0 + 0.5) / 100.0 AS gain
  FROM held h JOIN changes c ON h.isin = c.isin GROUP BY h.cpty_id, c.date
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cpty_id ORDER BY gain, date) AS place, count(*) OVER (PARTITION BY cpty_id) AS n FROM gains
)
SELECT cpty_id, CASE WHEN bool_and(complete) THEN greatest(-avg(gain) FILTER (place <= ceil(n / 40.0)), 0.0) END AS initial_margin,
       CASE WHEN bool_and(complete) THEN min(date) FILTER (place = 1) END AS worst_day
FROM ranked GROUP BY cpty_id"""

STATEMENTS = {
    "deal_gains": DEAL_GAINS_SQL,
    "reversed_deals": REVERSED_DEALS_SQL,
    "counterparty_risk": COUNTERPARTY_RISK_SQL,
    "initial_margin": INITIAL_MARGIN_SQL,
}
