"""Plain-SQL statements of what the jobs return, for checking them with DuckDB.

Each constant is a self-contained DuckDB query over views named after the raw
tables (``series_lines``, ``quote_lines``, ``vendor_codes``, ``product_map``,
``deals``) with the default parameters: today 2025-12-30, yesterday
2025-12-29, rate 0.01, 100 observations. They restate the rules row by row
with window functions and GROUP BY, independently of the Spark plans. The
normal CDF uses the same Hart / West approximation as the Spark expressions,
since DuckDB has no ``erf``; pricing is checked separately against Python's
``math.erf``.
"""

from __future__ import annotations

from optmargin.functions.pricing import (
    FRACTION_DEPTH, HART_DENOMINATOR, HART_NUMERATOR, HART_SWITCH, SQRT_2PI,
)

TODAY = "DATE '2025-12-30'"
YESTERDAY = "DATE '2025-12-29'"
RATE = "0.01"

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_SERIES_NAMES = (
    ("first_char", "s"), ("product", "s"), ("call_put_or_future", "s"), ("expiry", "d"),
    ("empty", "s"), ("current_strike", "f"), ("current_strike_display_decimals", "i"),
    ("version_number", "i"), ("status", "s"), ("isin", "s"), ("exchange", "s"),
    ("currency", "s"), ("currency_decimal_shift", "i"), ("type_month_code", "s"),
    ("expiration_year", "i"), ("original_strike", "f"), ("generation_number", "i"),
    ("original_strike_decimal_places", "i"), ("shares_per_contract", "f"),
    ("delivery_multiplier", "f"),
)


def _typed(raw: str, kind: str) -> str:
    if kind == "i":
        return f"CASE WHEN regexp_full_match({raw}, '{_INT}') THEN TRY_CAST({raw} AS INTEGER) END"
    if kind == "f":
        return f"CASE WHEN regexp_full_match({raw}, '{_DEC}') THEN TRY_CAST({raw} AS DOUBLE) END"
    if kind == "d":
        return f"CASE WHEN regexp_full_match({raw}, '^[0-9]{{8}}$') THEN CAST(try_strptime({raw}, '%Y%m%d') AS DATE) END"
    return raw


def _series_classified(where: str) -> str:
    """Every series line with ``line_kind`` and its 20 typed fields."""
    raws = ",\n".join(f"NULLIF(f[{i + 1}], '') AS r_{n}" for i, (n, _) in enumerate(_SERIES_NAMES))
    typed = ",\n".join(f"{_typed('r_' + n, k)} AS {n}" for n, k in _SERIES_NAMES)
    ok = " AND ".join(
        f"(r_{n} IS NULL OR {n} IS NOT NULL)" for n, k in _SERIES_NAMES if k != "s"
    )
    return f"""
    SELECT file_name, line_no, line,
           CASE WHEN starts_with(line, '!') THEN 'comment'
                WHEN line = '' THEN 'blank'
                WHEN n <> 20 OR NOT ({ok}) THEN 'malformed'
                ELSE 'data' END AS line_kind,
           {", ".join(n for n, _ in _SERIES_NAMES)}
    FROM (
      SELECT *, {typed}
      FROM (
        SELECT file_name, line_no, line, len(string_split(line, ' ')) AS n,
               {raws}
        FROM (SELECT *, string_split(line, ' ') AS f FROM series_lines WHERE {where})
      )
    )"""


def _series(day: str) -> str:
    where = f"file_name = 'ct{day}.txt'"
    return f"SELECT * FROM ({_series_classified(where)}) WHERE line_kind = 'data'"


def _instruments(day: str = "20251230") -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY product NULLS FIRST, call_put NULLS FIRST,
                expiry NULLS FIRST, strike NULLS FIRST, isin NULLS FIRST, underlying NULLS FIRST,
                exchange NULLS FIRST, currency NULLS FIRST, lot_size NULLS FIRST,
                line_no NULLS FIRST) - 1 AS BIGINT) AS instrument_id,
           isin, product, underlying, call_put, expiry, strike, exchange, currency, lot_size
    FROM (
      SELECT s.line_no, s.isin, s.product, m.underlying, s.call_put_or_future AS call_put, s.expiry,
             s.current_strike / pow(10.0, s.current_strike_display_decimals) AS strike,
             s.exchange, s.currency, s.shares_per_contract AS lot_size
      FROM ({_series(day)}) s JOIN product_map m ON s.product = m.product
      WHERE s.first_char = '|' AND s.current_strike <> 0 AND s.call_put_or_future <> 'F'
        AND s.status = 'A' AND s.exchange = 'XHEX' AND s.currency = 'EUR'
        AND s.current_strike > 1
        AND s.product IN (SELECT product_id FROM vendor_codes
                          WHERE legal_product_group = 'SINGLE STOCK OPTIONS')
    )"""


_QUOTE_EQUITY = r"^(.+)-[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"

_RAW_QUOTES = f"""
    SELECT NULLIF(regexp_extract(file_name, '{_QUOTE_EQUITY}', 1), '') AS equity, file_name, line_no,
           {", ".join(f"NULLIF(f[{i + 1}], '') AS {n}" for i, n in enumerate((
               "date", "bid", "ask", "opening_price", "high_price", "low_price", "closing_price",
               "average_price", "total_volume", "turnover", "trades")))}
    FROM (SELECT *, string_split(line, ';') AS f FROM quote_lines)
    WHERE line <> 'sep=;' AND NOT starts_with(line, 'Date;') AND len(f) = 12 AND f[12] = ''"""

_PRICES = f"""
    SELECT equity, date, price FROM (
      SELECT *, row_number() OVER (PARTITION BY equity, date ORDER BY line_no, file_name) AS rn
      FROM (
        SELECT equity, file_name, line_no,
               CASE WHEN regexp_full_match(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                    THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
               CASE WHEN regexp_full_match(replace(closing_price, ',', '.'), '{_DEC}')
                    THEN TRY_CAST(replace(closing_price, ',', '.') AS DOUBLE) END AS price
        FROM ({_RAW_QUOTES})
      ) WHERE date IS NOT NULL AND price IS NOT NULL
    ) WHERE rn = 1"""


def _book(where: str = "TRUE") -> str:
    return f"""
    SELECT deal_id, version, trade_time, received_time, buyer_id, seller_id, volume, isin, product,
           underlying, call_put, expiry, strike, exchange, currency, lot_size
    FROM (
      SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY version DESC) AS rn
      FROM deals WHERE {where}
    ) WHERE rn = 1 AND action <> 'CANCEL'"""


def _latest(n: int = 100) -> str:
    return f"""
    SELECT equity, date, price,
           CAST(row_number() OVER (PARTITION BY equity ORDER BY date DESC) AS INTEGER) AS obs_rank
    FROM ({_PRICES}) WHERE date <= {TODAY}
    QUALIFY obs_rank <= {n}"""


_VOLATILITY = f"""
    SELECT equity, stddev_pop(price) AS volatility, count(*) AS observations
    FROM ({_latest()}) GROUP BY equity"""

_LOG_RETURNS_OF = """
    SELECT equity, date, prev_date,
           CASE WHEN price > 0 AND prev_price > 0 THEN ln(price / prev_price) END AS log_return
    FROM (
      SELECT equity, date, price,
             lag(date) OVER (PARTITION BY equity ORDER BY date) AS prev_date,
             lag(price) OVER (PARTITION BY equity ORDER BY date) AS prev_price
      FROM ({src})
    ) WHERE prev_date IS NOT NULL"""

_VOLATILITY_LOG_RETURN = f"""
    SELECT equity, stddev_pop(log_return) * sqrt(252) AS volatility, count(log_return) AS returns
    FROM (
      SELECT equity,
             CASE WHEN price > 0 AND prev_price > 0 THEN ln(price / prev_price) END AS log_return
      FROM (
        SELECT equity, price, lag(price) OVER (PARTITION BY equity ORDER BY date) AS prev_price
        FROM ({_latest()})
      )
    )
    GROUP BY equity"""


def _snapshot(vol: str = _VOLATILITY) -> str:
    return f"""
    SELECT v.equity, v.volatility, t.price AS price_today, y.price AS price_yesterday
    FROM ({vol}) v
    JOIN ({_PRICES}) t ON t.equity = v.equity AND t.date = {TODAY}
    JOIN ({_PRICES}) y ON y.equity = v.equity AND y.date = {YESTERDAY}"""


def _horner(coefficients, x: str) -> str:
    acc = repr(coefficients[0])
    for c in coefficients[1:]:
        acc = f"({acc} * {x} + {c!r})"
    return acc


def _mills(a: str) -> str:
    acc = a
    for k in range(FRACTION_DEPTH, 0, -1):
        acc = f"({a} + {float(k)!r} / {acc})"
    return acc


def _tail(a: str) -> str:
    return (
        f"(CASE WHEN {a} < {HART_SWITCH!r} "
        f"THEN exp(-{a} * {a} / 2.0) * {_horner(HART_NUMERATOR, a)} / {_horner(HART_DENOMINATOR, a)} "
        f"ELSE exp(-{a} * {a} / 2.0) / {_mills(a)} / {SQRT_2PI!r} END)"
    )


def _cdf(x: str) -> str:
    return f"(CASE WHEN {x} < 0 THEN {_tail(f'(-{x})')} ELSE 1.0 - {_tail(x)} END)"


def _valuations(snapshot: str | None = None, prior_spot: str = "price_today", extra: str = ", underlying") -> str:
    snap = snapshot or _snapshot()
    return f"""
    SELECT instrument_id, isin, product, call_put, strike, expiry, value_today, value_yesterday,
           value_today - value_yesterday AS value_change {extra}
    FROM (
      SELECT *,
        CASE WHEN NOT ok0 THEN NULL
             WHEN sp0 = 0 THEN CASE WHEN is_put THEN greatest(disc0 - s0, 0.0) ELSE greatest(s0 - disc0, 0.0) END
             WHEN is_put THEN disc0 * {_cdf('(-(d10 - sp0))')} - s0 * {_cdf('(-d10)')}
             ELSE s0 * {_cdf('d10')} - disc0 * {_cdf('(d10 - sp0)')} END AS value_today,
        CASE WHEN NOT ok1 THEN NULL
             WHEN sp1 = 0 THEN CASE WHEN is_put THEN greatest(disc1 - s1, 0.0) ELSE greatest(s1 - disc1, 0.0) END
             WHEN is_put THEN disc1 * {_cdf('(-(d11 - sp1))')} - s1 * {_cdf('(-d11)')}
             ELSE s1 * {_cdf('d11')} - disc1 * {_cdf('(d11 - sp1)')} END AS value_yesterday
      FROM (
        SELECT *,
          CASE WHEN ok0 AND sp0 > 0 THEN (ln(s0 / strike) + ({RATE} + volatility * volatility / 2.0) * t0) / sp0 END AS d10,
          CASE WHEN ok1 AND sp1 > 0 THEN (ln(s1 / strike) + ({RATE} + volatility * volatility / 2.0) * t1) / sp1 END AS d11
        FROM (
          SELECT *,
            CASE WHEN ok0 THEN volatility * sqrt(t0) END AS sp0,
            CASE WHEN ok1 THEN volatility * sqrt(t1) END AS sp1,
            strike * exp(-{RATE} * t0) AS disc0, strike * exp(-{RATE} * t1) AS disc1
          FROM (
            SELECT *,
              coalesce(s0 IS NOT NULL AND strike IS NOT NULL AND volatility IS NOT NULL AND t0 IS NOT NULL
                       AND NOT isnan(s0) AND NOT isnan(strike) AND NOT isnan(volatility)
                       AND t0 >= 0 AND volatility >= 0 AND s0 > 0 AND strike > 0, false) AS ok0,
              coalesce(s1 IS NOT NULL AND strike IS NOT NULL AND volatility IS NOT NULL AND t1 IS NOT NULL
                       AND NOT isnan(s1) AND NOT isnan(strike) AND NOT isnan(volatility)
                       AND t1 >= 0 AND volatility >= 0 AND s1 > 0 AND strike > 0, false) AS ok1
            FROM (
              SELECT i.*, m.volatility, m.price_today AS s0, m.{prior_spot} AS s1,
                     coalesce(i.call_put = 'P', false) AS is_put,
                     date_diff('day', {TODAY}, i.expiry) / CAST(365 AS DOUBLE) AS t0,
                     date_diff('day', {YESTERDAY}, i.expiry) / CAST(365 AS DOUBLE) AS t1
              FROM ({_instruments()}) i JOIN ({snap}) m ON i.underlying = m.equity
            )
          )
        )
      )
    )"""


def _deal_valuations(valuations: str | None = None) -> str:
    vals = valuations or _valuations()
    return f"""
    SELECT b.deal_id, v.instrument_id, b.buyer_id, b.seller_id, b.volume, b.lot_size, v.value_change,
           b.volume * b.lot_size * v.value_change AS position_change, v.underlying, v.product
    FROM ({_book()}) b JOIN ({vals}) v ON b.isin = v.isin"""


def _legs(valuations: str | None = None) -> str:
    return f"""
    SELECT deal_id, 'B' AS side, buyer_id AS cpty_id, position_change AS amount, underlying, product
    FROM ({_deal_valuations(valuations)})
    UNION ALL
    SELECT deal_id, 'S' AS side, seller_id AS cpty_id, -position_change AS amount, underlying, product
    FROM ({_deal_valuations(valuations)})"""


def _margin_calls(valuations: str | None = None) -> str:
    return f"""
    SELECT cpty_id, 'CPTY ' || lpad(cpty_id, CAST(greatest(length(cpty_id), 4) AS INTEGER), '0') AS counterpart,
           floor(margin_call * 100.0 + 0.5) / 100.0 AS margin_call
    FROM (
      SELECT cpty_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS margin_call
      FROM ({_legs(valuations)}) GROUP BY cpty_id
    )
    ORDER BY counterpart, cpty_id"""


READ_SERIES_SQL = f"""
SELECT line_no, {", ".join(n for n, _ in _SERIES_NAMES)}
FROM ({_series("20251230")})"""

BUILD_INSTRUMENTS_SQL = _instruments()

CLEAN_PRICES_SQL = _PRICES

READ_RAW_QUOTES_SQL = _RAW_QUOTES

LISTED_OPTION_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM vendor_codes
WHERE legal_product_group = 'SINGLE STOCK OPTIONS' AND product_id IS NOT NULL"""

CURRENT_DEAL_BOOK_SQL = _book()

DEAL_BOOK_AS_OF_SQL = _book("received_time <= TIMESTAMP '2025-07-01 00:00:00'")

LATEST_OBSERVATIONS_SQL = _latest()

VOLATILITY_SQL = _VOLATILITY

VOLATILITY_LOG_RETURN_SQL = _VOLATILITY_LOG_RETURN

PRICE_ON_SQL = f"SELECT equity, date, price FROM ({_PRICES}) WHERE date = {TODAY}"

MARKET_SNAPSHOT_SQL = _snapshot()

PRICE_RETURNS_SQL = _LOG_RETURNS_OF.format(src=_PRICES)

TIME_TO_EXPIRY_SQL = f"""
SELECT instrument_id, expiry,
       date_diff('day', {TODAY}, expiry) / CAST(365 AS DOUBLE) AS today_to_expiry,
       date_diff('day', {YESTERDAY}, expiry) / CAST(365 AS DOUBLE) AS yesterday_to_expiry
FROM ({_instruments()})"""

INSTRUMENT_VALUATIONS_SQL = f"""
SELECT instrument_id, isin, product, call_put, strike, expiry, value_today, value_yesterday, value_change
FROM ({_valuations()})"""

ENRICH_DEALS_SQL = f"""
SELECT b.deal_id, i.instrument_id, b.buyer_id, b.seller_id, b.volume, b.isin, b.lot_size
FROM ({_book()}) b JOIN ({_instruments()}) i ON b.isin = i.isin"""

DEAL_VALUATIONS_SQL = f"""
SELECT deal_id, instrument_id, buyer_id, seller_id, volume, lot_size, value_change, position_change
FROM ({_deal_valuations()})"""

MARGIN_LEGS_SQL = f"SELECT deal_id, side, cpty_id, amount FROM ({_legs(_valuations())})"

BUYER_MARGINS_SQL = f"""
SELECT buyer_id AS cpty_id,
       CASE WHEN count(*) = count(position_change) THEN sum(position_change) END AS margin_call
FROM ({_deal_valuations(_valuations())}) GROUP BY buyer_id"""

SELLER_MARGINS_SQL = f"""
SELECT seller_id AS cpty_id,
       CASE WHEN count(*) = count(position_change) THEN sum(-position_change) END AS margin_call
FROM ({_deal_valuations(_valuations())}) GROUP BY seller_id"""

NET_MARGINS_SQL = f"""
SELECT cpty_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS margin_call
FROM ({_legs(_valuations())}) GROUP BY cpty_id"""

MARGIN_CALLS_SQL = _margin_calls()

MARGIN_CALLS_PRIOR_SPOT_YESTERDAY_SQL = _margin_calls(
    _valuations(prior_spot="price_yesterday")
)

MARGIN_CALLS_LOG_RETURN_VOL_SQL = _margin_calls(
    _valuations(snapshot=_snapshot(_VOLATILITY_LOG_RETURN))
)

MARGIN_BY_UNDERLYING_SQL = f"""
SELECT cpty_id, underlying,
       floor(CASE WHEN count(*) = count(amount) THEN sum(amount) END * 100.0 + 0.5) / 100.0 AS margin_call
FROM ({_legs(_valuations())}) GROUP BY cpty_id, underlying"""

MARGIN_ROLLUP_SQL = f"""
SELECT CASE grouping(cpty_id, underlying) WHEN 0 THEN 'cpty_underlying' WHEN 1 THEN 'cpty'
            WHEN 2 THEN 'underlying' ELSE 'total' END AS level,
       cpty_id, underlying,
       CASE WHEN count(*) = count(amount) THEN sum(amount) END AS net,
       CASE WHEN count(*) = count(amount) THEN sum(abs(amount)) END AS gross,
       count(*) AS legs
FROM ({_legs(_valuations())})
GROUP BY GROUPING SETS ((cpty_id, underlying), (cpty_id), (underlying), ())"""

TOP_MARGIN_CALLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY margin_call, cpty_id) AS INTEGER) AS rank,
       cpty_id, counterpart, margin_call
FROM ({MARGIN_CALLS_SQL}) WHERE margin_call IS NOT NULL AND margin_call < 0
ORDER BY margin_call, cpty_id LIMIT 20"""

HOT_COUNTERPARTY_MARGIN_SPLIT_SQL = f"""
SELECT product, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS margin_call, count(*) AS legs
FROM ({_legs(_valuations())}) WHERE cpty_id = '7' GROUP BY product"""

COUNTERPARTY_ACTIVITY_SQL = f"""
SELECT cpty_id, count(*) FILTER (WHERE is_buyer) AS bought, count(*) FILTER (WHERE NOT is_buyer) AS sold,
       sum(CAST(volume AS BIGINT)) AS contracts, sum(volume * lot_size * strike) AS notional
FROM (
  SELECT buyer_id AS cpty_id, true AS is_buyer, volume, lot_size, strike FROM ({_book()})
  UNION ALL
  SELECT seller_id AS cpty_id, false AS is_buyer, volume, lot_size, strike FROM ({_book()})
) GROUP BY cpty_id"""

OPEN_CONTRACTS_BY_EXPIRY_SQL = f"""
SELECT underlying, expiry, call_put, count(*) AS deals, sum(CAST(volume AS BIGINT)) AS contracts
FROM ({_book()}) GROUP BY underlying, expiry, call_put"""

DEAL_FEED_QUALITY_SQL = """
SELECT received_date, sum(copies) AS rows, sum(copies) - count(*) AS resent,
       count(*) FILTER (WHERE is_amend) AS amends, count(*) FILTER (WHERE is_cancel) AS cancels,
       count(*) FILTER (WHERE is_late) AS late
FROM (
  SELECT CAST(received_time AS DATE) AS received_date, deal_id, version, count(*) AS copies,
         bool_or(action = 'AMEND') AS is_amend, bool_or(action = 'CANCEL') AS is_cancel,
         bool_or(received_time - trade_time > INTERVAL 1 HOUR) AS is_late
  FROM deals GROUP BY ALL
) GROUP BY received_date"""

NET_POSITIONS_SQL = f"""
SELECT cpty_id, isin, CASE WHEN count(*) = count(qty) THEN sum(qty) END AS net_contracts, count(*) AS deals
FROM (
  SELECT buyer_id AS cpty_id, isin,
         CAST(CASE WHEN buyer_id = seller_id THEN volume * 0 ELSE volume END AS BIGINT) AS qty
  FROM ({_book()})
  UNION ALL
  SELECT seller_id AS cpty_id, isin, CAST(-volume AS BIGINT) AS qty
  FROM ({_book()}) WHERE NOT coalesce(buyer_id = seller_id, false)
) GROUP BY cpty_id, isin"""

TRADED_VOLUME_BY_SERIES_SQL = f"""
SELECT b.isin, b.deals, b.contracts, c.counterparties
FROM (SELECT isin, count(*) AS deals, sum(CAST(volume AS BIGINT)) AS contracts FROM ({_book()}) GROUP BY isin) b
JOIN (SELECT isin, count(DISTINCT cpty_id) AS counterparties FROM (
        SELECT isin, buyer_id AS cpty_id FROM ({_book()}) UNION ALL SELECT isin, seller_id FROM ({_book()}))
      GROUP BY isin) c ON b.isin = c.isin"""

DAILY_DEAL_ACTIVITY_SQL = f"""
SELECT b.trade_date, b.underlying, b.deals, b.contracts, c.counterparties
FROM (SELECT CAST(trade_time AS DATE) AS trade_date, underlying, count(*) AS deals,
             sum(CAST(volume AS BIGINT)) AS contracts FROM ({_book()}) GROUP BY ALL) b
JOIN (SELECT trade_date, underlying, count(DISTINCT cpty_id) AS counterparties FROM (
        SELECT CAST(trade_time AS DATE) AS trade_date, underlying, buyer_id AS cpty_id FROM ({_book()})
        UNION ALL
        SELECT CAST(trade_time AS DATE), underlying, seller_id FROM ({_book()}))
      GROUP BY ALL) c
  ON b.trade_date = c.trade_date AND b.underlying IS NOT DISTINCT FROM c.underlying"""

VALIDATE_DEALS_SQL = f"""
SELECT b.deal_id,
       CASE WHEN b.volume IS NULL OR b.lot_size IS NULL THEN 'null_field'
            WHEN b.volume < 1 THEN 'bad_volume'
            WHEN b.buyer_id = b.seller_id THEN 'same_counterparty'
            WHEN i.isin IS NULL THEN 'unknown_isin'
            WHEN i.expiry < {TODAY} THEN 'expired' END AS reason
FROM ({_book()}) b LEFT JOIN ({_instruments()}) i ON b.isin = i.isin"""

UNPRICED_DEALS_SQL = f"""
SELECT deal_id, isin, reason FROM (
  SELECT b.deal_id, b.isin,
         CASE WHEN i.isin IS NULL THEN 'unknown_instrument'
              WHEN v.isin IS NULL THEN 'no_market_data'
              WHEN v.value_change IS NULL THEN 'null_value'
              WHEN b.volume IS NULL OR b.lot_size IS NULL THEN 'null_input' END AS reason
  FROM ({_book()}) b
  LEFT JOIN ({_instruments()}) i ON b.isin = i.isin
  LEFT JOIN ({_valuations()}) v ON b.isin = v.isin
) WHERE reason IS NOT NULL"""

DEAL_INSTRUMENT_MISMATCH_SQL = f"""
SELECT deal_id, column_name FROM (
  {" UNION ALL ".join(
      f"SELECT b.deal_id, '{c}' AS column_name FROM ({_book()}) b JOIN ({_instruments()}) i "
      f"ON b.isin = i.isin WHERE b.{c} IS DISTINCT FROM i.{c}"
      for c in ("product", "underlying", "call_put", "expiry", "strike", "exchange", "currency", "lot_size"))}
)"""

SERIES_DROP_REPORT_SQL = f"""
SELECT file_name, reason, count(*) AS lines FROM (
  SELECT c.file_name,
         CASE WHEN line_kind <> 'data' THEN line_kind
              WHEN NOT coalesce(first_char = '|', false) THEN 'first_char'
              WHEN NOT coalesce(current_strike <> 0, false) THEN 'zero_strike'
              WHEN NOT coalesce(call_put_or_future <> 'F', false) THEN 'future'
              WHEN NOT coalesce(status = 'A', false) THEN 'status'
              WHEN NOT coalesce(exchange = 'XHEX', false) THEN 'exchange'
              WHEN NOT coalesce(currency = 'EUR', false) THEN 'currency'
              WHEN product NOT IN (SELECT product FROM product_map) OR product IS NULL THEN 'unmapped_product'
              WHEN product NOT IN (SELECT product_id FROM vendor_codes
                                   WHERE legal_product_group = 'SINGLE STOCK OPTIONS'
                                     AND product_id IS NOT NULL) THEN 'no_vendor_code'
              WHEN NOT coalesce(current_strike > 1, false) THEN 'min_strike'
              ELSE 'kept' END AS reason
  FROM ({_series_classified("TRUE")}) c
) GROUP BY file_name, reason"""

QUOTE_QUALITY_REPORT_SQL = f"""
SELECT a.file_name, a.lines, a.repeated_lines, d.data_lines, d.malformed, d.bad_price,
       d.first_date, d.last_date, d.days
FROM (SELECT file_name, count(*) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines
      FROM quote_lines GROUP BY file_name) a
JOIN (
  SELECT file_name,
         count(*) FILTER (WHERE is_data) AS data_lines,
         count(*) FILTER (WHERE is_data AND NOT ok) AS malformed,
         count(*) FILTER (WHERE ok AND good_date IS NULL) AS bad_price,
         min(good_date) AS first_date, max(good_date) AS last_date, count(DISTINCT good_date) AS days
  FROM (
    SELECT file_name, is_data, ok,
           CASE WHEN ok AND d IS NOT NULL AND p IS NOT NULL THEN d END AS good_date
    FROM (
      SELECT file_name,
             line <> 'sep=;' AND NOT starts_with(line, 'Date;') AS is_data,
             line <> 'sep=;' AND NOT starts_with(line, 'Date;') AND len(f) = 12 AND f[12] = '' AS ok,
             CASE WHEN regexp_full_match(f[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                  THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS d,
             CASE WHEN regexp_full_match(replace(f[7], ',', '.'), '{_DEC}')
                  THEN TRY_CAST(replace(f[7], ',', '.') AS DOUBLE) END AS p
      FROM (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line,
                   string_split(line, ';') AS f FROM quote_lines)
    )
  ) GROUP BY file_name
) d ON a.file_name = d.file_name"""

SERIES_CHANGES_SQL = f"""
SELECT coalesce(o.isin, n.isin) AS isin,
       CASE WHEN o.isin IS NULL THEN 'listed' WHEN n.isin IS NULL THEN 'delisted' ELSE 'changed' END AS change
FROM ({_instruments("20251229")}) o FULL OUTER JOIN ({_instruments("20251230")}) n ON o.isin = n.isin
WHERE o.isin IS NULL OR n.isin IS NULL
   OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in
                   ("product", "underlying", "call_put", "expiry", "strike", "exchange", "currency", "lot_size"))}"""

PRICE_HISTORY_GAPS_SQL = f"""
WITH p AS ({_PRICES}),
     days AS (SELECT DISTINCT date FROM p),
     spans AS (SELECT equity, min(date) AS lo, max(date) AS hi FROM p GROUP BY equity)
SELECT s.equity, d.date FROM spans s JOIN days d ON d.date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.equity = s.equity AND p.date = d.date)"""

VALUATION_PARITY_CHECK_SQL = f"""
SELECT product, expiry, strike,
       max(value_today) FILTER (WHERE call_put = 'C') - max(value_today) FILTER (WHERE call_put = 'P')
       - (max(s0) - strike * exp(-{RATE} * max(t0))) AS residual
FROM (
  SELECT v.*, m.price_today AS s0, date_diff('day', {TODAY}, v.expiry) / CAST(365 AS DOUBLE) AS t0
  FROM ({_valuations()}) v JOIN ({_snapshot()}) m ON v.underlying = m.equity
)
GROUP BY product, expiry, strike
HAVING count(*) FILTER (WHERE call_put = 'C') = 1 AND count(*) FILTER (WHERE call_put = 'P') = 1
   AND count(value_today) FILTER (WHERE call_put = 'C') = 1
   AND count(value_today) FILTER (WHERE call_put = 'P') = 1"""

MARGIN_ATTRIBUTION_SQL = f"""
SELECT d.cpty_id, 'CPTY ' || lpad(d.cpty_id, CAST(greatest(length(d.cpty_id), 4) AS INTEGER), '0') AS counterpart,
       d.margin_call AS time_decay, t.margin_call - d.margin_call AS price_move, t.margin_call AS total
FROM (
  SELECT cpty_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS margin_call
  FROM ({_legs()}) GROUP BY cpty_id
) d JOIN (
  SELECT cpty_id, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS margin_call
  FROM ({_legs(_valuations(prior_spot="price_yesterday"))}) GROUP BY cpty_id
) t ON d.cpty_id = t.cpty_id"""

# Query name -> statement, for every job whose result SQL can state exactly.
STATEMENTS = {
    "read_series": READ_SERIES_SQL,
    "build_instruments": BUILD_INSTRUMENTS_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "read_raw_quotes": READ_RAW_QUOTES_SQL,
    "listed_option_products": LISTED_OPTION_PRODUCTS_SQL,
    "current_deal_book": CURRENT_DEAL_BOOK_SQL,
    "deal_book_as_of": DEAL_BOOK_AS_OF_SQL,
    "latest_observations": LATEST_OBSERVATIONS_SQL,
    "volatility": VOLATILITY_SQL,
    "volatility_log_return": VOLATILITY_LOG_RETURN_SQL,
    "price_on": PRICE_ON_SQL,
    "market_snapshot": MARKET_SNAPSHOT_SQL,
    "price_returns": PRICE_RETURNS_SQL,
    "time_to_expiry": TIME_TO_EXPIRY_SQL,
    "instrument_valuations": INSTRUMENT_VALUATIONS_SQL,
    "enrich_deals": ENRICH_DEALS_SQL,
    "deal_valuations": DEAL_VALUATIONS_SQL,
    "margin_legs": MARGIN_LEGS_SQL,
    "buyer_margins": BUYER_MARGINS_SQL,
    "seller_margins": SELLER_MARGINS_SQL,
    "net_margins": NET_MARGINS_SQL,
    "margin_calls": MARGIN_CALLS_SQL,
    "run_end_to_end": MARGIN_CALLS_SQL,
    "sql_margin_functions": MARGIN_CALLS_SQL,
    "margin_calls_for_universe": MARGIN_CALLS_SQL,
    "margin_calls_prior_spot_yesterday": MARGIN_CALLS_PRIOR_SPOT_YESTERDAY_SQL,
    "margin_calls_log_return_vol": MARGIN_CALLS_LOG_RETURN_VOL_SQL,
    "margin_by_underlying": MARGIN_BY_UNDERLYING_SQL,
    "margin_rollup": MARGIN_ROLLUP_SQL,
    "top_margin_calls": TOP_MARGIN_CALLS_SQL,
    "hot_counterparty_margin_split": HOT_COUNTERPARTY_MARGIN_SPLIT_SQL,
    "counterparty_activity": COUNTERPARTY_ACTIVITY_SQL,
    "open_contracts_by_expiry": OPEN_CONTRACTS_BY_EXPIRY_SQL,
    "deal_feed_quality": DEAL_FEED_QUALITY_SQL,
    "net_positions": NET_POSITIONS_SQL,
    "traded_volume_by_series": TRADED_VOLUME_BY_SERIES_SQL,
    "daily_deal_activity": DAILY_DEAL_ACTIVITY_SQL,
    "validate_deals": VALIDATE_DEALS_SQL,
    "unpriced_deals": UNPRICED_DEALS_SQL,
    "deal_instrument_mismatch": DEAL_INSTRUMENT_MISMATCH_SQL,
    "series_drop_report": SERIES_DROP_REPORT_SQL,
    "quote_quality_report": QUOTE_QUALITY_REPORT_SQL,
    "series_changes": SERIES_CHANGES_SQL,
    "price_history_gaps": PRICE_HISTORY_GAPS_SQL,
    "valuation_parity_check": VALUATION_PARITY_CHECK_SQL,
    "margin_attribution": MARGIN_ATTRIBUTION_SQL,
}
