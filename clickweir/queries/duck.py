"""Shared SQL fragments for the DuckDB reference queries. Throughout, ``t`` is the event time in epoch seconds."""


def with_event_time(table: str) -> str:
    """Build a subquery that adds the event time ``t`` to a log table. It is null outside the years 1 to 9999."""
    return f"(SELECT *, CASE WHEN epoch_s BETWEEN -62135596800 AND 253402300799 THEN epoch_s END AS t FROM {table})"


def to_timestamp(seconds_expr: str) -> str:
    """Build an expression that converts epoch seconds to a timestamp."""
    return f"make_timestamp(CAST({seconds_expr} AS BIGINT) * 1000000)"


def floor_to_interval(interval: int, seconds_expr: str = "t") -> str:
    """Build an expression that rounds epoch seconds down to a multiple of ``interval``."""
    return f"CAST(floor(({seconds_expr}) / {interval}) AS BIGINT) * {interval}"


def to_utc_date(seconds_expr: str = "t") -> str:
    """Build an expression that converts epoch seconds to a UTC date."""
    return f"CAST({to_timestamp(seconds_expr)} AS DATE)"


def explode_windows(relation: str, size: int, slide: int) -> str:
    """Build a subquery that repeats each row for every sliding window containing it, with the window end as ``w``."""
    return f"""(
        SELECT * FROM (SELECT *, {floor_to_interval(slide)} + {size} - unnest(range(0, {size}, {slide})) AS w FROM {relation})
        WHERE w > t
    )"""


def top_keys_per_window(
    windowed_relation: str, key: str, agg_expr: str = "count(*)", alias: str = "cnt"
) -> str:
    """Build a query for the top five keys per window, ranked by ``agg_expr``."""
    return f"""
        SELECT {to_timestamp("w")} AS window_end, {key}, {agg_expr} AS {alias},
               CAST(row_number() OVER (PARTITION BY w ORDER BY {agg_expr} DESC, {key}) AS INTEGER) AS rank
        FROM {windowed_relation} GROUP BY w, {key} QUALIFY rank <= 5
    """


PRECEDING_ROWS_WINDOW = (
    "(ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
HOUR_END = to_timestamp(f"{floor_to_interval(3600)} + 3600")

BEHAVIOR = with_event_time("behavior_log")
VIEWS = f"(SELECT * FROM {BEHAVIOR} WHERE behavior = 'pv' AND t IS NOT NULL)"
MARKETING = """(
    SELECT *, CAST(floor(ms / 1000) AS BIGINT) AS t
    FROM (SELECT *, CASE WHEN epoch_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms END AS ms
          FROM marketing_log)
)"""
NUMBERED_CLICKS = f"""(
    SELECT *, {to_utc_date()} AS click_day, row_number() OVER (PARTITION BY user_id, ad_id, {to_utc_date()} ORDER BY t, seq) AS number
    FROM {with_event_time("ad_click_log")} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND t IS NOT NULL
)"""
LOGINS = f"(SELECT * FROM {with_event_time('login_log')} WHERE user_id IS NOT NULL AND t IS NOT NULL)"
ORDER_EVENTS = f"""(
    SELECT * FROM {with_event_time("order_log")} WHERE order_id IS NOT NULL AND t IS NOT NULL AND event_type IN ('create', 'pay')
)"""


def _parse_integer_field(position: int, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '[+-]?[0-9]+') THEN TRY_CAST(f[{position}] AS {sql_type}) END"


def parse_csv_fields(relation: str, line_col: str) -> str:
    """Build a subquery that splits ``line_col`` into list ``f`` and parses fields 1-5 as integers ``n1`` to ``n5``."""
    integer_cols = ", ".join(
        f"{_parse_integer_field(position, 'BIGINT')} AS n{position}"
        for position in range(1, 6)
    )
    return f"(SELECT *, {integer_cols} FROM (SELECT *, string_split({line_col}, ',') AS f FROM {relation}))"


ACCESS_LINES = r"""(
    SELECT seq, f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
           CASE WHEN regexp_full_match(long_time, '\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND long_time[7:10] <> '0000'
                THEN CAST(epoch(try_strptime(long_time, '%d/%m/%Y:%H:%M:%S')) AS BIGINT) END AS t
    FROM (SELECT *, CASE WHEN length(f[4]) = 17 THEN f[4][:6] || '20' || f[4][7:] ELSE f[4] END AS long_time
          FROM (SELECT seq, string_split(line, ' ') AS f FROM access_log))
)"""
