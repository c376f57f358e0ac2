"""Small synthetic logs that cover the edge cases the schemas allow.

Low-cardinality keys and timestamps make ties, boundary cases and long chains common. Every column has nulls, some
rows are duplicated, the data is skewed by one hot key, and some timestamps are before 1970 or out of range.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickweir.sources import logs

MIDNIGHT = 1_709_251_200
EDGE_CASE_TIMES = [
    -1,
    0,
    7,
    -3601,
    -86_401,
    -20_000_000_000,
    253_402_300_800,
    -(2**63),
    2**63 - 1,
]
USER_IDS = [7, 7, 7, 7, -5, 0, 2**63 - 1, -(2**63), *range(100, 112)]
TRANSACTION_IDS = [
    "0",
    "0",
    "0",
    "a",
    "A",
    "a ",
    "",
    "é",
    *(f"t{number}" for number in range(12)),
]
URLS = [
    "/",
    "/",
    "/",
    "/a",
    "/A",
    "/ｚ",
    "/𝄞",
    '/q?x="1",2',
    *(f"/p/{number}" for number in range(12)),
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}
SCHEMAS = {
    log.name: log.schema
    for log in (*logs.FEEDS.values(), logs.MARKETING, logs.ACCESS, logs.FEED_LINES)
} | {
    "account_reviews": "user_id bigint, abusive boolean, epoch_s bigint",
    "topic_records": "record_offset bigint, topic string, partition_id bigint, payload string, appended_ms bigint",
}

# Deliberately malformed values, mixed with unusual but valid ones.
EDGE_CASE_NUMBERS = [
    "+7",
    "-0",
    "007",
    " 7",
    "7 ",
    "7\n",
    "7.0",
    '"7"',
    "",
    "٧",
    "1e3",
    "2147483648",
    str(2**63),
    "-1",
]
EDGE_CASE_NUMBERS += [str(-(2**63)), "4102444799", "4102444800"]
INVALID_LOG_TIMES = [
    "30/02/2024:00:00:00",
    "29/02/2024:24:00:00",
    "29/02/2024:23:59:60",
    "1/03/2024:00:00:00",
    "",
]
INVALID_LOG_TIMES += [
    "01/01/0000:00:00:00",
    "٠١/03/2024:00:00:00",
    "01/03/024:00:00:00",
    "01/03/2024:00:00:00\n",
]
INVALID_LOG_TIMES += ["31/12/1969:23:59:59", "29/02/00:00:00:00", "10/10/1582:00:00:00"]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Tables not in ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table in arrival order, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_epoch_s() -> int:
        offset = choice(
            [
                -2 * 86_400,
                -86_400,
                -3600,
                -1800,
                -900,
                -3,
                0,
                0,
                0,
                897,
                900,
                1800,
                3600,
            ]
        )
        return (
            choice(EDGE_CASE_TIMES)
            if rng.random() < 0.04
            else MIDNIGHT + offset + rng.randrange(9)
        )

    def generate_log(
        count: int, *column_values: list, extra: list[tuple] = (), time=random_epoch_s
    ) -> list[tuple]:
        rows = [(*map(choice, column_values), time()) for _ in range(count)]
        rows = [
            tuple(None if rng.random() < 0.02 else value for value in row)
            for row in rows
        ]
        rows += [*extra, *rng.sample(rows, count // 20)]
        rows.sort(key=lambda row: (row[-1] or MIDNIGHT) + rng.expovariate(0.5))
        return [(3 * i - 50, *row) for i, row in enumerate(rows)]

    def random_epoch_ms() -> int:
        epoch_s = random_epoch_s()
        return epoch_s if abs(epoch_s) > 2**62 else epoch_s * 1000 + choice([0, 1, 999])

    def generate_csv_line(layout: dict[str, str]) -> str | None:
        fields = [
            str(
                choice(["pv", "pv", "", " x"] if sql_type == "string" else USER_IDS[8:])
            )
            for sql_type in layout.values()
        ]
        fields[-1] = str(MIDNIGHT + rng.randrange(4000))
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = choice(EDGE_CASE_NUMBERS)
        line = ",".join(fields)
        return choice(
            [line] * 8
            + [None, "", line + ",more,", ",".join(fields[:-1]), line.replace(",", ";")]
        )

    def generate_access_line(offset: int) -> str | None:
        event_time = datetime.fromtimestamp(
            MIDNIGHT
            + offset
            - choice([0] * 6 + [2, 7, 59, 61, 66, 300, 659, 665, 2500]),
            UTC,
        )
        timestamp = event_time.strftime(
            choice(["%d/%m/%Y:%H:%M:%S", "%d/%m/%y:%H:%M:%S"])
        )
        timestamp = choice(INVALID_LOG_TIMES) if rng.random() < 0.1 else timestamp
        line = f"{choice(['', '192.0.2.1', '192.0.2.1', '2001:db8::1'])} - - {timestamp} +0800 GET {choice(URLS)}"
        return choice(
            [line] * 20
            + [
                None,
                "",
                " " + line,
                line + " 200",
                line.replace(" ", "\t"),
                line.split(" /")[0],
            ]
        )

    behaviors = ["pv"] * 5 + ["buy", "buy", "cart", "cart", "fav", "PV", "pv ", ""]
    click_bursts = [
        (user, 1, "north", "x", MIDNIGHT + start + rng.randrange(6))
        for user, start, clicks in [(900, 0, 100), (100, 0, 101), (7, -3, 260)]
        for _ in range(clicks)
    ]
    brute_force_logins = [
        (8, "192.0.2.8", "fail", MIDNIGHT + i // 3) for i in range(150)
    ]
    shared_ip_chain = [
        (user, f"198.51.100.{user - ip_offset}", outcome, None)
        for user in range(111, 118)
        for ip_offset in (0, 1)
        for outcome in ("fail", "success")
    ]
    topic_records = [
        (
            i // 4,
            choice(["behavior"] * 5 + ["Behavior"]),
            i % 4,
            generate_csv_line(logs.BEHAVIOR.layout),
            random_epoch_ms(),
        )
        for i in range(300)
    ]
    feeds = [choice([*logs.FEEDS, "Order"]) for _ in range(600)]
    returning_user_events = generate_log(
        1200,
        USER_IDS,
        [1, 1, 1, -2, *range(3, 30)],
        [1, 1, 2, -3, 2**31 - 1],
        behaviors,
    )
    new_user_event = (10_000, 556, 3, 1, "pv", MIDNIGHT + 500)
    frequent_path_lines = [
        f"203.0.113.{visitor} - - 01/03/2024:00:15:{step:02} +0000 GET {url}"
        for step, url in enumerate(["/", "/", "/a", "/𝄞", "/a"])
        for visitor in range(6)
    ]
    return {
        "behavior_log": [*returning_user_events, new_user_event],
        "marketing_log": generate_log(
            400,
            ["0", "0", "0", "", *"abcdefghijklmnopqrstuvwxyz"],
            ["CLICK"] * 6
            + ["DOWNLOAD", "DOWNLOAD", "INSTALL", "UNINSTALL", "install", ""],
            ["store", "store", "chat", "Chat", ""],
            time=random_epoch_ms,
        ),
        "ad_click_log": generate_log(
            400,
            USER_IDS,
            range(1, 11),
            ["north", "North", "", "süd"],
            ["x", ""],
            extra=click_bursts,
        ),
        "login_log": generate_log(
            900,
            USER_IDS,
            ["192.0.2.1"] * 4 + ["192.0.2.1 ", "192.0.2.2", ""],
            ["fail"] * 7 + ["success", "success", "Fail"],
            extra=brute_force_logins + shared_ip_chain,
        ),
        "order_log": generate_log(
            600,
            [1] * 40 + list(range(-2, 80)),
            ["create", "create", "pay", "pay", "modify", "PAY"],
            TRANSACTION_IDS,
        ),
        "receipt_log": generate_log(
            300, [*TRANSACTION_IDS[:-2], "stray"], ["card", "wallet", "", "Card"]
        ),
        "access_log": [(i - 9, generate_access_line(i)) for i in range(900)]
        + list(enumerate(frequent_path_lines, 900)),
        "feed_lines": [
            (i, feed, generate_csv_line(logs.FEEDS.get(feed, logs.ORDERS).layout))
            for i, feed in enumerate(feeds)
        ],
        "topic_records": topic_records + rng.sample(topic_records, 60),
        "account_reviews": [
            (user, choice([True, False, False, None]), random_epoch_s())
            for user in sorted({*USER_IDS, 555})
        ],
    }
