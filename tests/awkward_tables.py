"""Small input tables that satisfy the input data contracts while covering as many edge cases as possible.

All rows, including the corrupted text, are synthetic test data. Values are sampled from small pools and
timestamps from a coarse grid, so ties and exact boundary values are common.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import at, hour

ONE_MICROSECOND = timedelta(microseconds=1)
SKEWED_USER_ID = 7
USER_IDS = [-3, 0, 2**63 - 1, *range(1, 38)]

_EVENT_TYPES = ["view"] * 6 + ["click"] * 4 + ["purchase"] * 3
_EVENT_TYPES += [
    " View",
    "CLICK  ",
    "Purchase",
    "signup",
    "error",
    "ERROR",
    "\tview",
    "",
    "  ",
    "ПОКАЗ",
    None,
]
_VALUES = [None, 0.0, 1.005, -2.675, 0.125, 19.99, -19.99, 3.0, 999_999_999.995]
_PROPS = [
    *(
        f'{{"k":{post_id},"post_id":{post_id},"screen":"feed"}}'
        for post_id in range(14)
    ),
    '{"k":"3","post_id":1.0,"screen":7,"app_version":"","dark":null}',
    '{"post_id":9223372036854775807,"k":9223372036854775808,"fault":{"code":-500}}',
    ' {"Post_id":1,"fault":[{"code":1}],"terms":["a\\"b"],"ключ":true,"screen":"\\u00e9"} ',
    '{"post_id":"2","fault":{"code":"500"},"k":1e2}',
    '{"post_id":3} trailing',
    '{"post_id":3}{"post_id":4}',
    '{"post_id":3',
    '[{"post_id":3}]',
    *("{}", "null", "17", "", None),
]
_ARRIVAL_DELAYS = [timedelta(0)] * 3 + [
    timedelta(seconds=seconds) for seconds in (0.5, 2, 2, 7.25, 90, 600, -3600, 4e5)
]
_ARRIVAL_DELAYS += [timedelta(minutes=10) - ONE_MICROSECOND, -ONE_MICROSECOND]


def generate_edge_case_tables(seed=0):
    """Return a mapping of table name to a list of row tuples."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    return {
        "app_events": _add_duplicates(rng, events),
        "events": [
            (*row[:4], rng.choice([*_VALUES, float("nan"), float("inf"), 1e30]), row[5])
            for row in events
        ],
        "app_users": [_generate_profile(rng, user_id) for user_id in USER_IDS[:-5]],
        "user_updates": _add_duplicates(
            rng,
            [
                (
                    update_id,
                    *_generate_profile(rng, _random_user_id(rng) or SKEWED_USER_ID),
                    _random_timestamp(rng),
                )
                for update_id in range(150)
            ],
        ),
        "markets": [
            ("vel", "Vel, North", "Rim", 345),
            ("ösk", "Ösk", None, -600),
            ("Zed", "Zed", "Rim", 0),
        ],
        "chat_messages": _add_duplicates(
            rng,
            [
                (
                    message_id,
                    _random_timestamp(rng),
                    _random_user_id(rng),
                    _random_user_id(rng),
                    rng.choice([None, 5]),
                )
                for message_id in range(400)
            ],
        ),
        "billing_charges": _generate_charges(rng, events),
        "landing_lines": _generate_landing_lines(rng),
        "metric_points": _add_duplicates(rng, _generate_metric_points(rng)),
        "sent_alerts": _generate_sent_alerts(rng),
        "outage_tickets": _generate_tickets(rng),
        "experiments": _generate_experiments(),
        "exposures": _add_duplicates(rng, _generate_exposures(rng)),
        "orders": [
            (
                order_id,
                _random_user_id(rng),
                "O",
                1.0,
                rng.choice([None, _random_timestamp(rng), at("2023-12-31 23:59:59")]),
                None,
            )
            for order_id in range(200)
        ],
        "lineitem": _add_duplicates(
            rng, [_generate_order_line(rng) for _ in range(300)]
        ),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 25
    rng.shuffle(rows)
    return rows


def _random_user_id(rng):
    return rng.choices([SKEWED_USER_ID, None, rng.choice(USER_IDS)], [3, 1, 6])[0]


def _random_timestamp(rng):
    day_offset = rng.choice(
        [-1, 0, 1, 7, 13, 14, 15, 21, 24, 25, 28, 41, 42, 43, 48, 49, 50, 55, 56]
    )
    minutes = rng.choice(
        [0, 0, 15, 30, 60, 70, 90, 600, 1095, 1410, rng.randrange(0, 1440, 10)]
    )
    return (
        at("2024-02-05")
        + timedelta(days=day_offset, minutes=minutes)
        + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND
    )


def _generate_events(rng):
    rows = []
    for event_id in range(2500):
        base_ts = _random_timestamp(rng)
        ts = rng.choices(
            [base_ts, None, at("2001-01-01"), at("2031-06-30 23:30")], [95, 3, 1, 1]
        )[0]
        payload = rng.choice(_EVENT_TYPES), rng.choice(_VALUES), rng.choice(_PROPS)
        rows.append(
            (
                event_id,
                ts,
                _random_user_id(rng),
                *payload,
                base_ts + rng.choice(_ARRIVAL_DELAYS),
            )
        )
    return rows


def _generate_profile(rng, user_id):
    return (
        *(
            user_id,
            rng.randint(1, 3),
            _random_timestamp(rng),
            _random_timestamp(rng) - timedelta(days=28),
        ),
        rng.choice(["ios", "ios", "android", "unknown", "", None]),
        rng.choice(["ads", "ads", "organic", None]),
        rng.choice(["vel", "vel", "ösk", "Zed", "retired", None]),
        rng.choice(["f", "m", None]),
        rng.choice([None, 0, 24, 25, 44, 45, 124]),
    )


def _generate_charges(rng, events):
    delays = [
        timedelta(0),
        -ONE_MICROSECOND,
        timedelta(hours=1),
        timedelta(hours=1) - ONE_MICROSECOND,
        timedelta(days=7),
    ]
    amounts = [
        Decimal(text)
        for text in ("0.00", "1.01", "19.99", "-19.99", "3.00", "90000.00")
    ]
    purchases = [row for row in events if row[3] == "purchase"]
    return [
        (
            charge_id,
            rng.choice([row[0]] * 9 + [None]),
            row[2],
            rng.choice(amounts),
            row[6] + rng.choice(delays),
        )
        for charge_id, row in enumerate(rng.choices(purchases, k=400))
    ]


def _generate_landing_lines(rng):
    timestamps = [
        "2024-02-05 09:30:00",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00:00.5",
        "2024-03-02 00:00:00",
    ] * 3
    timestamps += [
        "2024-02-30 10:00:00",
        "2024-02-05",
        "2024-02-05T09:30:00",
        "2024-02-05 09:30:00.1234567",
        "",
        None,
    ]
    malformed_lines = [
        "",
        "event_id,ts,user_id,event_type,value,props",
        "<timeout>",
        '{"event_id":1',
        "[1]",
        ",,,,,",
        ",,,,,,",
    ]
    malformed_lines += [
        '1,2024-02-05 09:30:00,2,vi"ew,3,x',
        '1,2024-02-05 09:30:00,2,view,3,"open',
        '{"event_id":1} {}',
    ]
    rows = []
    for line_id in range(400):
        record = {
            "event_id": rng.choice(
                [rng.randrange(40)] * 8 + [None, "pending", 10**20, 1.5]
            ),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([1, -2, 2**63 - 1, 2**63, "guest", None]),
            "event_type": rng.choice(
                ["view"] * 4 + [" Click ", "view, long", "", None, 5]
            ),
            "value": rng.choice([1.5, -4, 1e-7, "12,50", "NaN", "1e999", "3d", None]),
            "props": rng.choice(
                [
                    '{"k":"a,\\"b\\""}',
                    '"',
                    '""',
                    " pad ",
                    "back\\slash\\",
                    "ж🙂" * 9000,
                    "",
                    None,
                ]
            ),
        }
        file_format = rng.choice(["json", "csv"])
        line = (
            json.dumps(record)
            if file_format == "json"
            else ",".join(map(_format_csv_field, record.values()))
        )
        line = rng.choice(malformed_lines) if rng.random() < 0.15 else line
        rows.append(
            (
                line_id,
                f"web-{line_id // 50}.{file_format}",
                file_format,
                hour(line_id),
                line,
            )
        )
    return rows


def _format_csv_field(value):
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text


def _generate_metric_points(rng):
    value_fns = {
        ("requests", "cycle"): lambda index: float(
            rng.randint(95, 105) + 40 * (index % 24 > 11)
        ),
        ("requests", "shifts"): lambda index: float(
            rng.randint(0, 3) + 30 * (index > 200) + 12 * (index > 420)
        ),
        ("errors", "quiet"): lambda index: float(rng.random() < 0.05),
        ("errors", "zero"): lambda index: 0.0,
        ("cpu_pct", "stuck"): lambda index: 39.51,
        ("cpu_pct", "négatif"): lambda index: rng.gauss(-50, 2),
    }
    rows = [
        ("latency_ms", "single", hour(9), 1.0, hour(10)),
        ("queue_depth", "void", hour(560), None, hour(561)),
    ]
    for (metric, segment), value_fn in value_fns.items():
        missing_hours = {
            start + offset
            for start in rng.sample(range(570), 4)
            for offset in range(rng.randint(1, 4))
        }
        for index in sorted(
            set(range(rng.randrange(30), rng.randrange(540, 570))) - missing_hours
        ):
            candidate_values = [
                value_fn(index),
                9 * value_fn(index),
                None,
                float("nan"),
                float("-inf"),
            ]
            received_at = hour(index + rng.choices([1, 2, 4], [990, 5, 5])[0])
            rows.append(
                (
                    metric,
                    segment,
                    hour(index),
                    rng.choices(candidate_values, [970, 25, 2, 2, 1])[0],
                    received_at,
                )
            )
    return rows


def _generate_sent_alerts(rng):
    series_keys = [
        ("events", "all"),
        ("errors", "all"),
        ("requests", "cycle"),
        ("errors", "quiet"),
        ("errors", None),
    ]
    start_times = [None, *map(hour, range(-672, 672))]
    return [
        (alert_id, *rng.choice(series_keys), rng.choice(start_times), hour(0), None)
        for alert_id in range(1500)
    ]


def _generate_tickets(rng):
    rows = []
    for ticket_id in range(90):
        series_key = rng.choice(
            [("requests", "cycle"), ("errors", "quiet"), ("errors", "retired")]
        )
        started_at = hour(rng.randrange(-5, 580) + rng.choice([0, 0.5]))
        duration_hours = rng.choice([None, -2, 0, 0.25, 1, 3.5, 12])
        rows.append(
            (
                ticket_id,
                *series_key,
                started_at,
                (
                    None
                    if duration_hours is None
                    else started_at + timedelta(hours=duration_hours)
                ),
                None,
            )
        )
    return rows


def _generate_experiments():
    def make_experiment(name, salt, start, end, **weights):
        return (
            name,
            salt,
            at(start),
            at(end),
            [{"arm": arm, "weight": weight} for arm, weight in weights.items()],
        )

    return [
        make_experiment("even", None, "2024-02-19", "2024-03-18", a=5000, b=5000),
        make_experiment(
            "three", None, "2024-03-01", "2024-03-26", a=3400, c=3300, b=3300
        ),
        make_experiment("no control", None, "2024-02-19", "2024-02-27", a=9000, b=1000),
        make_experiment("tiny", None, "2024-02-20", "2024-02-21", a=9000, b=900, c=100),
        make_experiment("not begun", None, "2024-05-01", "2024-05-03", a=5000, b=5000),
        make_experiment(
            "salted/ü=%", "соль", "2024-02-26", "2024-03-25", a=5000, c=4999, b=1
        ),
        make_experiment("", "", "2024-05-01", "2024-05-08", a=8000, b=2000),
    ]


def _generate_exposures(rng):
    arms_by_experiment = {
        "even": "aaaabbbbx",
        "three": "abc",
        "no control": "b",
        "not begun": "ab",
        "unlisted": "ab",
    }
    exposures = [("tiny", 1, "a"), ("tiny", 2, "a"), ("tiny", SKEWED_USER_ID, "b")]
    for experiment, arms in arms_by_experiment.items():
        for user_id in [*USER_IDS, None, None, 999]:
            exposures += [(experiment, user_id, rng.choice(arms))] * rng.randint(1, 3)
        exposures += [
            (experiment, rng.choice(USER_IDS), rng.choice(arms)) for _ in range(6)
        ]
    return [
        (exposure_id, *exposure, _random_timestamp(rng))
        for exposure_id, exposure in enumerate(exposures)
    ]


def _generate_order_line(rng):
    measures = [rng.choice([None, 1.0, float("nan"), float("inf")]) for _ in range(4)]
    keys = (
        rng.randrange(8),
        rng.choice([None, 1]),
        rng.choice([None, 1]),
        rng.choice([None, 1, 2]),
    )
    return (
        *keys,
        *measures,
        rng.choice([None, "Z", "a", "É"]),
        rng.choice([None, "F"]),
        rng.choice([None, hour(0)]),
    )
