"""A small synthetic sensor dataset with a high rate of edge cases.

It includes orphaned foreign keys, colliding names and codes, timestamps on or one microsecond off time boundaries,
and many malformed message bodies. One hot sensor has a third of the rows, plus a burst at a single timestamp.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import utc_timestamp

_CODES = [*(f"S{number}" for number in range(1, 19)), "s2 ", "S3  "]
_MESSAGE_CODES = [*_CODES, "s1", "S1", "S1", "S1", " S4", "NOBODY", "LISTED"]
_COORDINATES = [
    (28.0473, -26.2041),
    (28.0473, -26.2041),
    (28.052, -26.2),
    (28.06, -26.2),
    (28.1, -26.25),
    (179.999, 10),
    (-179.998, 10.001),
    (45, 89.999),
    (-135, 89.998),
    (None, 5),
    (200, 5),
]
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-15",
    "2024-01-23",
    "2024-01-24",
    "2024-01-29",
    *["2024-01-30"] * 4,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(days=_DAYS):
        quarter_hours = choice(
            [
                0,
                1,
                23,
                24,
                47,
                48,
                94,
                95,
                96,
                97,
                rng.randrange(100),
                rng.randrange(100),
            ]
        )
        return utc_timestamp(choice(days)) + timedelta(
            minutes=15 * quarter_hours, microseconds=choice([0, 0, 0, 1, -1])
        )

    def random_sensor_id():
        return (
            1
            if rng.random() < 1 / 3
            else rng.randrange(2, 18) if rng.random() < 0.95 else 99
        )

    def random_value():
        return choice(
            [
                5,
                5,
                5.0001,
                6.25,
                -3.5,
                4.125,
                round(rng.gauss(5, 1), 4),
                choice([5, 5, 900, -999]),
            ]
        )

    def random_reading_json():
        fields = {
            choice(["sensor_code"] * 8 + ["SensorCode"]): choice(
                [*_MESSAGE_CODES, None, "", " \t", 7]
            ),
            choice(["value"] * 8 + ["VALUE"]): choice(
                [random_value()] * 12 + ["7.5", "ERR", None, True, 1e30]
            ),
            "timestamp": choice(
                [random_timestamp(["2024-01-30", "2024-01-31"]).isoformat()] * 8
                + [None, "soon", 17]
            ),
        }
        return json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.97}
        )

    def random_city():
        return choice(
            [
                None,
                {
                    "code": "A",
                    "name": choice(["Alby", "Highway Town", None]),
                    "country": "AA",
                },
            ]
        )

    readings = [
        {
            "sensor_id": random_sensor_id(),
            "reading_value": random_value(),
            "reading_at": random_timestamp(),
            "is_anomaly": rng.random() < 0.1,
        }
        for _ in range(1500)
    ]
    readings += [
        {
            "reading_value": choice([5, 5, 6]),
            "reading_at": utc_timestamp("06:00"),
            "is_anomaly": True,
        }
        for _ in range(250)
    ]
    readings += [
        {"sensor_id": 18, "reading_value": 2, "reading_at": random_timestamp()}
        for _ in range(12)
    ]
    rng.shuffle(readings)

    alerts = []
    for _ in range(300):
        raised_at = random_timestamp()
        time_to_resolve = timedelta(
            seconds=choice([-60, 0, 1799, 1800, 1860, 3600, 7200, 7260, 90_000])
        )
        alerts.append(
            {
                "sensor_id": random_sensor_id(),
                "alert_type_id": rng.randint(1, 5),
                "trigger_value": random_value(),
                "alert_raised_at": raised_at,
                "alert_resolved_at": choice([raised_at + time_to_resolve] * 4 + [None]),
                "is_resolved": rng.random() < 0.9,
                "notes": choice([None, "", "seen"]),
            }
        )

    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"sensor_code":"S1","val',
        "S1;5",
    ]
    messages = [
        {
            "message_id": message_id,
            "enqueued_at": random_timestamp(["2024-01-31"]),
            "body": choice([random_reading_json()] * 9 + [choice(malformed_bodies)]),
        }
        for message_id in range(300)
    ]
    events = [
        {
            "event_id": rng.randrange(400),
            "event_at": random_timestamp(),
            "metadata": choice(
                [None]
                + [
                    {
                        "sensor_code": choice([*_MESSAGE_CODES, None]),
                        "city": choice(["A", "a", None]),
                        "type": choice(["AIR_QUALITY", "air_quality", None]),
                    }
                ]
                * 9
            ),
            "event_value": choice(
                [None, -1.0, 0.0, 0.125, 2.675, 50.0, 100.0, 150.0, 499.99, 500.0]
            ),
            "is_anomaly": choice([True, False, None]),
            "raw": choice(
                [None, [], [("ozone", None)], [("ozone", rng.random()), ("Ozone", 2.0)]]
            ),
        }
        for _ in range(600)
    ]
    return {
        "country": [
            {"country_code": "AA"},
            {"country_code": "aa "},
            {"country_code": "BB", "country_name": "Bé"},
        ],
        "city": [
            {},
            {"country_id": 2},
            {"city_name": "alby "},
            {"city_name": "Lost", "country_id": 9},
            {"city_name": "Ö" * 600},
        ],
        "sensor_type": [
            {"type_code": code}
            for code in ("AIR_QUALITY", "TRAFFIC", "traffic ", "Noise", "WIND")
        ],
        "alert_type": [
            {"type_name": "LIMIT", "severity": 2},
            {"type_name": "anomaly_detected "},
            {"severity": 7},
            {"type_name": "LIMIT", "severity": 2},
        ],
        "sensor": [
            {
                "sensor_code": code,
                "sensor_type_id": [1, 2, 1, 3, 4, 1, 5, 9][index % 8],
                "city_id": [1, 1, 2, 1, 3, 4, 9][index % 7],
                "is_active": index % 5 != 2,
                "longitude": _COORDINATES[index % len(_COORDINATES)][0],
                "latitude": _COORDINATES[index % len(_COORDINATES)][1],
            }
            for index, code in enumerate(_CODES)
        ],
        "sensor_reading": readings,
        "alert": alerts,
        "sensor_registry": [
            {
                "sensor_code": choice([*_CODES[:12], "s1", "LISTED", None]),
                "sensor_type": choice(["AIR_QUALITY", None]),
                "description": choice(
                    [
                        None,
                        "",
                        "N1 highway, Highway traffic",
                        "n12 träffic",
                        "TRAFFIC-light",
                    ]
                ),
                "city": random_city(),
                "geo_location": choice(
                    [
                        None,
                        {
                            "coordinates": choice(
                                [None, [], [28.05], *map(list, _COORDINATES[:5] * 3)]
                            )
                        },
                    ]
                ),
                "thresholds": choice(
                    [
                        None,
                        {
                            "warning": choice([None, 5.0]),
                            "critical": choice([None, 6.25, 100.0]),
                        },
                    ]
                    * 2
                ),
                "is_active": choice([True, True, True, False, None]),
                "tags": choice([None, [], [" Road", "road", None, ""], ["park"]]),
            }
            for _ in range(60)
        ],
        "sensor_events": events + events[:60],
        "queue_messages": messages + messages[:20],
        "bulk_payloads": [
            {
                "received_at": random_timestamp(["2024-01-31"]),
                "body": choice(
                    [
                        f"[{','.join(choice([random_reading_json()] * 9 + ['null', '3']) for _ in range(9))}]"
                    ]
                    * 3
                    + [choice(malformed_bodies)]
                ),
            }
            for _ in range(40)
        ],
        "resolve_requests": [
            {
                "alert_id": choice([None, 999, *range(1, 60)]),
                "requested_at": random_timestamp(["2024-01-31"]),
                "notes": choice([None, "", "fixed", "ü" * 1001]),
            }
            for _ in range(150)
        ],
    }
