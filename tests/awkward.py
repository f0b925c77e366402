"""A small edge-case dataset with ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed JSON and HTML.
"""

import datetime
import json
import random

import pyarrow.parquet as pq

from fleettrail.schemas import STOP_FIELDS
from fleettrail.sources.datasets import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    ping,
    make_ping_file,
    make_ping_json,
    make_stop_page,
    make_stop_payload,
    make_stop_record,
    make_stop_table,
)

NAN, INF = float("nan"), float("inf")
TRIP_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 2**62]
VEHICLE_IDS = [2902, 2903, 7000]
DAYS = [datetime.date(2024, 3, day) for day in (9, 10, 11, 14)]

PING_FAULTS = {
    "event_no_trip": [None, 0, -1, -1, -7],
    "event_no_stop": [None, 0, -1],
    "opd_date": [
        None,
        "",
        "31FEB2024:00:00:00",
        "29FEB2023:00:00:00",
        "09mar2024:99:99:99",
        "09MAR2024:00:00:00\n",
    ]
    + [
        "01JAN0000:00:00:00",
        "31DEC1969:00:00:00",
        "09ANF2024:00:00:00",
        "٠٩MAR2024:00:00:00",
        ":1:123::45",
    ],
    "vehicle_id": [None, 9999, -1],
    "meters": [None, -1, 0, 2**53],
    "act_time": [None, -1, 0, 86399, 86400, 172799, 172800, 2**62],
    "gps_longitude": [None, NAN, -124.0, -122.0, -121.999999, -122.7],
    "gps_latitude": [None, NAN, 45.0, 46.0, 46.000001, 45.54],
    "gps_satellites": [None, NAN, 1.0, 2.0],
    "gps_hdop": [None, NAN, 20.0, 20.1],
}
RECORD_FAULTS = {
    "trip_id": [None, "", "-1", "0", "007", " 7", "7b", "-5", "1" * 19, "Garage move"],
    "route_number": [None, 16, -1],
    "vehicle_number": [None, 2903],
    "service_key": [None, "M", "S", "U", "X", "w"],
    "direction": [None, 0, 2],
}


def write_dataset(output_dir, tables):
    for name, columns in TABLE_SCHEMAS.items():
        # Parquet statistics ignore NaN, which can make predicate pushdown return wrong results.
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def make_edge_case_tables(seed=5):
    rng = random.Random(seed)
    tables = {
        "vehicle_roster": [
            (vehicle_id,) for vehicle_id in [*VEHICLE_IDS, 2902, None, 5555]
        ],
        "raw_pings": _add_duplicates(
            rng,
            [{**_make_ping(rng), "ingest_date": rng.choice(DAYS)} for _ in range(900)],
        ),
        "ping_files": _make_ping_files(rng),
        "ping_messages": _make_messages(
            rng,
            [_make_ping_json(rng) for _ in range(700)]
            + ["{}", " {} ", "[{}]", "{} {}"],
        ),
        "stop_events": _make_stop_events(rng),
        "stop_pages": _make_stop_pages(rng),
        "stop_messages": _make_messages(rng, _make_stop_payloads(rng)),
        "stored_trips": _make_stored_trips(rng),
        "stored_breadcrumbs": _make_breadcrumbs(rng),
        "result_dumps": _make_result_dumps(),
    }
    return {
        name: rows + _make_slow_night_trip().get(name, [])
        for name, rows in tables.items()
    }


def _make_slow_night_trip():
    """Build a high-speed history for a street, and a slow trip on it just after midnight under two service dates."""
    midnight = datetime.datetime(2024, 3, 10)
    history = [
        (midnight + datetime.timedelta(seconds=9 * step), 45.701, -122.65, 12.0, 777)
        for step in range(10)
    ]
    pings = [
        make_ping_json(
            start + 10 * step,
            20 * step,
            event_no_trip=778,
            opd_date=date,
            gps_latitude=45.701,
        )
        for date, start in (("09MAR2024:00:00:00", 86_400), ("10MAR2024:00:00:00", 5))
        for step in range(3)
    ]
    return {
        "stored_breadcrumbs": history,
        "ping_messages": [(9_000 + n, midnight, text) for n, text in enumerate(pings)],
    }


def _inject_faults(rng, row, faults, fault_rate):
    return {
        name: rng.choice(faults[name]) if rng.random() < fault_rate else value
        for name, value in row.items()
    }


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 40


def _make_ping(rng):
    base_ping = ping(
        act_time=rng.choice([7000, 86000])
        + rng.choice([1, 30, 60, 600]) * rng.randrange(8),
        meters=100 * rng.randrange(12),
        event_no_trip=rng.choice(TRIP_IDS + [1] * 6 + [rng.randrange(20, 90)] * 3),
        event_no_stop=rng.randrange(1, 3),
        opd_date=rng.choice(["09MAR2024:00:00:00", "10MAR2024:00:00:00"]),
        vehicle_id=rng.choice(VEHICLE_IDS),
        gps_longitude=-122.65 + rng.randrange(3) / 1000,
        gps_hdop=rng.choice([1.0, 25.0]),
    )
    return _inject_faults(rng, base_ping, PING_FAULTS, 0.04)


def _make_ping_json(rng):
    type_faults = dict.fromkeys(
        PING_FAULTS, ["7", "NaN", 1.5, 3.0, True, [1], {"a": NAN}, 10**20]
    )
    values = {
        name.upper(): value
        for name, value in _inject_faults(
            rng, _make_ping(rng), type_faults, 0.01
        ).items()
    }
    extra_fields = rng.choice(
        [{}, {}, {"act_time": 5}, {"NOTE": {"text": 'say "NaN", NaN}]'}}]
    )
    return json.dumps(values | extra_fields, indent=rng.choice([None, 1]))


def _make_ping_files(rng):
    ping_json = _make_ping_json(rng)
    bodies = [
        None,
        "",
        "[]",
        "null",
        ping_json,
        f"[{ping_json}",
        f"[{ping_json}] x",
        f"[{ping_json}, 5]",
        f"[{ping_json}, null]",
        "<html>",
    ]
    files = [
        (f"{DAYS[0]}/{vehicle_id}.json", DAYS[0], body)
        for vehicle_id, body in enumerate(bodies, start=5550)
    ]
    names = [f"{vehicle_id}.json" for vehicle_id in VEHICLE_IDS] + [
        "2902_copy.json",
        "02902.json",
        "2902.JSON",
        "2902.json.tmp",
    ]
    for day in DAYS[:3]:
        files += [
            (
                f"{day}/{name}",
                day,
                make_ping_file(*(_make_ping_json(rng) for _ in range(30))),
            )
            for name in names
        ]
    return [*files, (f"{DAYS[3]}/notes.txt", DAYS[3], "nothing today")]


def _make_messages(rng, payloads):
    start_times = [
        datetime.datetime(2024, *parts)
        for parts in [(2, 26, 16), (3, 4, 7, 40), (3, 10, 2)]
    ]
    payloads = [
        *payloads,
        None,
        "",
        " ",
        "null",
        "5",
        "link down",
        payloads[0][:-1],
        payloads[0] + "]",
        payloads[1],
    ]
    rng.shuffle(payloads)
    delays = [
        datetime.timedelta(seconds=unit * count)
        for unit in (300, 0.5)
        for count in range(9)
    ]
    timestamps = (rng.choice(start_times) + rng.choice(delays) for _ in payloads)
    return _add_duplicates(rng, list(zip(range(len(payloads)), timestamps, payloads)))


def _make_stop_records(rng, trip_id):
    base_record = _inject_faults(
        rng, make_stop_record(str(trip_id), direction=trip_id % 2), RECORD_FAULTS, 0.08
    )
    return [
        _inject_faults(rng, base_record, RECORD_FAULTS, 0.015)
        for _ in range(rng.randrange(1, 12))
    ]


def _make_stop_events(rng):
    events = []
    for trip_id in TRIP_IDS[:-1] * 2 + [1] * 12 + list(range(20, 45)):
        folder_date = rng.choice(DAYS)
        page = {
            "page_path": f"{folder_date}/{rng.randrange(3)}.html",
            "folder_date": folder_date,
            "page_date": rng.choice(
                [*DAYS[:2], *DAYS[:2], datetime.date(2024, 3, 1), None]
            ),
        }
        for record in _make_stop_records(rng, trip_id):
            arrive_time = rng.choice(
                [7000 + 60 * rng.randrange(9)] * 20 + [None, -1, 172799, 172800]
            )
            events.append(
                {
                    **page,
                    **record,
                    "arrive_time": arrive_time,
                    "location_id": rng.choice([None, *range(9)]),
                }
            )
    return _add_duplicates(rng, events)


def _make_stop_pages(rng):
    def make_table():
        records = _make_stop_records(rng, rng.randrange(1, 60))
        headers = rng.sample([*STOP_FIELDS, "remark"], rng.choice([6, 7, 7]))
        fill_values = [
            "3600",
            " <b>12</b>\n",
            "1.0",
            "9" * 19,
            "&amp;lt; &quot;x&quot;",
            "",
            "迂回",
        ]
        rows = [
            [record.get(name, rng.choice(fill_values)) for name in headers]
            for record in records
        ]
        ragged_rows = ([*row, "spill"][: rng.choice([5, 7, 7, 8])] for row in rows)
        filled_rows = (
            ["" if cell is None else cell for cell in row] for row in ragged_rows
        )
        return make_stop_table(records[0]["trip_id"], *filled_rows, headers=headers)

    base_html = make_stop_page(make_table())
    nested_html = base_html.replace("<td>", "<td><table></table>", 1)
    edge_cases = [
        None,
        "",
        make_stop_page(),
        base_html[:-30],
        nested_html,
        base_html.replace("h2", "h3"),
    ]
    edge_cases += [
        base_html.replace("table", "TABLE").replace("<td>", '<TD class="n">'),
        make_stop_page(make_table(), day="2024-02-30"),
    ]
    edge_cases += [
        make_stop_page(
            make_stop_table(61),
            "<h2>62</h2><table></table>",
            make_table(),
            "<h2>Legend</h2>",
        )
    ]
    pages = [
        (f"{DAYS[3]}/{vehicle_id}.html", DAYS[3], html)
        for vehicle_id, html in enumerate(edge_cases, start=5551)
    ]
    for day in DAYS[:3]:
        pages += [
            (
                f"{day}/{name}.html",
                day,
                make_stop_page(make_table(), make_table(), make_table()),
            )
            for name in [*VEHICLE_IDS, "2902_retry"]
        ]
    return pages


def _make_stop_payloads(rng):
    mistyped_records = [
        make_stop_record("70", direction=1.0),
        make_stop_record(71),
        make_stop_record("72", route_number="15", direction=1.5),
    ]
    mistyped_records += [
        make_stop_record("73", direction=2**31, service_key=5),
        make_stop_record("74", vehicle_number=2**63 - 1),
        {},
    ]
    edge_cases = [
        make_stop_payload(),
        make_stop_payload(*mistyped_records),
        make_stop_payload(make_stop_record(), 5),
        json.dumps([make_stop_record()]),
        '"5"',
    ]
    trip_pairs = (rng.sample(range(1, 30), 2) for _ in range(40))
    payloads = [
        make_stop_payload(*_make_stop_records(rng, a), *_make_stop_records(rng, b))
        for a, b in trip_pairs
    ]
    return [*payloads, *edge_cases, json.dumps(json.dumps(make_stop_record("75")))]


def _make_stored_trips(rng):
    valid_trips = [
        (trip_id, 301, rng.choice([2902, 7000]), "Weekday", "Out")
        for trip_id in [1, 2, 3, 4, 5, 2**62]
    ]
    edge_cases = [
        (6, -1, 7000, "Weekday", "Out"),
        (7, -1, None, "Weekday", "Out"),
        (8, None, 7000, None, "Back"),
    ]
    return [
        *valid_trips,
        *edge_cases,
        (9, 301, 7000, "X", None),
        (10, 302, 2902, "Unknown", "2"),
        (-1, 303, 7000, "Sunday", "Out"),
    ]


def _make_breadcrumbs(rng):
    start_times = [datetime.datetime(2024, 2, day, 17, 55) for day in (12, 12, 19)] + [
        datetime.datetime(2024, 3, 10, 1, 50)
    ]
    rows = []
    for trip_id in [*TRIP_IDS, 1, 1, 1, 1, 1, -1, 0]:
        timestamp = rng.choice(start_times)
        lon_millideg = -122_655
        lat_millideg = 45_506
        for _ in range(rng.choice([1, 45, 45, 60])):
            timestamp += datetime.timedelta(
                seconds=rng.choice([0, 0.25, 10, 15, 30, 30, 60, 120, 300])
            )
            lon_millideg = lon_millideg + rng.choice([-1, 0, 0, 1])
            lat_millideg = lat_millideg + rng.choice([-1, 0, 0, 1])
            gps_jump = rng.choice([0] * 9 + [60])
            speed = rng.choice(
                [0.0, 0.0, 0.0, 0.4, 0.5, 4.0, 7.0, 20.0, 45.0]
                + [rng.uniform(0, 22)] * 3
            )
            speed = rng.choice([speed] * 40 + [-1.0, 45.5, INF, -INF, NAN])
            rows.append(
                (
                    timestamp,
                    (lat_millideg + gps_jump) / 1000,
                    rng.choice([lon_millideg / 1000] * 60 + [NAN]),
                    speed,
                    trip_id,
                )
            )
    return _add_duplicates(rng, rows)


def _make_result_dumps():
    lines = [
        "1|2|3",
        " -1.5 | +2. | .5 | Out\r",
        "1|2|9.0",
        "1|2|-4",
        "1|2|1e2",
        "1|2|1e999",
        "1|2|",
        "1|2",
        "1|2|3,5",
    ]
    lines += [
        "x|2|3",
        "1|2|NaN",
        "1|2|Infinity",
        "1|2|3d",
        "1|2|0x10",
        "1|2|٣",
        "",
        "1|2|3",
    ]
    bodies = [
        None,
        "",
        "\n",
        "1|2|3",
        "1|2|3\n4|5|6\n",
        "1|2|3\n4|5|6\n\n",
        "\n".join(["head", *lines, "(9 rows)"]),
    ]
    return [
        (f"maps/{index}{'.tsv' * (index % 3)}", body)
        for index, body in enumerate(bodies)
    ]
