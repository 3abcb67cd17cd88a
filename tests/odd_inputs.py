"""Synthetic input tables covering data quality edge cases, including deliberately corrupted files."""

from __future__ import annotations

import random
import zipfile
from datetime import date, timedelta

from blocktime.schemas import FLIGHT_SCHEMA
from tests.made_up import (
    HTML_PAGE,
    Record,
    airport,
    archive,
    carrier,
    make_download,
    make_line_records,
    flight,
    make_flight_csv,
    request,
    parse_utc,
    zipped,
    make_flights_zip,
)

EXTRACT_TIMESTAMPS = ("2025-01-15", "2025-06-01", "2025-10-01 13:30:00", "2026-04-01")
LOAD_TIMESTAMPS = (
    "2024-12-31 23:59:59",
    "2025-07-01",
    "2025-12-31 23:59:59",
    "2026-01-01",
    "2026-05-01",
    "2026-06-01",
)

_AIRPORT_CODES = (
    ["QXH"] * 6
    + ["QXS"] * 3
    + ["QXA", " QXA ", "QXB", "NEW", "OLD", "STN", "PAD", "qxh", "", "\\N"]
)
_DELAY_MINUTES = [-30, -5, 0, 3, 14, 15, 16, 40, 59, 60, 61, 200, 1700]
_VALUES_BY_COLUMN = {
    "reporting_airline": [
        "Q1",
        "Q1",
        "Q1",
        "X2",
        " X2 ",
        "Z3",
        "J4",
        "K5",
        "ZZ",
        "q1",
        "Q1\t",
        "  ",
    ],
    "tail_number": ["Z104AA", "Z2", " Z2 ", "z2", "Z3", "", "  ", "Z" * 300],
    "flight_number_reporting_airline": [1, 2, 999_999],
    "origin": _AIRPORT_CODES,
    "dest": _AIRPORT_CODES,
    "crsdeptime": [5, 800, 830, 959, 1759, 2330, 2400],
    "deptime": [15, 800, 1800, 2400],
    "depdelay": _DELAY_MINUTES,
    "arrdelay": _DELAY_MINUTES,
    "cancelled": [0] * 14 + [1, 2],
    "diverted": [0] * 20 + [1, -1],
    "cancellationcode": ["A", "B", " B", "", None],
    "airtime": [45] * 12 + [0, -1],
    "distance": [200] * 12 + [0, -7],
    "carrierdelay": [None, 0, 20],
    "weatherdelay": [None, None, 5],
    "lateaircraftdelay": [None, 0, 10, 10],
}


def flights(num_rows: int = 1_200) -> list[Record]:
    """Generate flights with nulls across all flight columns. A third are duplicates or corrections of one flight."""
    rng = random.Random(7)
    flight_dates = [
        str(date(2025, 1, 1) + timedelta(rng.randrange(480))) for _ in range(50)
    ]
    flight_dates += [
        "2025-01-14",
        "2025-01-15",
        "2025-06-01",
        "2025-10-01",
        "2025-10-02",
    ]
    rows = []
    for flight_id in rng.sample(range(-num_rows, 10 * num_rows), num_rows):
        if len(rows) % 3 == 0:
            row = flight(
                flight_id,
                "2025-07-04",
                arrdelay=rng.choice([70] * 30 + [10]),
                lateaircraftdelay=9,
            )
        else:
            row = flight(flight_id, rng.choice(flight_dates))
            row |= {
                column: rng.choice(values)
                for column, values in _VALUES_BY_COLUMN.items()
            }
            row |= {column: None for column in FLIGHT_SCHEMA if rng.random() < 0.03}
        rows.append(row | {"loaded_at": parse_utc(rng.choice(LOAD_TIMESTAMPS))})
    return rows


def airports() -> list[Record]:
    rows = []
    for extract_index, extract_time in enumerate(EXTRACT_TIMESTAMPS):
        rows += [
            airport(
                1,
                "QXH",
                extract_time,
                name=["Hub", " Hub ", "Hub Intl", "Hub"][extract_index],
                latitude=float(extract_index),
            ),
            airport(
                2,
                "QXS",
                extract_time,
                timezone="5.5",
                city=None if extract_index == 1 else "Saiquo",
            ),
            airport(
                2,
                "QXS",
                extract_time,
                timezone="5.5",
                city=None if extract_index == 1 else "Saiquo",
            ),
            airport(4, "QXA", extract_time, name='Åse "North"', country=None),
            airport(5 - 2 * (extract_index == 2), "QXA", extract_time, name="Namesake"),
            airport(6, "QXB", extract_time, timezone="\\N"),
            airport(7, "STN", extract_time, type="station"),
            airport(8, "PAD ", extract_time),
            airport(9, "\\N", extract_time),
            airport(10, None, extract_time),
            airport(
                11,
                "NEW" if extract_index > 1 else "OLD",
                extract_time,
                type="Airport" if extract_index == 1 else "airport",
            ),
        ]
    return rows


def carriers() -> list[Record]:
    rows = [carrier(20, "K5", name=None)]
    for extract_index, extract_time in enumerate(EXTRACT_TIMESTAMPS):
        rows += [
            carrier(
                1,
                "Q1",
                extract_time,
                name="Quillavo Airways" if extract_index else "Quillavo Lines",
            ),
            carrier(2, "Q1", extract_time, name="Aardvark Air", active="N"),
            carrier(
                3,
                "X2",
                extract_time,
                name=" Velmorix Air ",
                active="N" if extract_index == 2 else "Y",
            ),
            carrier(
                3,
                "X2",
                extract_time,
                name=" Velmorix Air ",
                active="N" if extract_index == 2 else "Y",
            ),
            carrier(4, "Z3", extract_time, name="Velmorix Air", country=None),
            carrier(5, "Z3", extract_time, name="Velmorix Air"),
            carrier(6, "J4", extract_time, name="Zeta", active="y"),
            carrier(7, "J4", extract_time, name="Zeta", active=None),
            *(
                carrier(8 + offset, code, extract_time)
                for offset, code in enumerate(["", "-", "\\N", None])
            ),
        ]
    return rows


def make_flight_files() -> list[list[str]]:
    """Build flight CSV files with different column layouts, each as a list of lines."""
    records = flights(60)
    malformed_records = [
        flight(
            0, depdelay="n/a", crsdeptime="0005", arrdelay="-9.00", tail_number='Z,"1"'
        ),
        flight(0, flightdate="2025-13-45", year="+2025", distance="1e3"),
        flight(0, flightdate="2025-1-5", deptime=" 5", airtime="NaN", quarter="1.0"),
        flight(0, flight_number_reporting_airline=2**31, dayofweek=2**63),
    ]
    columns = [name.title() for name in FLIGHT_SCHEMA]
    standard_lines = [
        f"{line},"
        for line in make_flight_csv(records[:20] + malformed_records, columns)
    ]
    reordered_lines = make_flight_csv(
        records[20:40], ["Gate Hold (min)", *reversed(columns), "a=b;{c}\t,d"]
    )
    uppercase_columns = [name.upper() for name in columns if name != "Securitydelay"]
    uppercase_lines = make_flight_csv(
        records[40:], [*uppercase_columns, "TAXI OUT", "taxi_out"]
    )
    return [
        [
            "\ufeff" + standard_lines[0],
            *standard_lines[1:],
            "",
            standard_lines[1],
            "2025,1,3",
        ],
        [*reordered_lines, reordered_lines[1] + ",1,2", '"",""', " "],
        uppercase_lines,
        uppercase_lines[:1],
    ]


def make_csv_lines() -> list[Record]:
    files = enumerate(make_flight_files(), 1)
    rows = [
        line
        for file_id, lines in files
        for line in make_line_records(file_id, lines, first_line_no=file_id)
    ]
    return random.Random(7).sample(rows, len(rows))


def archives() -> list[Record]:
    standard_lines, reordered_lines, uppercase_lines, header_only = make_flight_files()
    members = {
        "readme.html": HTML_PAGE,
        "folder/": b"",
        "folder/a.csv": "\r\n".join(standard_lines) + "\r\n",
        "../b.csv": "\n".join(reordered_lines),
        "ignored.CSV": "\n".join(uppercase_lines),
        "empty.csv": b"",
    }
    valid_zip = make_flights_zip(
        [flight(0, "2026-05-03", arrdelay=20)] * 3 + [flight(0, "2026-04-30")]
    )
    uncompressed_zip = zipped(
        {"a.csv": "\n".join(uppercase_lines), "b.txt": "second member"},
        zipfile.ZIP_STORED,
    )
    return [
        archive(1, "2026-06", zipped(members), "2026-07-01"),
        archive(2, "2026-05", valid_zip, "2026-06-02"),
        archive(3, "2026-05", valid_zip, "2026-06-03"),
        archive(4, "2026-05", valid_zip[:-30]),
        archive(
            5, "2026-05", uncompressed_zip.replace(b"second member", b"second mamber")
        ),
        archive(6, "2026-05", HTML_PAGE),
        archive(7, "2026-05", b""),
        archive(8, "2026-07", zipped({"readme.html": HTML_PAGE})),
        archive(9, "2026-07", zipped({"a.csv": header_only[0]})),
        archive(10, "2026-07", 2, "2026-07-01 00:00:01"),
        archive(11, "2024-12", 2),
        archive(12, "2025-10", 2, "2025-11-01"),
        archive(13, "2025-10", 4, "2026-02-01"),
        archive(14, "2025-01", 1, "2026-02-01"),
        archive(-15, "2025-02", 1) | {"file_path": "zipped/no month.zip"},
    ]


def make_downloads() -> list[Record]:
    airport_lines = [
        '1,"Hub, ""Main""",Kelquo,Orvessary,QXH,\\N,1.5,-2.5,10,-6,A,Zone/Six,airport,made up',
        '2," Åse ","",,QXS,\\N,\\N,1e1,high,5.5,\\N,\\N,airport,made up,surplus',
        "",
        "3,Short",
        "3,Short",
    ]
    airline_lines = (
        '1,"Quillavo Airways",\\N,Q1,QVO,"QUILL",Orvessary,Y\nx,Velmorix Air\n'
    )
    airline_zip = zipped(
        {"a.csv": airline_lines, "b.csv": "3,Third", "readme.txt": "4,No airline"}
    )
    return [
        make_download(1, "airports", "2026-05-01", b"9,Older edition"),
        make_download(2, "airports", "2026-05-02", b"9,Same time but a lower number"),
        make_download(3, "airports", "2026-05-02", "\r\n".join(airport_lines).encode()),
        make_download(4, "airports", "2026-05-03", b"\xff\xfe <HTML>"),
        make_download(5, "airports", "2026-05-04", b"9,Gone", 404),
        make_download(6, "airports", "2026-05-05", None, None),
        make_download(7, "airports", "2026-05-06", None),
        make_download(8, "carriers", "2026-05-01", airline_zip),
        make_download(9, "carriers", "2026-05-02", airline_zip[:-10]),
        make_download(
            10, "carriers", "2026-05-03", zipped({"readme.txt": "4,No airline"})
        ),
        make_download(11, "carriers", "2026-05-04", b""),
    ]


def make_input_tables() -> dict[str, list[Record]]:
    return {
        "flights_raw": flights(),
        "airports_lookup": airports(),
        "carriers_lookup": carriers(),
        "flight_csv_lines": make_csv_lines(),
        "flight_archives": archives(),
        "lookup_downloads": make_downloads(),
        "agent_requests": [
            request(1, "Flights per year", "SELECT 1"),
            request(2, "", None),
        ],
    }
