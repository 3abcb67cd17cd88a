"""Builders for small test input tables. All names, codes, flights and files are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import staging
from blocktime.plans.models import Models
from blocktime.schemas import FLIGHT_SCHEMA, INPUT_TABLES

Record = dict[str, Any]

HTML_PAGE = b"<!DOCTYPE html>\n<html><body>Not here</body></html>"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def flight(flight_id: int, on: str = "2025-03-03", **changes: Any) -> Record:
    """Build an on-time, completed flight record from QXH to QXS, with ``changes`` overriding the defaults."""
    flight_date = date.fromisoformat(on)
    return {
        **dict.fromkeys(FLIGHT_SCHEMA),
        "flight_id": flight_id,
        "year": flight_date.year,
        "quarter": (flight_date.month + 2) // 3,
        "month": flight_date.month,
        "dayofmonth": flight_date.day,
        "dayofweek": flight_date.isoweekday(),
        "flightdate": flight_date,
        "reporting_airline": "Q1",
        "tail_number": "Z104AA",
        "flight_number_reporting_airline": 100,
        "origin": "QXH",
        "dest": "QXS",
        "crsdeptime": 800,
        "deptime": 800,
        "depdelay": 0.0,
        "crsarrtime": 900,
        "arrtime": 900,
        "arrdelay": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "crselapsedtime": 60.0,
        "actualelapsedtime": 60.0,
        "airtime": 45.0,
        "distance": 200.0,
        "loaded_at": parse_utc("2025-04-01"),
        **changes,
    }


def airport(
    airport_id: int, iata: str | None, extract_time: str = "2025-01-15", **changes: Any
) -> Record:
    return {
        "airport_id": airport_id,
        "name": f"{iata} Field",
        "city": f"{iata} City",
        "country": "Orvessary",
        "iata": iata,
        "latitude": 1.5,
        "longitude": -2.5,
        "timezone": "-6",
        "tz_database_timezone": "Zone/Six",
        "type": "airport",
        "extracted_at": parse_utc(extract_time),
        **changes,
    }


def carrier(
    airline_id: int, iata: str | None, extract_time: str = "2025-01-15", **changes: Any
) -> Record:
    return {
        "airline_id": airline_id,
        "name": f"{iata} Air",
        "iata": iata,
        "country": "Orvessary",
        "active": "Y",
        "extracted_at": parse_utc(extract_time),
        **changes,
    }


AIRPORT_ROWS = (airport(1, "QXH"), airport(2, "QXS", timezone="5.5"))
CARRIER_ROWS = (carrier(1, "Q1"), carrier(2, "X2"))


def format_csv_line(values: Iterable[Any]) -> str:
    """Format values as a CSV line, quoting strings and writing nulls as empty fields."""

    def format_field(value: Any) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, values))


def make_flight_csv(
    flights: Iterable[Record], header: Sequence[str] = tuple(FLIGHT_SCHEMA)
) -> list[str]:
    """Build the lines of a flight CSV. Missing fields get a placeholder containing commas and quotes."""
    placeholder = 'held, "briefly",'
    return [
        format_csv_line(header),
        *(
            format_csv_line(row.get(name.lower(), placeholder) for name in header)
            for row in flights
        ),
    ]


def make_line_records(
    file_id: int, lines: Iterable[str], first_line_no: int = 1
) -> list[Record]:
    file_name = f"unzipped/ontime_{file_id}_2025_3.csv"
    return [
        {
            "file_id": file_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, first_line_no)
    ]


def zipped(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_zip_with_bad_checksum(csv_text: str) -> bytes:
    """Build a ZIP with a valid CSV member followed by a deliberately corrupted member."""
    return zipped({"a.csv": csv_text, "z.txt": "unharmed"}, zipfile.ZIP_STORED).replace(
        b"unharmed", b"tampered"
    )


def make_flights_zip(flights: Iterable[Record]) -> bytes:
    return zipped(
        {"readme.html": HTML_PAGE, "flights.csv": "\n".join(make_flight_csv(flights))}
    )


def archive(
    archive_id: int, month: str, payload: bytes | int, landed: str = "2025-01-01"
) -> Record:
    """Build an archive record for a month such as ``2025-03``. An integer ``payload`` generates that many flights."""
    if isinstance(payload, int):
        payload = make_flights_zip([flight(0, f"{month}-03")] * payload)
    path = f"zipped/flights_{month.replace('-', '_')}_{archive_id}.zip"
    return {
        "archive_id": archive_id,
        "file_path": path,
        "landed_at": parse_utc(landed),
        "payload": payload,
    }


def make_download(
    download_id: int,
    lookup_name: str,
    fetched_at: str,
    payload: bytes | None,
    http_status: int | None = 200,
) -> Record:
    return {
        "download_id": download_id,
        "lookup_name": lookup_name,
        "fetched_at": parse_utc(fetched_at),
        "http_status": http_status,
        "payload": payload,
    }


def request(request_id: int, question: str, sql_text: str | None) -> Record:
    return {
        "request_id": request_id,
        "asked_at": parse_utc("2026-05-01"),
        "question": question,
        "sql_text": sql_text,
    }


def make_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Record]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(INPUT_TABLES[table_name], rows))


def completed(spark: SparkSession, flights: Iterable[Record]) -> DataFrame:
    """Stage bronze flight records and return only the completed flights."""
    return staging.completed(
        staging.stage_flights(make_input_df(spark, "flights_raw", flights))
    )


def models(
    spark: SparkSession,
    flights: Iterable[Record],
    airports: Iterable[Record] = AIRPORT_ROWS,
    carriers: Iterable[Record] = CARRIER_ROWS,
) -> Models:
    tables = {
        "flights_raw": flights,
        "airports_lookup": airports,
        "carriers_lookup": carriers,
    }
    input_dfs = {
        name: make_input_df(spark, name, rows) for name, rows in tables.items()
    }
    return Models(lambda name: input_dfs[name])


def write_input_files(folder: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each given table in ``folder``. Other input tables are created empty if missing."""
    for table_name, column_types in INPUT_TABLES.items():
        path = folder / f"{table_name}.parquet"
        if table_name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(column_types, tables.get(table_name, ())),
                path / f"{len(list(path.iterdir()))}.parquet",
            )
    return str(folder)
