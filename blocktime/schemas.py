"""Explicit input schemas. Using them avoids a schema inference pass and prevents type drift."""

from __future__ import annotations

from collections.abc import Mapping

from blocktime.functions.frames import quoted

# Flight record fields used by the warehouse, with their source column names.
FLIGHT_SCHEMA = {
    "year": "int",
    "quarter": "int",
    "month": "int",
    "dayofmonth": "int",
    "dayofweek": "int",
    "flightdate": "date",
    "reporting_airline": "string",
    "tail_number": "string",
    "flight_number_reporting_airline": "int",
    "origin": "string",
    "dest": "string",
    "crsdeptime": "int",
    "deptime": "int",
    "depdelay": "double",
    "crsarrtime": "int",
    "arrtime": "int",
    "arrdelay": "double",
    "cancelled": "double",
    "cancellationcode": "string",
    "diverted": "double",
    "crselapsedtime": "double",
    "actualelapsedtime": "double",
    "airtime": "double",
    "distance": "double",
    "carrierdelay": "double",
    "weatherdelay": "double",
    "nasdelay": "double",
    "securitydelay": "double",
    "lateaircraftdelay": "double",
}

# The fields of the two headerless lookup files, in file order.
AIRPORT_SCHEMA = {
    "airport_id": "bigint",
    "name": "string",
    "city": "string",
    "country": "string",
    "iata": "string",
    "icao": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude": "int",
    "timezone": "string",
    "dst": "string",
    "tz_database_timezone": "string",
    "type": "string",
    "source": "string",
}
CARRIER_SCHEMA = {
    "airline_id": "bigint",
    "name": "string",
    "alias": "string",
    "iata": "string",
    "icao": "string",
    "callsign": "string",
    "country": "string",
    "active": "string",
}

INPUT_TABLES = {
    "flights_raw": {"flight_id": "bigint", **FLIGHT_SCHEMA, "loaded_at": "timestamp"},
    "airports_lookup": {**AIRPORT_SCHEMA, "extracted_at": "timestamp"},
    "carriers_lookup": {**CARRIER_SCHEMA, "extracted_at": "timestamp"},
    "flight_archives": {
        "archive_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp",
        "payload": "binary",
    },
    "flight_csv_lines": {
        "file_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "lookup_downloads": {
        "download_id": "bigint",
        "lookup_name": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "payload": "binary",
    },
    "agent_requests": {
        "request_id": "bigint",
        "asked_at": "timestamp",
        "question": "string",
        "sql_text": "string",
    },
    "agent_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp",
        "question": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
