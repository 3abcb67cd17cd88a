"""Tests for lossless bit packing of flight columns in the window feature shuffles."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest

from blocktime.functions.frames import create_local_df
from blocktime.functions.packing import BitPackingLayout
from blocktime.operators import features
from blocktime.plans.runs import StageFailedError
from blocktime.queries import catalog
from blocktime.session import MIN_SLICE_ROWS
from tests.conditions import SimulatedShutdown, create_isolated_session
from tests.made_up import AIRPORT_ROWS, CARRIER_ROWS, write_input_files, flight

BUILD_QUERIES = [
    "build_warehouse",
    "enrich_flights",
    "monthly_refresh",
    "refresh_features_incrementally",
    "ml_training_features",
    "build_fact",
]
PACKABLE_VALUES = {
    "flag boolean": [True, False, None],
    "number int": [-(2**31), 2**31 - 1, None],
    "record bigint": [2**48, -(2**48), 0],
    "day date": [date(1600, 1, 1), date.max, None],
    "minutes double": [-14.0, 0.0, 112.0],
    "unknown double": [None, None, None],
}
UNPACKABLE_VALUES = {
    "fraction double": [1.0, 0.5, None],
    "signed_zero double": [0.0, -0.0, 1.0],
    "no_number double": [1.0, float("nan"), 2.0],
    "endless double": [float("-inf"), 1.0, 2.0],
    "huge bigint": [-(2**63), 2**63 - 1, None],
}


def test_packs_only_columns_that_round_trip_losslessly(spark):
    columns = PACKABLE_VALUES | UNPACKABLE_VALUES
    df = create_local_df(spark, zip(*columns.values(), strict=True), ", ".join(columns))
    layout = BitPackingLayout.of(df, df.agg(*BitPackingLayout.ranges(df)).first())
    packed_df = df.withColumns(layout.words()).drop(*layout.columns())
    assert list(layout.columns()) == df.columns[: len(PACKABLE_VALUES)]
    assert len(layout.words()) == 2
    assert repr(
        packed_df.withColumns(layout.columns()).select(df.columns).collect()
    ) == repr(df.collect())


@pytest.mark.parametrize("name", BUILD_QUERIES)
def test_four_shuffles_contain_only_strings_packed_words_and_features(
    spark, tmp_path, capsys, name
):
    original_with_window_features = features.with_window_features

    def explain_and_abort(*args, **kwargs):
        original_with_window_features(*args, **kwargs).explain("formatted")
        raise SimulatedShutdown(name)

    flights = [
        flight(i, tail_number=f"Z{i}", origin=f"Q{i}", reporting_airline=f"X{i}")
        for i in range(40)
    ]
    folder = write_input_files(
        tmp_path,
        flights_raw=flights,
        airports_lookup=AIRPORT_ROWS,
        carriers_lookup=CARRIER_ROWS,
    )
    with mock.patch.object(
        features, "with_window_features", explain_and_abort
    ), pytest.raises((SimulatedShutdown, StageFailedError)):
        catalog()[name](create_isolated_session(spark, {MIN_SLICE_ROWS: 4}), folder)

    shuffles = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    shuffled_columns = {
        column
        for column in re.findall(r"(\w+)#", " ".join(shuffles))
        if not column.startswith("_word_")
    }
    string_columns = {
        "carrier_code",
        "tail_number",
        "origin",
        "dest",
        "cancellation_code",
    }
    assert len(shuffles) == 4
    assert shuffled_columns <= {
        *string_columns,
        *features.WINDOW_FEATURES,
        "dep_hour",
        "needed_until",
        "_slice",
    }
