"""SQL templates for three predefined questions that need no language model.

A question must match a pattern in full: returning no answer is better than answering a different question.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from blocktime.functions.measures import MEASURES

_MONTHS = "january february march april may june july august september october november december".split()
_NUMBER_WORDS = "one two three four five six seven eight nine ten".split()

_MONTH_PATTERN = f"in ({'|'.join(_MONTHS)})"
_WHICH_CARRIER_PATTERN = (
    "which (?:carrier|airline) had the most (?:delays|delayed flights)"
)
_MOST_DELAYED_PATTERN = f"{_MONTH_PATTERN},? {_WHICH_CARRIER_PATTERN}|{_WHICH_CARRIER_PATTERN} {_MONTH_PATTERN}"
_TOP_N_PATTERN = f"(?:what are the )?top ([0-9]{{1,6}}|{'|'.join(_NUMBER_WORDS)})"
_TOP_ROUTES_PATTERN = (
    f"{_TOP_N_PATTERN} (?:most delayed routes|routes by average arrival delay)"
)
_CARRIER_YEAR_PATTERN = (
    "(?:what was the )?average (?:arrival )?delay for (.+) in ([0-9]{4})"
)

_FROM_FLIGHTS_JOIN_CARRIERS = "FROM fct_flights JOIN dim_carriers USING (carrier_sk)"
_AVG_DELAY_SQL = f"{MEASURES['avg_arr_delay'].sql} AS avg_arr_delay"


def build_template_sql(
    question: str, get_carrier_keys: Callable[[str], Sequence[str]]
) -> str | None:
    """Return the SQL for a predefined question, or None if no template matches.

    ``get_carrier_keys`` looks up current carrier keys by full name. The name must match exactly one carrier.
    """

    def match_question(pattern: str) -> re.Match[str] | None:
        return re.fullmatch(
            pattern, question.strip().removesuffix("?"), re.IGNORECASE | re.ASCII
        )

    if match := match_question(_MOST_DELAYED_PATTERN):
        month = _MONTHS.index((match[1] or match[2]).lower()) + 1
        return (
            f"SELECT carrier_name, {MEASURES['delayed_flights'].sql} AS delayed_flights {_FROM_FLIGHTS_JOIN_CARRIERS} "
            f"WHERE flight_month = {month} GROUP BY ALL ORDER BY delayed_flights DESC, carrier_name LIMIT 1"
        )
    if match := match_question(_TOP_ROUTES_PATTERN):
        top_n = (
            int(match[1])
            if match[1].isdigit()
            else _NUMBER_WORDS.index(match[1].lower()) + 1
        )
        return (
            f"SELECT a.airport_code AS origin, b.airport_code AS dest, {_AVG_DELAY_SQL} FROM fct_flights "
            "JOIN dim_airports a ON origin_airport_sk = a.airport_sk "
            "JOIN dim_airports b ON dest_airport_sk = b.airport_sk "
            f"WHERE arr_delay IS NOT NULL GROUP BY ALL ORDER BY avg_arr_delay DESC, origin, dest LIMIT {top_n}"
        )
    if (match := match_question(_CARRIER_YEAR_PATTERN)) and len(
        keys := get_carrier_keys(match[1])
    ) == 1:
        return f"SELECT {_AVG_DELAY_SQL} FROM fct_flights WHERE carrier_sk = '{keys[0]}' AND flight_year = {match[2]}"
    return None
