"""License families, their restriction scores, and SPDX expression evaluation."""

from __future__ import annotations

import re
from dataclasses import dataclass

# How much each license family restricts reuse, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    "unknown": 0.9,
    "reserved": 1.0,
}

# Maps SPDX identifier prefixes to license families. The longest matching prefix is used.
_FAMILIES = {family: family for family in RESTRICTION_SCORES} | {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "bsd",
}

# A license exception grants additional permissions, so it lowers the restriction score by this amount.
_EXCEPTION_DISCOUNT = 0.1
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")


@dataclass(frozen=True)
class LicenseTerms:
    """The license families in an expression and the restriction score of its most permissive option."""

    families: frozenset[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase SPDX identifier such as ``gpl-2.0-or-later``, or ``unknown``."""
    matching_prefixes = [
        prefix
        for prefix in _FAMILIES
        if f"{identifier.rstrip('+.')}-".startswith(f"{prefix}-")
    ]
    return _FAMILIES[max(matching_prefixes, key=len, default="unknown")]


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix with the shunting-yard algorithm. WITH binds tightest, then AND, then OR.

    Raises ``ValueError`` if the expression is malformed.
    """
    output, operators, expects_operand = [], [], True
    for token in _TOKEN_PATTERN.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"{token!r} is out of place")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operators
                and operators[-1] != "("
                and _PRECEDENCE[operators[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                raise ValueError("a bracket is closed that was never opened")
    if expects_operand or "(" in operators:
        raise ValueError("the expression is unfinished")
    return output + operators[::-1]


def evaluate_spdx_expression(expression: str) -> LicenseTerms:
    """Return the license families and restriction score of an SPDX expression.

    OR takes the lower score, AND takes the higher, and WITH discounts the score of a single license. Raises
    ``ValueError`` if the expression is malformed.
    """

    def to_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        family = get_license_family(operand)
        return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])

    stack: list[str | LicenseTerms] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            left = to_terms(left)
            right = to_terms(right)
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.families | right.families,
                    combine(left.restriction, right.restriction),
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            base_terms = to_terms(left)
            stack.append(
                LicenseTerms(
                    base_terms.families,
                    round(max(0.0, base_terms.restriction - _EXCEPTION_DISCOUNT), 2),
                )
            )
        else:
            raise ValueError("WITH must stand between one licence and one exception")
    return to_terms(stack.pop())
