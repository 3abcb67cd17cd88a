"""Translate a natural-language question into validated SQL, run it and summarize the result."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from blocktime.agent.gold import FAILED, MAX_ROWS, OK, REFUSED, Gold, QueryResult
from blocktime.agent.phrases import build_template_sql

log = logging.getLogger(__name__)

# Any callable that maps a prompt to a completion, such as a hosted model client.
LanguageModel = Callable[[str], str]

DECLINED = "declined"

_MAX_SUMMARY_ROWS = 3
_MAX_PROMPT_ROWS = 10


@dataclass(frozen=True)
class Answer:
    """The statement attempted for a question, with its ``source``, query result and text summary."""

    statement: str | None
    source: str | None
    outcome: QueryResult
    summary: str


def answer(
    sandbox: Gold,
    question: str,
    model: LanguageModel | None = None,
    suggestion: str | None = None,
) -> Answer:
    """Find a statement for a question, run it if it is a query, and summarize the result.

    Candidates are tried in order until one succeeds: SQL from the ``model``, the stored ``suggestion``,
    then a predefined template. If all fail, the first failure is reported. If there are no candidates,
    the question is declined. A failed model call is treated as if no model were provided.
    """
    first_failure = None
    for source, statement in _generate_candidate_statements(
        sandbox, question, model, suggestion
    ):
        if not statement:
            continue
        result = sandbox.attempt(statement, screened=False)
        if result.status == OK:
            prompt = f"Answer '{question}' in a few sentences, from this alone. {summarize(result, _MAX_PROMPT_ROWS)}"
            return Answer(
                statement,
                source,
                result,
                _try_call_model(model, prompt) or summarize(result),
            )
        first_failure = first_failure or Answer(
            statement, source, result, summarize(result)
        )
    return first_failure or Answer(
        None,
        None,
        QueryResult(DECLINED),
        "No statement is known for this question, so none was run.",
    )


def _generate_candidate_statements(
    sandbox: Gold, question: str, model: LanguageModel | None, suggestion: str | None
) -> Iterator[tuple[str, str | None]]:
    prompt = f"Tables:\n{sandbox.description}\n\nReply with nothing but one Spark SQL SELECT that answers: {question}"
    yield "model", _strip_code_fence(_try_call_model(model, prompt))
    yield "stored", _strip_code_fence(suggestion)
    yield "standing", build_template_sql(question, sandbox.carrier_keys)


def summarize(result: QueryResult, max_rows: int = _MAX_SUMMARY_ROWS) -> str:
    """Summarize a query result in a sentence or two, including up to ``max_rows`` rows."""
    if result.status == REFUSED:
        return "There is no permitted statement for this question, so nothing was run."
    if result.status == FAILED:
        return f"The gold tables could not answer this: {result.error}"
    count = len(result.rows)
    preview = "; ".join(
        ", ".join(
            f"{name} {_format_value(value)}"
            for name, value in zip(result.columns, row, strict=True)
        )
        for row in result.rows[:max_rows]
    )
    if count <= 1:
        return f"The result is {preview}." if count else "Nothing matches."
    return f"There are {'at least ' * (count == MAX_ROWS)}{count} rows{', starting with' * (count > max_rows)}: {preview}."


def _try_call_model(model: LanguageModel | None, prompt: str) -> str | None:
    """Call the model if provided. Return None on error, so a timeout or refusal does not abort the whole batch."""
    try:
        return model(prompt) if model else None
    except Exception:
        log.exception("The language model gave no reply")
        return None


def _format_value(value: str | None) -> str:
    if value is None:
        return "unknown"
    return (
        f"{float(value):.3f}" if re.fullmatch(r"-?[0-9]+\.[0-9]{4,}", value) else value
    )


def _strip_code_fence(text: str | None) -> str | None:
    """Strip the Markdown code fence that models often add, even when told not to."""
    return text and re.sub(r"\A```(?:sql)?|```\Z", "", text.strip()).strip()
