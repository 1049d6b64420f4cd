"""Prompt templates with ``{name}`` placeholders.

``{{`` and ``}}`` are escapes for single braces, and unmatched braces are preserved. Values are
inserted verbatim and are not expanded recursively.
"""

import re
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    regexp_extract_all,
    substring,
    try_element_at,
    when,
)

# Matches an escaped brace, a placeholder, literal text or an unmatched brace.
_TEMPLATE_TOKEN_PATTERN = r"\{\{|\}\}|\{[A-Za-z0-9_]+\}|[^{}]+|[{}]"
_ESCAPED_BRACES = ("{{", "}}")


def _iter_template_parts(template: str, values: Mapping[str, Any]) -> Iterator[Any]:
    for token in re.findall(_TEMPLATE_TOKEN_PATTERN, template):
        if token.startswith("{") and len(token) > 2:
            yield values[token[1:-1]]
        else:
            yield token[0] if token in _ESCAPED_BRACES else token


def render_prompt(template: str, /, **values: Column) -> Column:
    """Render a fixed template from columns. Returns null if any referenced value is null."""
    string_values = {name: value.cast("string") for name, value in values.items()}
    return concat(*map(lit, _iter_template_parts(template, string_values)))


def render_template(template: Column, values: Column) -> Column:
    """Render a per-row template from a map column. Returns null if a referenced value is missing."""

    def render_token(token: Column) -> Column:
        name = substring(token, 2, length(token) - 2)
        return (
            when(token.isin(*_ESCAPED_BRACES), substring(token, 1, 1))
            .when(
                token.startswith("{") & (length(token) > 2),
                try_element_at(values, name),
            )
            .otherwise(token)
        )

    tokens = regexp_extract_all(template, lit(_TEMPLATE_TOKEN_PATTERN), 0)
    return aggregate(
        tokens, lit(""), lambda acc, token: concat(acc, render_token(token))
    )
