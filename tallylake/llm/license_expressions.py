"""SPDX licence expressions, such as `(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND BSD-3-Clause`."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNKNOWN_RESTRICTIVENESS = 0.7
# Restrictiveness of each licence family, from 0 to 1. Labels are matched by longest prefix.
RESTRICTIVENESS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 0.0),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "apache", "bsl"], 0.1),
    "cc-by": 0.2,
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa"], 0.6),
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.9),
    "all-rights-reserved": 1.0,
}
# An exception waives some obligations, which caps a licence's restrictiveness at that of weak copyleft.
_WITH_EXCEPTION = 0.4
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The licences named in an expression, and the restrictiveness of its most permissive option."""

    labels: frozenset[str]
    restrictiveness: float


def normalize_spdx_id(identifier: str) -> str:
    """Lower-case an SPDX identifier and strip a trailing `+`, `-only` or `-or-later`, then a trailing `.0`."""
    return re.sub(r"(\+|-only|-or-later)$", "", identifier.lower()).removesuffix(".0")


def restrictiveness(label: str) -> float:
    """Return a licence's restrictiveness from 0 to 1, or `UNKNOWN_RESTRICTIVENESS` if its family is unknown."""
    families = [
        family for family in RESTRICTIVENESS if f"{label}-".startswith(f"{family}-")
    ]
    return (
        RESTRICTIVENESS[max(families, key=len)] if families else UNKNOWN_RESTRICTIVENESS
    )


def tokenize_expression(text: bytes) -> Iterator[str]:
    """Yield the lower-cased tokens of the leading expression, stopping at the end of the line or at trailing prose."""
    pos, is_complete, depth = 0, False, 0
    while match := _TOKEN.match(text, pos):
        token = match[1].decode().lower()
        pos = match.end()
        if is_complete and token not in _PRECEDENCE and not (token == ")" and depth):
            return
        depth += (token == "(") - (token == ")")
        is_complete = token != "(" and token not in _PRECEDENCE
        yield token


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm. Raises ValueError on invalid syntax."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in ["(", *tokens, ")"]:
        if expects_operand == (token == ")" or token in _PRECEDENCE) or (
            output and not operator_stack
        ):
            raise ValueError(f"Unexpected {token!r} in a licence expression")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while operator_stack[-1] != "(" and _PRECEDENCE[
                operator_stack[-1]
            ] >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
    if operator_stack:
        raise ValueError("A licence expression leaves a bracket open")
    return output


def evaluate(tokens: Sequence[str]) -> LicenseTerms:
    """Evaluate an expression: `or` takes the lower restrictiveness, `and` the higher, and `with` applies an exception."""
    postfix = to_postfix(tokens)
    labels, stack = set(), []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if token in _PRECEDENCE:
                raise ValueError("WITH must be followed by the name of an exception")
        elif token == "with":
            stack.append(
                min(stack.pop(), _WITH_EXCEPTION)
                if stack[-1] < UNKNOWN_RESTRICTIVENESS
                else stack.pop()
            )
        elif token in _PRECEDENCE:
            stack.append((min if token == "or" else max)(stack.pop(), stack.pop()))
        else:
            labels.add(normalize_spdx_id(token))
            stack.append(restrictiveness(normalize_spdx_id(token)))
    return LicenseTerms(frozenset(labels), stack.pop())
