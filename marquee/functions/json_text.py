"""Changing JSON texts in place, so that all they don't name stays as it was, numbers to the last digit."""

from __future__ import annotations

import json
import re

# A string, a sign of structure, or a number or word.
_TOKENS = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\]:,]|[^\s"{}\[\]:,]+', re.DOTALL)
_DEPTH = {"{": 1, "[": 1, "}": -1, "]": -1}


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def is_object(text: str) -> bool:
    """Whether ``text`` is one JSON object, with white space around it at most."""
    try:
        # Numbers are kept as texts: they may have any number of digits.
        return isinstance(json.loads(text, parse_int=str, parse_float=str, parse_constant=_refuse), dict)
    except (ValueError, RecursionError):
        return False


def replace_members(text: str, name: str, new: str) -> tuple[str, int]:
    """The JSON ``text`` with ``new``, a JSON value, for each member called ``name`` at any depth, and their number.

    Members within a replaced value go with it. A name counts as what it says, however it is escaped. The rest of the text isn't touched.
    """
    tokens = list(_TOKENS.finditer(text))
    kept, copied, replaced, k = [], 0, 0, 0
    while k < len(tokens):
        token = tokens[k].group()
        if token[0] == '"' and k + 1 < len(tokens) and tokens[k + 1].group() == ":" and json.loads(token) == name:
            k += 2
            kept += [text[copied:tokens[k].start()], new]
            depth = _DEPTH.get(tokens[k].group(), 0)
            while depth:
                k += 1
                depth += _DEPTH.get(tokens[k].group(), 0)
            copied, replaced = tokens[k].end(), replaced + 1
        k += 1
    return "".join([*kept, text[copied:]]), replaced
