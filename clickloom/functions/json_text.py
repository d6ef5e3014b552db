"""Strict JSON object parsing that preserves numeric literals.

Spark's parser accepts trailing content, rounds numbers, and rejects very long or deeply nested values. It is
therefore used only as a fast path for small, flat objects of strings, validated by a regular expression.
All other input falls back to a Python scanner that has no size or depth limits and keeps numbers verbatim.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_PAIR = f"{_STRING}{_SPACE}:{_SPACE}{_STRING}{_SPACE}"
_FLAT_OBJECT = rf"\A{_SPACE}\{{{_SPACE}(?:{_PAIR}(?:,{_SPACE}{_PAIR})*+)?\}}{_SPACE}\z"
_TOKEN = re.compile(rf"(?P<string>{_STRING})|(?P<literal>{_LITERAL})|[^ \t\n\r]")
# Spark's parser rejects keys longer than this.
_MAX_FAST_PATH_BYTES = 50_000

_PARSED_SCHEMA = "kind string, members array<struct<text: string, is_string: boolean>>"
_MEMBER_TYPE = pa.struct([("text", pa.string()), ("is_string", pa.bool_())])


def parse_members(text: Column, keys: Sequence[str]) -> Column:
    """Parse JSON into a struct of ``kind`` (``object``, ``other``, or null for invalid JSON) and ``members``.

    Objects have one member per requested key, null if the key is missing. A member's ``text`` is the unescaped
    string (``is_string``), null for JSON null, or compact JSON otherwise. Keys are case-sensitive, and duplicate keys
    resolve to the last value. The input must be valid UTF-8 or null.
    """

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse_json_fallback(json_strings: pa.Array) -> pa.Array:
        rows = [
            None if json_string is None else _scan(json_string, keys)
            for json_string in json_strings.to_pylist()
        ]
        return pa.array(
            rows,
            pa.struct([("kind", pa.string()), ("members", pa.list_(_MEMBER_TYPE))]),
        )

    def build_parsed_struct(fields: Column) -> Column:
        string_members = [
            F.struct(fields[key].alias("text"), F.lit(True).alias("is_string"))
            for key in keys
        ]
        members = F.array(
            *(F.when(member["text"].isNotNull(), member) for member in string_members)
        )
        return F.struct(F.lit("object").alias("kind"), members.alias("members"))

    use_fast_path = (F.octet_length(text) <= _MAX_FAST_PATH_BYTES) & text.rlike(
        _FLAT_OBJECT
    )
    fields = F.from_json(
        text, StructType([StructField(key, StringType()) for key in keys])
    )
    # Pass null to the Python UDF for rows handled by the fast path.
    fallback_result = parse_json_fallback(F.when(~use_fast_path, text))
    return F.when(
        use_fast_path, F.transform(F.array(fields), build_parsed_struct)[0]
    ).otherwise(fallback_result)


def _scan(text: str, keys: Sequence[str]) -> dict[str, object]:
    tokens_by_key: dict[str, list[str]] = {}
    value_tokens: list[str] = []
    try:
        for token, depth, is_key in _tokenize(text):
            if depth == 1 and is_key:
                value_tokens = tokens_by_key[json.loads(token)] = []
            elif depth > 1 or (depth == 1 and token not in ",:"):
                value_tokens.append(token)
    except ValueError:
        return {"kind": None}
    if not text.lstrip().startswith("{"):
        return {"kind": "other"}
    return {
        "kind": "object",
        "members": [
            _build_member(tokens_by_key[key]) if key in tokens_by_key else None
            for key in keys
        ],
    }


def _build_member(tokens: list[str]) -> dict[str, object]:
    is_string = tokens[0].startswith('"')
    normalized_tokens = (
        json.dumps(json.loads(token), ensure_ascii=False) if token[0] == '"' else token
        for token in tokens
    )
    text = json.loads(tokens[0]) if is_string else "".join(normalized_tokens)
    # Unpaired surrogates cannot be encoded as UTF-8; replace them with a question mark, as Spark does.
    return {
        "text": None if tokens == ["null"] else text.encode(errors="replace").decode(),
        "is_string": is_string,
    }


def _tokenize(text: str) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(token, depth, is_key)`` tuples. Raise ValueError unless the text is exactly one JSON value."""
    value_start_tokens = {"string", "literal", "[", "{"}
    bracket_stack: list[str] = []
    expected, is_key = value_start_tokens, False
    for match in _TOKEN.finditer(text):
        token = match[0]
        if (match.lastgroup or token) not in expected:
            raise ValueError(f"Unexpected text at {match.start()}.")
        if token in ("]", "}"):
            bracket_stack.pop()
            is_key = False
        yield token, len(bracket_stack), is_key
        if token in ("[", "{"):
            bracket_stack.append("]" if token == "[" else "}")
        if token in ("[", "{", ",", ":"):
            is_key = token != ":" and bracket_stack[-1] == "}"
            expected = ({"string"} if is_key else value_start_tokens) | (
                {bracket_stack[-1]} if token in "[{" else set()
            )
        else:
            expected = (
                {":"}
                if is_key
                else {",", bracket_stack[-1]} if bracket_stack else set()
            )
            is_key = False
    if expected:
        raise ValueError("The text ends too early.")
