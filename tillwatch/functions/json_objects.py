"""Strict, session-independent JSON object parsing and serialization using Spark's built-in functions.

By default ``from_json`` ignores trailing text, unwraps arrays, reformats numbers and cannot distinguish
``"52"`` from ``52`` or a missing field from a null one. Validation depends on all of these, so each input is
parsed inside a wrapper object with two fields. A flat object whose fields have the expected types (the common
case) goes into the *plain* field and is parsed directly into columns. Anything else goes into the *strict* field,
where every scalar is first converted to a tagged string to preserve its JSON type and original formatting.
"""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.evaluation import pushdown_barrier
from tillwatch.functions.money import is_finite

# JSON field types that callers distinguish.
STRING = "string"
NULL = "null"
OTHER = "other"

# Used in wrapper field names and scalar tags. It is random, so no input can escape the wrapper or forge a tag.
_WRAPPER_ID = f"f{secrets.token_hex(6)}"
_TAG = f"<{_WRAPPER_ID}>"
_PLAIN, _STRICT, _END, _FAULT = (
    f"{_WRAPPER_ID}_{part}" for part in ("plain", "strict", "end", "fault")
)
_MAX_LENGTH = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAULT,
    "maxNumLen": _MAX_LENGTH,
    "maxStringLen": _MAX_LENGTH,
}

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_BARE_SCALAR = (
    r"-?(?:(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+|Infinity)|NaN|true|false|null"
)
_DECIMAL_STRING = r"\A-?\d+(\.\d+)?\z"


def extract_json_fields(
    df: DataFrame,
    text: Column,
    *,
    strings: Sequence[str] = (),
    amounts: Sequence[str] = (),
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each requested field of the JSON object in ``text``, which may be binary.

    ``strings`` are null unless they are JSON strings. ``amounts`` are doubles, and null unless they
    are numbers or decimal strings like ``"12.50"``. ``as_text`` fields accept any type: non-string
    values are returned as compact JSON, with numbers in their original format. The ``kinds`` struct
    holds the type of each string and amount field (null if missing), and ``is_object`` indicates
    whether the input was exactly one JSON object in valid UTF-8.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are numbers. For duplicate keys, the last value is used.
    """
    wrapper = _JsonWrapper(strings, amounts, as_text)
    # Build the wrapper in a separate projection, because the arguments of from_json do not use codegen.
    parsed_df = (
        df.withColumn(
            _WRAPPER_ID, pushdown_barrier(wrapper.around(text.cast("string")))
        )
        .withColumn(
            _WRAPPER_ID, F.from_json(_WRAPPER_ID, wrapper.schema(), _PARSER_OPTIONS)
        )
        .withColumn(_WRAPPER_ID, pushdown_barrier(wrapper.members(F.col(_WRAPPER_ID))))
    )
    return parsed_df.select(
        *df.columns,
        f"{_WRAPPER_ID}.*",
        F.col(_WRAPPER_ID).isNotNull().alias("is_object"),
    )


def json_field_type(name: str) -> Column:
    """Return the type of a field parsed by ``extract_json_fields``, or null if it was missing."""
    return F.col("kinds")[name]


def to_json_object(*fields: Column | str, number: str) -> Column:
    """Serialize ``fields`` as a JSON object, leaving the ``number`` field unquoted even if it is NaN or infinite."""
    text = F.to_json(F.struct(*fields))
    unquoted = F.regexp_replace(text, f'([{{,]"{number}":)"(NaN|-?Infinity)"', "$1$2")
    return F.when(is_finite(number), text).otherwise(unquoted)


@dataclass(frozen=True)
class _JsonWrapper:
    """Wraps objects with the given fields as ``{"plain": <text>}`` or ``{"strict": [<text>, {"end": true}]}``."""

    strings: Sequence[str]
    amounts: Sequence[str]
    as_text: Sequence[str]

    def around(self, text: Column) -> Column:
        """Wrap ``text`` in the plain or strict field, or return null if it is not valid UTF-8."""
        plain = F.concat(F.lit(f'{{"{_PLAIN}":'), text, F.lit("}"))
        strict = F.concat(
            F.lit(f'{{"{_STRICT}":['),
            _tag_scalars(text),
            F.lit(f',{{"{_END}":true}}]}}'),
        )
        return F.when(
            F.is_valid_utf8(text),
            F.when(text.rlike(self._plain_pattern()), plain).otherwise(strict),
        )

    def schema(self) -> str:
        """Return the wrapper's DDL schema for ``from_json``."""
        types = dict.fromkeys((*self.strings, *self.as_text), "string") | dict.fromkeys(
            self.amounts, "double"
        )
        plain = ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())
        strict = ", ".join(f"`{_TAG}{name}` string" for name in types)
        return f"{_PLAIN} struct<{plain}>, {_STRICT} array<struct<{strict}, {_END} boolean>>, {_FAULT} string"

    def members(self, parsed: Column) -> Column:
        """Return the fields and their ``kinds`` from a parsed wrapper, or null unless it held exactly one object."""
        plain = parsed[_PLAIN]
        strict = F.get(parsed[_STRICT], 0)
        # The end marker is the second element only if the input was a single value.
        is_single = F.get(parsed[_STRICT], 1)[_END] & strict.isNotNull()
        fields = F.when(plain.isNotNull(), self._from_plain(plain)).when(
            is_single, self._from_strict(strict)
        )
        return F.when(parsed[_FAULT].isNull(), fields)

    def _plain_pattern(self) -> str:
        """Build a regex for flat objects of strings and numbers whose requested fields have the expected types."""

        def key_pattern_excluding(*names: str) -> str:
            return rf'"(?!(?:{"|".join(names)})")\w++": ?'

        string = f'{key_pattern_excluding(*self.amounts)}"{_STRING_BODY}"'
        number = rf"{key_pattern_excluding(*self.strings, *self.as_text)}[-+.\deE]++"
        return rf"\A\{{(?:(?:{string}|{number}),? ?)*+\}}\z"

    def _from_plain(self, fields: Column) -> Column:
        expected = dict.fromkeys(self.strings, STRING) | dict.fromkeys(
            self.amounts, OTHER
        )
        values = {name: fields[name] for name in (*expected, *self.as_text)}
        types = {
            name: F.when(values[name].isNotNull(), json_type)
            for name, json_type in expected.items()
        }
        return _struct(values | {"kinds": _struct(types)})

    def _from_strict(self, fields: Column) -> Column:
        converters = (
            (self.strings, _as_string),
            (self.amounts, _as_amount),
            (self.as_text, _as_text),
        )
        values = {
            name: convert(fields[_TAG + name])
            for names, convert in converters
            for name in names
        }
        types = {
            name: _value_type(fields[_TAG + name])
            for name in (*self.strings, *self.amounts)
        }
        return _struct(values | {"kinds": _struct(types)})


def _tag_scalars(text: Column) -> Column:
    """Prefix each string with the tag, and convert every other scalar to a string suffixed with the tag.

    Invalid scalars and unquoted keys are left unchanged for the parser to reject.
    """
    return F.regexp_replace(
        text, rf'"({_STRING_BODY})"|(?<!\w)({_BARE_SCALAR})(?!\s*+:)', f'"$2{_TAG}$1"'
    )


def _value_type(member: Column) -> Column:
    is_null = member == f"null{_TAG}"
    return (
        F.when(member.startswith(_TAG), STRING)
        .when(is_null, NULL)
        .when(~is_null, OTHER)
    )


def _as_string(member: Column) -> Column:
    return F.when(member.startswith(_TAG), _strip_tags(member))


def _as_amount(member: Column) -> Column:
    text = _strip_tags(member)
    return F.when(
        ~member.startswith(_TAG) | text.rlike(_DECIMAL_STRING), text.try_cast("double")
    )


def _as_text(member: Column) -> Column:
    return F.when(
        member != f"null{_TAG}",
        _strip_tags(F.regexp_replace(member, rf'"([-+.\w]++){_TAG}"', "$1")),
    )


def _strip_tags(text: Column) -> Column:
    return F.replace(text, F.lit(_TAG))


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
