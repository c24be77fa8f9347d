"""Parse JSON values while preserving their type and original text.

With a string schema, `from_json` coerces every value to text: an object is indistinguishable from a
string containing braces, and `1.50` becomes `1.5`. Tagging scalars first avoids both problems. It
rewrites the string `"abc"` as `":abc"` and the literal `1.50` as `"1.50:"`, so the first character
of each parsed value identifies its type. Malformed documents remain malformed.

These functions take and return SQL expression strings. A decoder consists of several hundred
operations, each of which would require a JVM call with the Column API.
"""

from collections.abc import Iterable, Mapping

# Options that restrict Spark's parser to standard JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false"
_UP_TO_SCALAR = rf'(?:[^":]++|"{_STRING_BODY}"|:(?=\s*+[n\[{{]))*+:\s*+'
_NEXT_SCALAR = rf'\G({_UP_TO_SCALAR})(?:"({_STRING_BODY})"|({_LITERAL}))'

_PLAIN_OBJECT = r'\A\{(?:"[^"\\]*"[ :,0-9nul]*)*+\}'


def is_simple_json(document: str) -> str:
    """Check whether a document contains only escape-free strings, unsigned integers and nulls.

    This is the common case. `from_json` returns such values verbatim, so they need no tagging.
    """
    return f"{document} RLIKE r'{_PLAIN_OBJECT}'"


def tag_scalars(document: str) -> str:
    """Tag every string, number and boolean field value in the document."""
    return f"""regexp_replace({document}, r'{_NEXT_SCALAR}', '$1"$3:$2"')"""


def parse_fields(document: str, fields: Mapping[str, str]) -> str:
    """Parse the document's leading JSON object into a struct with the given field names and types.

    The result is null if there is no such object or a value does not match its type.
    """
    schema = (
        "".join(f"{name} {dtype}, " for name, dtype in fields.items())
        + "_corrupt string"
    )
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt"}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    parsed = f"from_json({document}, '{schema}', map({options_sql}))"
    return f"get(filter(array({parsed}), parsed -> parsed._corrupt IS NULL), 0)"


def parse_tagged_fields(document: str, field_names: Iterable[str]) -> str:
    """Parse fields into a struct of tagged values, or null if there is no leading JSON object."""
    fields = parse_fields(tag_scalars(document), dict.fromkeys(field_names, "string"))
    # Most malformed documents are truncated. Skip them to avoid a parser exception per row.
    return f"if(contains({document}, '}}'), {fields}, NULL)"


def untag_scalar(value: str) -> str:
    """Strip the tag from a string, number or boolean and return its text."""
    return f"if(startswith({value}, ':'), substr({value}, 2), substring_index({value}, ':', 1))"


def tagged_to_int(value: str) -> str:
    """Cast a tagged number (truncated) or integer string to a 32-bit int, or null on overflow."""
    # Apply exponents by shifting the decimal point as text: a double rounds 0.99999999999999999 up.
    number = f"substring_index({value}, ':', 1)"
    digits = f"regexp_replace({number}, '[-.]|[eE].*', '')"
    num_int_digits = rf"length(regexp_substr({number}, r'\d+'))"
    exponent = f"try_cast(regexp_extract({number}, '[eE](.*)') AS double)"
    decimal_pos = (
        f"int(greatest(0, least({num_int_digits} + {exponent}, length({number}) + 10)))"
    )
    sign = f"if(startswith({number}, '-'), '-0', '0')"
    return rf"""
        CASE
            WHEN {value} RLIKE r'\A:[+-]?\d+\z' THEN try_cast(substr({value}, 2) AS int)
            WHEN {value} RLIKE r'\A[-\d.]+[eE]'
                THEN try_cast({sign} || rpad({digits}, {decimal_pos}, '0') AS int)
            WHEN {value} RLIKE r'\A[-\d]' THEN try_cast(substring_index({number}, '.', 1) AS int)
        END"""


def is_container(value: str) -> str:
    """Check whether a value from a tagged document is an object or an array."""
    return f"left({value}, 1) IN ('{{', '[')"


def json_type(value: str) -> str:
    """Return the JSON type name of a tagged value."""
    return f"""
        CASE coalesce(left({value}, 1), 'n')
            WHEN ':' THEN 'string' WHEN 'n' THEN 'null'
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            ELSE 'number'
        END"""
