"""Lenient readers for loosely typed JSON fields and dump text.

API payloads and dump files carry numbers as JSON integers, fractions, booleans, numeric
strings or junk. The loaders accept all of them with fixed rules instead of failing a batch:

* **int rule** - a JSON integer as is; a fraction truncated toward zero; true/false as 1/0;
  a string of digits with an optional sign as its value; anything else, null or absent: 0.
* **number rule** - a JSON number, or a string holding a finite decimal number (white space
  allowed), as its exact value; true/false as 1/0; anything else: 0.

A value that can be read but is too large for its type is never taken for 0: an integer becomes NULL, a
number one beyond all column limits, so that the load's checks refuse the row.

Everything here is a native column expression over ``VariantType`` or strings, so it runs
inside whole-stage code generation with no Python on the executors. Amounts stay exact:
they are carried as decimal text and cast once, rounding half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmart.config import BASE_UNIT_EXPONENT, CHAIN_TIME_FORMAT

# A finite decimal number as text: optional sign, digits with an optional fraction, optional
# exponent. NaN and infinity do not match.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer as text: digits with an optional sign.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def trim_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and carriage returns included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def field(record: Column, key: str) -> Column:
    """The value under ``key`` of a JSON object as a variant; SQL NULL when the key is absent.

    A key present with JSON ``null`` gives a variant null, which is not SQL NULL, so
    "absent" and "null" stay distinguishable.
    """
    return F.variant_get(record, f"$.{key}", "variant")


def json_kind(value: Column) -> Column:
    """The JSON type of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>..."""
    return F.schema_of_variant(value)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _is_integer_like(kind: Column, text: Column) -> Column:
    """A number, a boolean, or a string of plain digits: "3.7" or "1e3" as text are not integers."""
    return _is_number_kind(kind) | (kind == "BOOLEAN") | ((kind == "STRING") & text.rlike(INTEGER_TEXT_PATTERN))


def variant_text(value: Column) -> Column:
    """Scalar text of a variant: a string's characters, a number's digits, true/false."""
    return F.try_variant_get(value, "$", "string")


def lenient_int(value: Column, type_name: str = "bigint") -> Column:
    """Int rule over a variant field: integers, truncated fractions, booleans, digit strings."""
    kind = json_kind(value)
    text = trim_space(variant_text(value))
    return F.when(_is_integer_like(kind, text), F.try_variant_get(value, "$", type_name)).otherwise(F.lit(0).cast(type_name))


def field_parts(record: Column, key: str, with_int: bool = False, int_type: str = "bigint") -> list[Column]:
    """Columns ``<key>__kind``, ``<key>__text`` (and ``<key>__int``) of one record field.

    Extracting each field once into plain columns, and applying the rules in a second
    projection, keeps generated code small: the rules reference these columns instead of
    re-navigating the variant for every sub-expression.
    """
    v = field(record, key)
    parts = [json_kind(v).alias(f"{key}__kind"), variant_text(v).alias(f"{key}__text")]
    if with_int:
        parts.append(F.try_variant_get(v, "$", int_type).alias(f"{key}__int"))
    return parts


def part_absent(key: str) -> Column:
    """The key was absent from the record (a JSON null is present, of kind VOID)."""
    return F.col(f"{key}__kind").isNull()


def part_present(key: str) -> Column:
    """The key holds a non-null JSON value."""
    return F.col(f"{key}__kind").isNotNull() & (F.col(f"{key}__kind") != "VOID")


def part_text(key: str) -> Column:
    return F.col(f"{key}__text")


def part_number_text(key: str) -> Column:
    """Exact decimal text of the field under the number rule, or NULL where the rule gives 0."""
    kind, text = F.col(f"{key}__kind"), F.col(f"{key}__text")
    stripped = trim_space(text)
    return (
        F.when(_is_number_kind(kind), text)
        .when((kind == "STRING") & stripped.rlike(NUMBER_TEXT_PATTERN), stripped)
        .when(kind == "BOOLEAN", F.when(text == "true", "1").otherwise("0"))
    )


def part_int(key: str, type_name: str = "bigint") -> Column:
    """Int rule over an extracted field (needs ``with_int`` parts)."""
    kind, text = F.col(f"{key}__kind"), F.col(f"{key}__text")
    return F.when(_is_integer_like(kind, trim_space(text)), F.col(f"{key}__int")).otherwise(F.lit(0).cast(type_name))


def part_decimal(key: str, scale: int) -> Column:
    """Number rule over an extracted field, rounded to ``scale`` places; 0 where unreadable."""
    return number_or_zero(part_number_text(key), scale)


def number_or_zero(text: Column, scale: int) -> Column:
    """Number text as ``decimal(38, scale)``; 0 for none."""
    return _settled(text, decimal_from_text(text, scale), scale)


def _settled(text: Column, value: Column, scale: int) -> Column:
    """``value``, read from number ``text``: 0 without text, a number beyond all column limits where it is too large."""
    target = f"decimal(38,{scale})"
    largest = "9" * (33 - scale)
    too_large = F.when(text.rlike("[eE]-"), F.lit("0")).when(text.startswith("-"), F.lit(f"-{largest}")).otherwise(F.lit(largest)).cast(target)
    return F.when(text.isNull(), F.lit(0).cast(target)).otherwise(F.coalesce(value, too_large))


def decimal_from_text(text: Column, scale: int, precision: int = 38) -> Column:
    """Exact cast of number text to ``decimal(precision, scale)``, rounding half away from zero."""
    return text.try_cast(f"decimal({precision},{scale})")


def shift_decimal_text(text: Column, exponent: int, scale: int) -> Column:
    """Exact ``text / 10^exponent`` as ``decimal(38, scale)``.

    The decimal point moves textually (``digits || 'E-8'``), so 21-digit ETH base units
    divide exactly where decimal multiplication would drop places.
    """
    whole = text.try_cast("decimal(38,0)")
    return (F.concat(whole.cast("string"), F.lit(f"E-{exponent}"))).try_cast(f"decimal(38,{scale})")


def base_units_to_coins(text: Column, exponent: int = BASE_UNIT_EXPONENT) -> Column:
    """Number text in base units to coins, ``exponent`` places, 0 where unreadable."""
    return _settled(text, shift_decimal_text(text, exponent, exponent), exponent)


def bytes_to_kib(text: Column) -> Column:
    """Number text of a byte count to KiB, 3 places, 0 where unreadable."""
    exact = decimal_from_text(text, 10) / F.lit(1024)
    large = decimal_from_text(text, 3) / F.lit(1024)  # beyond 10^28 bytes
    return _settled(text, F.coalesce(exact.try_cast("decimal(38,3)"), large.try_cast("decimal(38,3)")), 3)


def text_int_rule(text: Column, type_name: str = "bigint") -> Column:
    """Int rule over dump text: an optionally signed run of digits, else 0."""
    stripped = trim_space(text)
    return F.when(stripped.rlike(INTEGER_TEXT_PATTERN), stripped.try_cast(type_name)).otherwise(F.lit(0).cast(type_name))


def text_number(text: Column) -> Column:
    """Number rule over dump text: the trimmed text when it is a finite decimal number."""
    stripped = trim_space(text)
    return F.when(stripped.rlike(NUMBER_TEXT_PATTERN), stripped)


def parse_chain_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a UTC wall-clock timestamp; NULL for any other shape."""
    return F.try_to_timestamp(text, F.lit(CHAIN_TIME_FORMAT)).cast("timestamp_ntz")
