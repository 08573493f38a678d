"""Sensor reading expressions: parsing, valid range, temperature, status, messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import DECIMAL_WITH_EXPONENT, WHITESPACE_CLASS, round_half_even, strip_whitespace
from quarry.functions.time import iso_micros

# Ids and the value are read as text: a JSON string keeps its characters, a JSON
# number keeps its digits.  Non-finite number literals come back quoted.
READING_JSON_SCHEMA = "array<struct<sensor_id: string, location_id: string, value: string>>"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
# How a non-finite JSON number literal reads back as text, and its value.
NON_FINITE_LITERALS = {'"NaN"': float("nan"), '"Infinity"': float("inf"), '"-Infinity"': float("-inf")}

# Steinhart-Hart coefficients of the thermistor (resistance in ohms -> kelvin).
STEINHART_HART_A = 0.001129148
STEINHART_HART_B = 0.000234125
STEINHART_HART_C = 8.76741e-8
KELVIN_OFFSET = 273.15

# Valid resistance range, inclusive.
MIN_RESISTANCE = 1.0
MAX_RESISTANCE = 20000.0

# Status bands on the unrounded temperature (upper bounds, exclusive).
STATUS_TOO_LOW = "TEMPERATURE_TOO_LOW"
STATUS_OK = "OK"
STATUS_TOO_HIGH = "TEMPERATURE_TOO_HIGH"
STATUS_CRITICAL = "TEMPERATURE_CRITICAL"
TOO_LOW_BELOW = 20.0
OK_BELOW = 100.0
TOO_HIGH_BELOW = 250.0

REJECT_BAD_JSON = "bad_json"
REJECT_MISSING_FIELD = "missing_field"
REJECT_BAD_VALUE = "bad_value"


def _end_mark(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def body_items(body: Column) -> Column:
    """Read a body as the first of two items of a JSON array; see ``parsed_body``.

    The parser itself would ignore text after an object.  The second item names a hash of the body, which no
    body can hold itself.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(',{"sensor_id":"'), _end_mark(body), F.lit('"}]')), READING_JSON_SCHEMA, JSON_OPTIONS)


def parsed_body(body: Column, items: Column) -> Column:
    """A struct of text fields if ``items`` (``body_items``) show that the body is exactly one JSON object; else null.

    A non-finite number reads back as its name in quotes, as does a string that holds those quotes.  Where
    that happens the value's type is looked up, and such a string becomes an empty one.
    """
    reading = F.when((F.size(items) == 2) & (items[1]["sensor_id"] == _end_mark(body)), items[0])
    typed = F.from_json(body, "value variant", JSON_OPTIONS)["value"]
    quoted = reading["value"].isin(list(NON_FINITE_LITERALS))
    value = F.when(~quoted | (F.schema_of_variant(typed) == "DOUBLE"), reading["value"]).when(quoted, F.lit(""))
    return F.when(reading.isNotNull(), F.struct(reading["sensor_id"].alias("sensor_id"), reading["location_id"].alias("location_id"),
                                                value.alias("value")))


def value_to_double(text: Column) -> Column:
    """Coerce the value text to a double.

    A JSON number (its digits) or a string whose trimmed text is a signed
    decimal with optional exponent converts; NaN and infinity literals give
    their value; anything else gives null.  Plain numbers, by far the most
    common case, take the first branch without any trimming.
    """
    body = DECIMAL_WITH_EXPONENT.removeprefix("^").removesuffix(r"\z")
    padded = f"^{WHITESPACE_CLASS}*{body}{WHITESPACE_CLASS}*\\z"
    expr = (F.when(text.rlike(DECIMAL_WITH_EXPONENT), text.try_cast("double"))
            .when(text.rlike(padded), strip_whitespace(text).try_cast("double")))
    for literal, number in NON_FINITE_LITERALS.items():
        expr = F.when(text == F.lit(literal), F.lit(number)).otherwise(expr)
    return expr


def reject_reason(body: Column, parsed: Column, value: Column) -> Column:
    """Why a row is not a reading, or null when it is one."""
    bad_json = body.isNull() | parsed.isNull()
    missing = (parsed["sensor_id"].isNull() | parsed["location_id"].isNull()
               | parsed["value"].isNull())
    return (F.when(bad_json, F.lit(REJECT_BAD_JSON))
            .when(missing, F.lit(REJECT_MISSING_FIELD))
            .when(value.isNull(), F.lit(REJECT_BAD_VALUE)))


def in_valid_range(value: Column, lo: float = MIN_RESISTANCE, hi: float = MAX_RESISTANCE) -> Column:
    """Inclusive range check; NaN and infinities are out of range, null is false."""
    return F.coalesce(value.between(F.lit(lo), F.lit(hi)) & ~F.isnan(value), F.lit(False))


def celsius_from_resistance(value: Column, a: float = STEINHART_HART_A, b: float = STEINHART_HART_B,
                            c: float = STEINHART_HART_C) -> Column:
    """Steinhart-Hart: 1 / (A + B ln r + C (ln r)^3) - 273.15."""
    ln_r = F.log(value)
    return F.lit(1.0) / (F.lit(a) + F.lit(b) * ln_r + F.lit(c) * F.pow(ln_r, F.lit(3.0))) - F.lit(KELVIN_OFFSET)


def status_band(temperature: Column) -> Column:
    """Status of an unrounded temperature; null temperature gives null status."""
    return (F.when(temperature.isNull(), F.lit(None).cast("string"))
            .when(temperature < TOO_LOW_BELOW, F.lit(STATUS_TOO_LOW))
            .when(temperature < OK_BELOW, F.lit(STATUS_OK))
            .when(temperature < TOO_HIGH_BELOW, F.lit(STATUS_TOO_HIGH))
            .otherwise(F.lit(STATUS_CRITICAL)))


def alert_message(sensor_id: Column, temperature: Column, location_id: Column) -> Column:
    """Alert text with the temperature at two decimals, ties to even."""
    return F.format_string("Sensor %s is in critical state with temperature %s at %s!",
                           sensor_id, F.format_string("%.2f", round_half_even(temperature, 2)), location_id)


def measurement_message(sensor_id: Column, location_id: Column, temperature: Column, status: Column,
                        timestamp: Column) -> Column:
    """JSON measurement message with five keys; time as ISO text."""
    return F.to_json(F.struct(
        sensor_id.alias("sensor_id"), location_id.alias("location_id"),
        temperature.alias("temperature"), status.alias("status"),
        iso_micros(timestamp).alias("timestamp")))
