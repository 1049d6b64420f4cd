"""Strict JSON validation built on ``from_json``.

``from_json`` is too lenient for validating a feed. It ignores content after the first value,
continues after some errors, and parses ``1`` and ``"1"`` into the same string. To detect these
cases, the text is *probed*, that is, parsed with two modifications:

* It is wrapped as the first element of an array that ends with a checksum of the text. The array
  parses cleanly with the checksum as its second and last element only if the text is one value.
* A space is inserted after every double quote. This never affects validity, but it makes every
  string start with a space, which distinguishes strings from all other values.

A probe gives the type of each top-level value. Actual values are parsed from the original text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_values,
    replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM = "checksum"


def _probe(text: Column, element_type: DataType) -> Column:
    checksum = xxhash64(text).cast("string")
    marked = replace(text, lit('"'), lit('" '))
    suffix = concat(lit(f',{{"{_CHECKSUM}":"'), checksum, lit('"}]}'))
    wrapped = concat(lit('{"elements":['), marked, suffix)
    schema = (
        StructType()
        .add("elements", ArrayType(element_type))
        .add("broken", StringType())
    )
    parsed = from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    )

    def extract_single_value(result: Column) -> Column:
        elements = result["elements"]
        is_single_value = (size(elements) == 2) & (
            get(elements, 1)[_CHECKSUM] == checksum
        )
        return when(is_single_value & result["broken"].isNull(), get(elements, 0))

    # Bind the result to a lambda variable so the text is parsed once rather than once per reference.
    return transform(array(parsed), extract_single_value)[0]


def probe_fields(text: Column, names: Sequence[str]) -> Column:
    """Probe named fields for :func:`get_probed_field`; null unless the text is exactly one object."""
    fields = [f" {name}" for name in names] + [_CHECKSUM]
    return _probe(
        text, StructType([StructField(field, StringType()) for field in fields])
    )


def get_probed_field(probe: Column, name: str) -> Column:
    """Return a field from a :func:`probe_fields` result, or null if it is missing or JSON null."""
    return probe[f" {name}"]


def probe_values(text: Column) -> Column:
    """Probe all top-level values, in order; null unless the text is exactly one object."""
    return map_values(_probe(text, MapType(StringType(), StringType())))


def decode(text: Column, schema: StructType | str) -> Column:
    """Parse a JSON object into a struct."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_string(value: Column) -> Column:
    """Check whether a probed value is a JSON string."""
    return value.startswith(" ")


def infer_spark_type(value: Column) -> Column:
    """Return the Spark type name for a probed value, or null for JSON null."""
    return (
        when(is_string(value), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$") & value.try_cast("long").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
