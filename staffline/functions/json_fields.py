"""Reading fields out of JSON text with Spark's VARIANT type.

A VARIANT keeps the JSON type of every value, so a nested object, a string
that merely looks like JSON and a number can be told apart without any
Python code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.events import decimal_from_text

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
NESTED_TYPES = r"^(OBJECT|ARRAY)"
END_MARK = "end of content"


def parse(text: Column) -> Column:
    """JSON text as VARIANT; null when the text is null or not valid JSON."""
    return F.try_parse_json(text)


def parse_whole(text: Column) -> Column:
    """Like :func:`parse`, but null when anything follows the JSON value.

    The parser stops at the end of the first value. An end mark read as its
    neighbour shows that nothing was left over.
    """
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    alone = F.try_variant_get(v, "$[1]", "string") == END_MARK
    return F.when(alone, F.try_variant_get(v, "$[0]", "variant"))


def value_at(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: OBJECT..., ARRAY..., STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(value)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def text_at(v: Column, key: str) -> Column:
    """Any value at a key as text: strings give their content, other values their JSON text."""
    return F.try_variant_get(v, f"$.{key}", "string")


def scalar_text_at(v: Column, key: str) -> Column:
    """A string's content or a number's JSON text at a key; null for anything else."""
    t = json_type(value_at(v, key))
    return F.when((t == "STRING") | t.rlike(NUMERIC_TYPES), text_at(v, key))


def has_value(v: Column, key: str) -> Column:
    """True when the key is present with a non-null value."""
    t = json_type(value_at(v, key))
    return F.coalesce(t != "VOID", F.lit(False))


def integer_at(v: Column, key: str) -> Column:
    """A JSON integer or a text of digits as bigint; null otherwise."""
    t = json_type(value_at(v, key))
    txt = text_at(v, key)
    return (F.when(t.rlike(INTEGER_TYPES), F.try_variant_get(v, f"$.{key}", "bigint"))
            .when((t == "STRING") & txt.rlike(r"^\d+$"), txt.try_cast("bigint")))


def decimal_at(v: Column, key: str) -> Column:
    """A JSON number or plain numeric text as decimal(10,2), rounded half away from zero."""
    t = json_type(value_at(v, key))
    return (F.when(t.rlike(NUMERIC_TYPES), F.try_variant_get(v, f"$.{key}", "decimal(10,2)"))
            .when(t == "STRING", decimal_from_text(text_at(v, key))))


def all_values_scalar(v: Column) -> Column:
    """True when a JSON object holds no nested object or array at its top level."""
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.coalesce(
        ~F.exists(F.map_values(m), lambda x: F.schema_of_variant(x).rlike(NESTED_TYPES)),
        F.lit(False))
