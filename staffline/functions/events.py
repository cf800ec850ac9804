"""Column expressions for event fields: types, dates, file days and coercions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline import schemas as S

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# ISO date, optionally with a time of day and one to seven fractional digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,7})?)?$"
FILE_DAY_PATTERN = r"hr_events_(\d{4}-\d{2}-\d{2})\.json$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_TEXT_PATTERN = r"^\d+$"


def normalized_type(c) -> Column:
    """Event type with surrounding blanks removed, upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def type_rank(type_col: Column) -> Column:
    """Tie-break rank of a normalized event type; null for unknown types."""
    expr = None
    for name, rank in S.EVENT_TYPE_RANK.items():
        expr = (F.when(type_col == name, F.lit(rank)) if expr is None
                else expr.when(type_col == name, F.lit(rank)))
    return expr


def event_date(ts) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def file_day(path) -> Column:
    """The YYYY-MM-DD day carried in an hr_events_YYYY-MM-DD.json file name."""
    p = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(p, FILE_DAY_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def file_name_for(day: Column) -> Column:
    """File name of a day's event file."""
    return F.concat(F.lit("hr_events_"), F.date_format(day, "yyyy-MM-dd"), F.lit(".json"))


def coerce_uuid(text: Column) -> Column:
    """Lower-cased UUID text, or null when the text is not 8-4-4-4-12 hex."""
    low = F.lower(text)
    return F.when(low.rlike(UUID_PATTERN), low)


def coerce_timestamp(text: Column) -> Column:
    """ISO text to timestamp_ntz; digits beyond the sixth are cut; null when the shape is wrong."""
    cut = F.regexp_replace(text, r"(\.\d{6})\d+$", "$1")
    return F.when(text.rlike(TIMESTAMP_PATTERN), cut.try_cast("timestamp_ntz"))


def decimal_from_text(text: Column) -> Column:
    """Plain decimal text (blanks trimmed) as decimal(10,2), rounded half away from zero.

    Null when the text is not a plain decimal number or does not fit.
    """
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(S.SALARY))
