"""Column expressions. All use only built-in Spark functions and run in the JVM."""

from martwright.functions.aggregates import any_value, bool_or, pivot
from martwright.functions.casts import (
    STANDARD_TYPES,
    bool_to_text,
    parse_text,
    safe_cast,
)
from martwright.functions.dates import (
    current_timestamp,
    current_timestamp_in_utc,
    date_trunc,
    dateadd,
    datediff,
    last_day,
    timestamp_literal,
)
from martwright.functions.keys import md5_hash, surrogate_key
from martwright.functions.numeric import haversine_distance, safe_add, width_bucket
from martwright.functions.text import (
    concat,
    length,
    position,
    replace,
    right,
    slugify,
    split_part,
)
from martwright.functions.web import url_host, url_parameter, url_path

__all__ = [
    "STANDARD_TYPES",
    "any_value",
    "bool_or",
    "bool_to_text",
    "concat",
    "current_timestamp",
    "current_timestamp_in_utc",
    "date_trunc",
    "dateadd",
    "datediff",
    "haversine_distance",
    "last_day",
    "length",
    "md5_hash",
    "parse_text",
    "pivot",
    "position",
    "replace",
    "right",
    "safe_add",
    "safe_cast",
    "slugify",
    "split_part",
    "surrogate_key",
    "timestamp_literal",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
