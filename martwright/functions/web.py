"""Extract URL components from web tracking data.

Tracked URLs are often malformed or missing a scheme, so these functions use string splitting
instead of a URL parser. Matching is case-sensitive, nothing is URL-decoded, and ports and
fragments are not stripped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column

# Schemes are stripped in this order, wherever they occur in the URL.
WEB_SCHEMES = ("http://", "https://")
REFERRER_SCHEMES = ("android-app://", "http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the substring between the scheme and the first ``/`` or ``?``."""
    return _substring_before(
        _substring_before(_strip_schemes(url, REFERRER_SCHEMES), "/"), "?"
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the substring between the first ``/`` after the scheme and the next ``?``.

    If there is no such slash, return an empty string when the URL has a query string, and
    otherwise the whole URL without its scheme.
    """
    address = _strip_schemes(url, WEB_SCHEMES)
    return (
        F.when(
            address.contains("/"),
            _substring_before(_substring_after(address, "/"), "?"),
        )
        .when(address.contains("?"), "")
        .otherwise(address)
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the first value of a query parameter, or null if it is missing or empty.

    The name also matches as a suffix of a longer name: ``id`` matches ``uid=7``.
    """
    url, prefix = to_column(url), f"{name}="
    value = _substring_before(
        F.substring_index(F.substring_index(url, prefix, 2), prefix, -1), "&"
    )
    return F.when(url.contains(prefix), F.nullif(value, F.lit("")))


def _strip_schemes(url: ColumnOrName, schemes: Sequence[str]) -> Column:
    text = to_column(url)
    for scheme in schemes:
        text = F.replace(text, F.lit(scheme), F.lit(""))
    return text


def _substring_before(text: Column, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, 1)


def _substring_after(text: Column, delimiter: str) -> Column:
    return F.substr(text, F.instr(text, delimiter) + 1)
