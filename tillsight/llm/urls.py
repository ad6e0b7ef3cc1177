"""Column expressions for parsing URLs. A null URL or one without ``://`` yields empty strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PARTS_PATTERN = r"://([^/?#]*)(([^?#]*)[^#]*)"


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path: the text after the host up to ``?``, ``#`` or the end."""
    return _part(url, 3)


def extract_path_and_query(url: Column) -> Column:
    """Return the path and query string: the text after the host up to ``#`` or the end."""
    return _part(url, 2)
