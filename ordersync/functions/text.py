"""Text expressions: key normalisation, cutting, concatenation, numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Business-key form: upper case, trailing spaces removed.

    The ERP compares codes and numbers without regard to letter case or
    trailing spaces, so every join on a code or number uses this form.
    """
    return F.upper(F.rtrim(_col(c)))


def left_text(c, n: int) -> Column:
    """The first ``n`` characters of a text (NULL stays NULL)."""
    return F.substring(_col(c), 1, n)


def trimmed_length(c) -> Column:
    """Length in characters ignoring trailing spaces, as width checks measure it."""
    return F.length(F.rtrim(_col(c)))


def concat_text(*cols) -> Column:
    """Concatenate, treating NULL parts as empty text (Spark's ``concat`` returns NULL)."""
    return F.concat_ws("", *[_col(c) for c in cols])


_INT_TEXT = r"^\s*[0-9]+\s*$"


def line_number_int(c) -> Column:
    """A stored line number read as an integer: digits with optional surrounding
    spaces and leading zeros (``'01'`` is 1); anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("int"))


def job_quantity(c) -> Column:
    """Quantity of a manufacturing job: the line quantity truncated toward zero."""
    return _col(c).try_cast("int")


def request_path(resource_prefix: str, key) -> Column:
    """ERP request path for a key; the key is URL-encoded with spaces as ``%20``."""
    return F.concat(F.lit(resource_prefix),
                    F.regexp_replace(F.url_encode(_col(key)), r"\+", "%20"))


def ts_lit(value) -> Column:
    """A zone-free timestamp literal.  Built from text, so neither the
    machine's nor the session's time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
