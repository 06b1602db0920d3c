"""Row fingerprints and short ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SEPARATOR = "||"


def fingerprint_text(*cols: Column) -> Column:
    """The text that is fingerprinted: values as text, null as ``''``, joined by ``||``.

    The separator is not escaped, so null and ``''`` give the same text.
    """
    return F.concat_ws(SEPARATOR, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def fingerprint(*cols: Column) -> Column:
    """SHA-256 (hex) of ``fingerprint_text``: deterministic, equal exactly when the texts are."""
    return F.sha2(fingerprint_text(*cols), 256)


def key_part(c: Column, data_type) -> Column:
    """A key column as fingerprint text: lists are de-duplicated in order and comma-joined."""
    if isinstance(data_type, ArrayType):
        return F.coalesce(F.array_join(F.array_distinct(c), ","), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def key_fingerprint(df, keys) -> Column:
    """Fingerprint of only the ``keys`` columns, taken in table order (not key order)."""
    fields = [f for f in df.schema.fields if f.name in set(keys)]
    return F.sha2(F.concat_ws(SEPARATOR, *[key_part(F.col(f.name), f.dataType) for f in fields]), 256)


def payload_fingerprint(df, keys) -> Column:
    """Fingerprint of every column except ``keys``, in table order."""
    return fingerprint(*[F.col(c) for c in df.columns if c not in set(keys)])


def last_segment(path: Column) -> Column:
    """Text after the last ``/`` (``''`` when the text ends in ``/``); query strings are kept."""
    return F.substring_index(path, "/", -1)
