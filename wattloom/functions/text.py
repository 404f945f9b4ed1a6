"""Expressions for trimming names, validating identifiers and labeling conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    lit,
    nullif,
    substring,
    when,
)

# Every character with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_name(name: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Return null if the result is empty.

    Trimming with a custom character set is slow, so names that begin and end with visible ASCII skip it.
    """
    last_byte = substring(name.cast("binary"), -1, 1)
    is_trimmed = name.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, name).otherwise(
        nullif(btrim(name, lit(WHITE_SPACE)), lit(""))
    )


def is_object_id(key: Column) -> Column:
    """Return whether a key has the format of a document database ObjectId (24 hexadecimal digits)."""
    return coalesce(key.rlike(r"^[0-9a-fA-F]{24}\z"), lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
