"""CURIE prefixes and the URI-or-CURIE format rule, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scheme or prefix (an ASCII letter, then letters, digits, '+', '.', '-'),
# a colon, then one or more characters that are not ASCII white space.
# \A and \z anchor the whole value: Java's '$' would let a trailing newline pass.
URI_OR_CURIE_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+\z"


def curie_prefix(value: Column) -> Column:
    """Text before the first colon, lower-cased and trimmed of outer spaces.

    NULL when the value is NULL or has no colon; ``':x'`` gives ``''`` and a
    URL gives its scheme.
    """
    return F.when(
        value.contains(":"), F.trim(F.lower(F.substring_index(value, ":", 1)))
    )


def registry_key(prefix: Column) -> Column:
    """A registry's prefix normalized the way ``curie_prefix`` normalizes ids."""
    return F.trim(F.lower(prefix))


def curie_rest(value: Column) -> Column:
    """Text after the first colon (NULL without a colon)."""
    return F.when(value.contains(":"), F.substring(value, F.instr(value, ":") + 1, 2**31 - 1))


def is_uri_or_curie(value: Column) -> Column:
    """True when the whole value is a CURIE or an absolute URI."""
    return value.rlike(URI_OR_CURIE_PATTERN)


def fails_uri_or_curie(value: Column) -> Column:
    """True for a non-NULL value that is neither a CURIE nor a URI; NULL passes."""
    return value.isNotNull() & ~is_uri_or_curie(value)
