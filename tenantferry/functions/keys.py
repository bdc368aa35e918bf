"""Column expressions for tenant names, routing keys and name matching.

Every link between the directory tables goes by name, and the source database compares names
case-insensitively and ignores trailing spaces.  ``fold`` turns a name into that comparison form;
``exact=True`` anywhere in the library keeps names as they are instead.  Output rows always keep
the stored spelling: folding is applied only inside join keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tenant database name: 10 characters, "edb" first and "a" fifth, each "_" any one character.
TENANT_PATTERN = "edb_a_____"
# The same pattern for the stored text: lower-casing first could make a character two.
TENANT_PATTERN_ANY_CASE = r"(?is)^edb.a.{5}\z"

# A routing key wraps a tenant database name as the one string 'AGT_TRAD.','<name>.'
ROUTING_PREFIX = "'AGT_TRAD.','"
ROUTING_SUFFIX = ".'"

# A well-formed routing key: the prefix, "edb_a", five ASCII digits and the suffix, nothing else.
WELL_FORMED_KEY = r"^'AGT_TRAD\.','edb_a[0-9]{5}\.'\z"
# The same key after lower-casing, to recognise keys that differ only in case.
WELL_FORMED_KEY_LOWER = r"^'agt_trad\.','edb_a[0-9]{5}\.'\z"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison form of a name: lower-cased, trailing spaces (U+0020) removed. NULL stays NULL."""
    return F.rtrim(F.lower(as_col(c)))


def match_key(c: Column | str, exact: bool = False) -> Column:
    """The form in which a name takes part in a link: folded, or as stored with ``exact``."""
    return as_col(c) if exact else fold(c)


def routing_key(c: Column | str) -> Column:
    """The routing key of a tenant database name, spelled as stored. NULL in, NULL out."""
    return F.concat(F.lit(ROUTING_PREFIX), as_col(c), F.lit(ROUTING_SUFFIX))


def is_tenant_name(c: Column | str, exact: bool = False) -> Column:
    """True when a name fits the tenant pattern, ignoring case unless ``exact``.

    A trailing space makes the name 11 characters long, so it fails. NULL gives NULL, which every
    filter treats as false.
    """
    c = as_col(c)
    return c.like(TENANT_PATTERN) if exact else c.rlike(TENANT_PATTERN_ANY_CASE)


def routing_key_issue(c: Column | str) -> Column:
    """Why a routing key is not well formed, or NULL when it is.

    'null' for a NULL key; 'trailing_space' when removing trailing spaces makes it well formed;
    'case' when, after that, it is well formed ignoring case; 'malformed' otherwise.
    """
    c = as_col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(WELL_FORMED_KEY), F.lit(None).cast("string"))
        .when(trimmed.rlike(WELL_FORMED_KEY), F.lit("trailing_space"))
        .when(F.lower(trimmed).rlike(WELL_FORMED_KEY_LOWER), F.lit("case"))
        .otherwise(F.lit("malformed"))
    )
