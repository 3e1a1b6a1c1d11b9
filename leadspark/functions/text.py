"""String rules as Spark column expressions.

All rules run JVM-side (regexes, ``length``, ``lower``), so they stay inside
whole-stage code generation.  Lengths are in code points, which is what
Spark's ``length`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JavaScript white-space class (String.prototype.trim and \s): tab,
# line feed, vertical tab, form feed, carriage return, space, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space and the
# byte order mark.
JS_SPACE = ("\\t\\n\\x{0B}\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
            "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}")
JS_SPACE_CLASS = f"[{JS_SPACE}]"
NOT_JS_SPACE_CLASS = f"[^{JS_SPACE}]"

# Characters allowed in the local part of a valid address.
LOCAL_CHARS = "A-Za-z0-9!#$%&'*+/=?^_`{|}~-"
_LOCAL_ATOM = f"[{LOCAL_CHARS}]+"
_LABEL = "[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
VALID_EMAIL = (f"^{_LOCAL_ATOM}(?:\\.{_LOCAL_ATOM})*"
               f"@(?:{_LABEL}\\.)+[A-Za-z]{{2,}}\\z")
LOCAL_MAX = 64

# The entry form's looser rules.
FORM_EMAIL = "\\S+@\\S+\\.\\S+".replace("\\S", NOT_JS_SPACE_CLASS)
FORM_PHONE = f"^[0-9+\\-().{JS_SPACE}]{{7,20}}\\z"

# Mail providers whose addresses canonicalize.
GMAIL_DOMAINS = ["gmail.com", "googlemail.com"]
PLUS_TAG_DOMAINS = ["outlook.com", "hotmail.com", "live.com", "icloud.com",
                    "me.com"]
DASH_TAG_DOMAINS = ["yahoo.com"]


def js_trim(c: Column) -> Column:
    """Remove leading and trailing JavaScript white space."""
    return F.regexp_replace(
        c, f"^{JS_SPACE_CLASS}+|{JS_SPACE_CLASS}+\\z", "")


def has_visible_char(c: Column) -> Column:
    return c.rlike(NOT_JS_SPACE_CLASS)


def is_valid_email(c: Column) -> Column:
    """A well-formed address: one @, a 1-64 character local part without
    leading, trailing or doubled dots, and dot-separated domain labels."""
    local = F.substring_index(c, "@", 1)
    return c.rlike(VALID_EMAIL) & (F.length(local) <= LOCAL_MAX)


def normalize_email(c: Column) -> Column:
    """Canonical address as stored: lower-cased, provider tags removed.

    An address without exactly one @ is returned unchanged.
    """
    one_at = (F.length(c) - F.length(F.regexp_replace(c, "@", ""))) == 1
    low = F.lower(c)
    local = F.substring_index(low, "@", 1)
    domain = F.substring_index(low, "@", -1)
    no_plus = F.substring_index(local, "+", 1)
    gmail_local = F.regexp_replace(no_plus, "\\.", "")
    new_local = (F.when(domain.isin(GMAIL_DOMAINS), gmail_local)
                 .when(domain.isin(PLUS_TAG_DOMAINS), no_plus)
                 .when(domain.isin(DASH_TAG_DOMAINS),
                       F.substring_index(local, "-", 1))
                 .otherwise(local))
    new_domain = F.when(domain.isin(GMAIL_DOMAINS),
                        F.lit("gmail.com")).otherwise(domain)
    return F.when(one_at, F.concat(new_local, F.lit("@"), new_domain)) \
        .otherwise(c)


def like_pattern(term: str) -> str:
    """Turn a search term into a Spark LIKE pattern with ``\\`` escapes.

    ``%`` and ``_`` stay wildcards and a backslash makes the next character
    plain.  Spark rejects a backslash before an ordinary character, so such
    backslashes are dropped (the character is plain anyway).  The wildcard
    after the term belongs to the pattern, so a trailing backslash makes it a
    plain percent sign.
    """
    term = f"%{term}%"
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def contains_like(c: Column, term: str) -> Column:
    """Case-insensitive ``%term%`` LIKE match; NULL never matches."""
    return F.coalesce(F.lower(c).like(like_pattern(term.lower())),
                      F.lit(False))


def contains_literal(c: Column, term: str) -> Column:
    """Case-insensitive plain substring match; NULL never matches."""
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(term))), F.lit(False))


def code_points(c: Column) -> Column:
    return F.length(c)
