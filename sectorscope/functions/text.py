"""Column expressions over free text: tokens, email domains, blanks and US keywords.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation; none
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters, digits or underscore (Unicode classes, so accented and CJK
# letters count as letters).
NON_TOKEN = r"[^\p{L}\p{N}_]+"

# Lower-cased location texts that mean the United States although the place dictionary misreads
# them ("New Jersey" gives Jersey, "New Mexico" gives Mexico) or misses them (usa and city codes).
US_KEYWORD_PHRASES = ["new jersey", "new mexico"]
US_KEYWORD_WORDS = ["usa", "nyc", "sfo", "hou", "atl"]
US_KEYWORD_PATTERN = (
    "|".join(US_KEYWORD_PHRASES) + r"|(?<![\p{L}\p{N}_])(" + "|".join(US_KEYWORD_WORDS) + r")(?![\p{L}\p{N}_])"
)
UNITED_STATES = "United States"

# Cells made only of NA and pipe pieces (one final line break allowed), left behind by writers
# that print a missing value as the text NA.
PLACEHOLDER_PATTERN = r"^(NA|\|)+\n?\z"

BLANK_WORD = "nothing"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Lower-cased tokens of a text; empty array for '' and null for null."""
    return F.array_remove(F.split(F.lower(as_col(text)), NON_TOKEN), "")


def normalized_phrase(text: str | Column) -> Column:
    """Tokens joined by one space: the form in which phrases and texts are compared."""
    return F.array_join(tokens(text), " ")


def trim_space(text: str | Column) -> Column:
    """Strip leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(as_col(text), r"^\s+|\s+$", "")


def squeeze_space(text: str | Column) -> Column:
    """Lower-case, trim and make every inner white-space run one space."""
    return F.regexp_replace(trim_space(F.lower(as_col(text))), r"\s+", " ")


def email_domain(email: str | Column) -> Column:
    """Domain of a usable address: text after the last '@', lower-cased, one trailing dot removed.

    An address is usable when, trimmed, it holds an '@' followed by some text; otherwise null.
    """
    trimmed = trim_space(email)
    after_at = F.substring_index(trimmed, "@", -1)
    usable = trimmed.contains("@") & (F.length(after_at) > 0)
    return F.when(usable, F.regexp_replace(F.lower(after_at), r"\.\z", ""))


def normalized_domain(domain: str | Column) -> Column:
    """Dictionary domain as compared: trimmed, lower-cased, one trailing dot removed."""
    return F.regexp_replace(F.lower(trim_space(domain)), r"\.\z", "")


def domain_suffixes(domain: str | Column) -> Column:
    """Every label-boundary suffix of a domain, longest first.

    'cs.x.edu' gives 'cs.x.edu', 'x.edu', 'edu'; a dictionary domain d matches when it equals one
    of them.  Null for a null domain.
    """
    def suffixes(labels: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."),
        )

    # As an element of an array the labels are computed once, not again for each suffix.
    return F.element_at(F.transform(F.array(F.split(as_col(domain), r"\.")), suffixes), 1)


def email_problem(email: str | Column) -> Column:
    """Why an author email is unusable: empty, no_at, no_domain, no_local_part, several_at; else null.

    Null input gives null.  Reasons are tried in that order on the trimmed text.
    """
    t = trim_space(email)
    n_at = F.length(t) - F.length(F.regexp_replace(t, "@", ""))
    return (
        F.when(t == "", F.lit("empty"))
        .when(n_at == 0, F.lit("no_at"))
        .when(F.length(F.substring_index(t, "@", -1)) == 0, F.lit("no_domain"))
        .when(F.length(F.substring_index(t, "@", 1)) == 0, F.lit("no_local_part"))
        .when(n_at > 1, F.lit("several_at"))
    )


def is_blank(text: str | Column) -> Column:
    """Null, '' or 'nothing' in any case; no trimming, so '  ' is not blank.  Never null."""
    c = as_col(text)
    return c.isNull() | (c == "") | (F.lower(c) == BLANK_WORD)


def us_keyword_country(location: str | Column) -> Column:
    """'United States' when the lower-cased location holds a US keyword, else null."""
    return F.when(F.lower(as_col(location)).rlike(US_KEYWORD_PATTERN), F.lit(UNITED_STATES))


def is_placeholder(cell: str | Column) -> Column:
    """True for cells made only of 'NA' and '|' pieces (one final line break allowed)."""
    return as_col(cell).rlike(PLACEHOLDER_PATTERN)


def contains_any(cols: list[str | Column], needle: str) -> Column:
    """True when any column contains ``needle`` (case-sensitive); false when all are null."""
    hit = None
    for c in cols:
        cond = as_col(c).contains(needle)
        hit = cond if hit is None else hit | cond
    return F.coalesce(hit, F.lit(False))


def join_or_null(values: Column, sep: str) -> Column:
    """Join an array of strings by ``sep``; null when the array is empty or null."""
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def split_cell(cell: str | Column, sep: str) -> Column:
    """Split a joined cell at the literal separator ``sep``; '' and null give an empty array."""
    c = as_col(cell)
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.when((c.isNull()) | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, pattern))
