"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import vocab

# Java regex class matching every character Python's str.isspace() accepts:
# Unicode White_Space plus the four ASCII information separators.
_WS = r"(?U)[\s\x1c-\x1f]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Strip all Unicode white space at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even on the scaled binary value, as pandas rounds.

    ``rint(x * 10^d) / 10^d`` gives the same digits as NumPy and DuckDB's
    ``round_even`` on doubles; Spark's ``round`` rounds halves up and
    ``bround`` works on the shortest decimal string instead.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def rounded_coordinate(c: str | Column, digits: int) -> Column:
    """A coordinate as lookups write it: rounded by its exact binary value (30.123455 gives 30.12345).

    Scaling before rounding, as ``rnd`` does, can move such a value across the half.
    """
    return F.translate(F.format_number(col_of(c), digits), ",", "").cast("double")


_NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*$|^\s*[+-]?inf(inity)?\s*$"


def to_double(c: str | Column) -> Column:
    """Lenient numeric parse of decimal notation: anything else becomes null.

    The cast alone would also take type suffixes (``30f``) and hexadecimal
    notation for numbers.
    """
    v = col_of(c)
    return F.when(v.cast("string").rlike(_NUMBER), v.try_cast("double"))


def is_json(c: str | Column) -> Column:
    """True when the whole text is one JSON value.

    The parser ignores what follows a complete value; as a member of an
    object the value must be followed by the object's end.
    """
    return F.try_parse_json(F.concat(F.lit('{"value":'), col_of(c), F.lit("}"))).isNotNull()


def clean_survey_value(c: str | Column) -> Column:
    """Survey cell -> double, with sentinel codes and non-numbers as null."""
    v = to_double(c)
    return F.when(v.isin([float(s) for s in vocab.SURVEY_SENTINELS]), F.lit(None)).otherwise(v)


def is_placeholder(rate_center: str | Column) -> Column:
    """True for names that cannot vote: null, blank or a placeholder word."""
    rc = col_of(rate_center)
    return rc.isNull() | F.upper(rc).isin(list(vocab.PLACEHOLDER_RATE_CENTERS))


def code_state(clli: str | Column) -> Column:
    """State letters of a switch code: characters 5-6, uppercased."""
    c = col_of(clli)
    return F.when(F.length(c) >= 6, F.upper(F.substring(c, 5, 2)))


def npa_key(npa_nxx: str | Column) -> Column:
    """Numeric sort key of a prefix: its digit runs as integers; none -> [9999].

    An integer of any length is its number of digits and the digits, without
    leading zeros.  Spark orders arrays element by element with a prefix
    first, so ``214-200`` sorts before ``214-200-0XXX``.
    """
    def integer(digits: Column) -> Column:
        return F.struct(F.length(digits).alias("length"), digits.alias("digits"))
    runs = F.regexp_extract_all(F.coalesce(col_of(npa_nxx), F.lit("")), F.lit(r"(\d+)"), 1)
    nums = F.transform(runs, lambda x: integer(F.regexp_replace(x, "^0+(?=.)", "")))
    # Nearly all prefixes are written 214-200 or 214-200-0XXX; their digits stand at known places.
    c = col_of(npa_nxx)
    area, exchange, block = (integer(F.substring(c, at, n)) for at, n in ((1, 3), (5, 3), (9, 1)))
    plain = "^[1-9][0-9]{2}-[1-9][0-9]{2}"
    return (F.when(c.rlike(plain + r"\z"), F.array(area, exchange))
            .when(c.rlike(plain + r"-[0-9]X*\z"), F.array(area, exchange, block))
            .when(F.size(nums) > 0, nums).otherwise(F.array(integer(F.lit("9999")))))


_SUFFIX_RE = r" +(" + "|".join(re.escape(s) for s in vocab.PLACE_SUFFIXES) + r")$"


def normalize_place(name: str | Column, suffix_pattern: str = _SUFFIX_RE) -> Column:
    """Place name -> matching key.

    Uppercase; drop periods, apostrophes and backticks; turn every other
    character outside A-Z, 0-9 and space into a space; collapse spaces;
    then remove a trailing place-type suffix twice.
    """
    s = F.upper(col_of(name))
    s = F.regexp_replace(s, r"[.'`]", "")
    s = F.regexp_replace(s, r"[^A-Z0-9 ]+", " ")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    for _ in range(2):
        s = F.trim(F.regexp_replace(s, suffix_pattern, ""))
    return s


def _expand_token(t: Column) -> Column:
    """Expansion of one token, used inside ``transform``."""
    table = F.create_map(*[F.lit(x) for kv in vocab.ABBREV.items() for x in kv])
    hit = F.try_element_at(table, t)
    out = F.when(hit.isNotNull(), hit)
    long_token = F.length(t) > 7
    for word in vocab.SPLIT_WORDS:
        n = len(word)
        out = out.when(
            long_token & t.endswith(word) & (F.length(t) - n >= 4),
            F.concat(t.substr(F.lit(1), F.length(t) - n), F.lit(" " + word)),
        )
    for abbr, full in vocab.SPLITTABLE.items():
        n = len(abbr)
        out = out.when(
            long_token & t.endswith(abbr) & (F.length(t) - n >= 5),
            F.concat(t.substr(F.lit(1), F.length(t) - n), F.lit(" " + full)),
        )
    return out.otherwise(t)


def expand_abbrev(norm: str | Column) -> Column:
    """Expand carrier abbreviations token by token in a normalized name.

    A token found in the abbreviation table is replaced; a token longer
    than 7 characters that ends in a listed full word (stem >= 4) or a
    listed safe abbreviation (stem >= 5) is split, the first listed
    ending winning.
    """
    return F.array_join(F.transform(F.split(col_of(norm), " "), _expand_token), " ")


def non_place(rate_center: str | Column) -> Column:
    """True when the uppercased name holds a non-place word."""
    return F.upper(col_of(rate_center)).rlike(vocab.NON_PLACE_PATTERN)


def flood_rank(zone: str | Column, subtype: str | Column) -> Column:
    """Ordinal flood-hazard rank of a zone: 0 none/minimal ... 5 coastal V."""
    z = F.upper(col_of(zone))
    sub = F.coalesce(col_of(subtype), F.lit(""))
    return (
        F.when(z.isNull() | (z == ""), 0)
        .when(z.startswith("V"), 5)
        .when(z.isin(list(vocab.FLOOD_A_ZONES)), 4)
        .when(z == "D", 2)
        .when(z == "X", F.when(sub.contains("0.2"), 1).otherwise(0))
        .otherwise(3)
        .cast("int")
    )


def state_fips(state: str | Column) -> Column:
    """Postal state code -> two-digit FIPS code, null when unknown."""
    m = F.create_map(*[F.lit(x) for kv in vocab.STATE_FIPS.items() for x in kv])
    return F.try_element_at(m, F.upper(strip_ws(col_of(state))))


def fips_state(fips: str | Column) -> Column:
    """Two-digit FIPS code -> postal state code, null when unknown."""
    m = F.create_map(*[F.lit(x) for kv in vocab.STATE_FIPS.items() for x in reversed(kv)])
    return F.try_element_at(m, col_of(fips))
