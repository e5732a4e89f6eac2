"""Decoding of the packed text columns of a snapshot row.

All decoders are native Spark expressions (split, transform, filter), so they
run inside the JVM on every executor with no Python round trip.

Formats (text before the first marker is always ignored):

* ``md_week``: ``M...NN`` tokens; the week is the token's last two characters.
  The first ``md_count`` tokens are the stage start weeks, the next one the
  out week (last selling week).
* ``high_disc_fact``: ``hd...`` tokens; the i-th token's last four characters
  are the elasticity multiplier of cut 10 + 5i (15, 20 ... 90).
* keyed curves ``<marker><k><sep><v>``: holiday ``dow/F``, breakage ``OH/B``
  (stock levels, kept in tenths of a unit), promotion lift ``fwk/E``, share
  ``fwk/Exp`` and extra percent off ``fwk/Eof``.  The last of repeated keys
  wins; a NULL or marker-free string is an empty curve; a curve with a token
  that does not parse is invalid (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcut.functions.binding import once

# Keyed curves: name -> (column, marker, separator, key kind, default value).
CURVES = {
    "holiday": ("h_dow_fac", "dow", "F", "int", 1.0),
    "breakage": ("oh_breakage", "OH", "B", "tenths", 1.0),
    "lift": ("fwk_extra_percent_off", "fwk", "E", "int", 1.0),
    "share": ("fwk_extra_pc_off_adj", "fwk", "Exp", "int", 0.0),
    "percent": ("fwk_extra_pc_off", "fwk", "Eof", "int", 0.0),
}

# Cuts that carry an elasticity multiplier, in token order.
DEPTH_CUTS = list(range(15, 95, 5))

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DIGITS = r"^[0-9]+$"


def tokens_after(text: Column, marker: str) -> Column:
    """Pieces of ``text`` after each ``marker``; empty for NULL text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), marker, -1), lambda t, i: i > 0)


def calendar_tokens(md_week: Column) -> Column:
    return tokens_after(md_week, "M")


def calendar_weeks(md_week: Column) -> Column:
    """Week of every calendar token (NULL where the last two characters are not digits)."""
    return F.transform(
        calendar_tokens(md_week),
        lambda t: F.when(F.right(t, F.lit(2)).rlike(_DIGITS), F.right(t, F.lit(2)).cast("int")),
    )


def calendar_is_decodable(md_week: Column, md_count: Column) -> Column:
    """md_count start weeks exist and every used token (starts and out week) is numeric."""
    weeks = calendar_weeks(md_week)
    used = F.slice(weeks, 1, md_count + 1)
    return (
        md_week.isNotNull()
        & (F.size(weeks) >= md_count)
        & ~F.exists(used, lambda w: w.isNull())
    )


def calendar_starts(md_week: Column, md_count: Column) -> Column:
    return F.slice(calendar_weeks(md_week), 1, md_count)


def calendar_out_week(md_week: Column, md_count: Column, missing: int = 1000) -> Column:
    return F.coalesce(F.try_element_at(calendar_weeks(md_week), md_count + 1), F.lit(missing))


def depth_factor_values(high_disc_fact: Column) -> Column:
    """Factors of the first 16 tokens (NULL entries where a token does not parse)."""
    toks = F.slice(tokens_after(high_disc_fact, "hd"), 1, len(DEPTH_CUTS))
    return F.transform(toks, lambda t: _try_double(F.right(t, F.lit(4))))


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


def depth_factors_valid(high_disc_fact: Column) -> Column:
    return ~F.exists(depth_factor_values(high_disc_fact), lambda v: v.isNull())


def depth_factors(high_disc_fact: Column) -> Column:
    """Array of 16 multipliers for cuts 15..90; a cut without a token takes 1."""
    vals = depth_factor_values(high_disc_fact)
    return F.transform(
        F.sequence(F.lit(1), F.lit(len(DEPTH_CUTS))),
        lambda i: F.coalesce(F.try_element_at(vals, i), F.lit(1.0)),
    )


def _parse_token(parts: Column, kind: str) -> Column:
    k_text = F.element_at(parts, 1)
    v = _try_double(F.try_element_at(parts, F.lit(2)))
    if kind == "int":
        k = F.when(k_text.rlike(_INT_TEXT), F.trim(k_text).try_cast("int"))
    else:
        k = F.round(_try_double(k_text) * 10).try_cast("int")
    return F.struct(k.alias("k"), v.alias("v"))


def curve_entries(text: Column, marker: str, sep: str, kind: str) -> Column:
    """Parsed tokens in order, possibly with NULL keys or values."""
    split = F.transform(tokens_after(text, marker), lambda t: F.split(t, sep, -1))
    return F.transform(split, lambda parts: _parse_token(parts, kind))


def curve_is_valid(text: Column, marker: str, sep: str, kind: str) -> Column:
    return ~F.exists(curve_entries(text, marker, sep, kind), lambda e: e["k"].isNull() | e["v"].isNull())


def last_per_key(entries: Column) -> Column:
    """Keeps the last entry of every repeated key; entries come back ordered by key."""
    tagged = F.transform(entries, lambda e, i: F.struct(e["k"].alias("k"), (-i).alias("neg_pos"), e["v"].alias("v")))
    kept = once(F.sort_array(tagged), lambda ordered: F.filter(
        ordered, lambda e, i: (i == 0) | (F.element_at(ordered, i)["k"] != e["k"])))
    return F.transform(kept, lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v")))


def keyed_curve(text: Column, marker: str, sep: str, kind: str) -> Column:
    """array<struct<k int, v double>> with the last of repeated keys kept; NULL if invalid."""
    entries = curve_entries(text, marker, sep, kind)
    return F.when(curve_is_valid(text, marker, sep, kind), last_per_key(entries))


def curve(name: str) -> Column:
    column, marker, sep, kind, _ = CURVES[name]
    return keyed_curve(F.col(column), marker, sep, kind)
