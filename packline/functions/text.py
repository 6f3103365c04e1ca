"""Column expressions for the printed text of slips, picking pages and scans.

All of these stay in the JVM except ``wrap_text``, an Arrow-batched pandas UDF
that wraps each distinct title once per batch.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: ASCII space and controls, the
# information separators, NEL, NBSP and the Unicode space separators.
PY_WHITESPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# The scanner commands, in the order the station checks them.
COMMANDS = ("READY TO SHIP", "PRINT", "RTS&P")

# Actions each command requests, in order.
COMMAND_ACTIONS = {"READY TO SHIP": ["ship"], "PRINT": ["print"], "RTS&P": ["ship", "print"]}

TITLE_WIDTH = 32
TITLE_MAX_LINES = 3
VARIATION_MAX_OPTIONS = 2
SKU_PRINT_CHARS = 33
GREETING_MAX_CHARS = 12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like str.strip)."""
    return F.regexp_replace(_col(c), rf"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def clean_buyer_name(name) -> Column:
    """Drop middle initials, strip, keep the text before the first '/'."""
    no_initials = F.regexp_replace(_col(name), r" [a-zA-Z]?\.* ", " ")
    return F.substring_index(strip_ws(no_initials), "/", 1)


def title_case_runs(c) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest of it."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
    )
    return F.array_join(cased, "")


def greeting_name(name, max_chars: int = GREETING_MAX_CHARS) -> Column:
    """Longest proper prefix of the cleaned name's space-separated tokens within max_chars."""
    tokens = F.split(clean_buyer_name(F.coalesce(_col(name), F.lit(""))), " ", -1)
    prefixes = F.transform(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: F.array_join(F.slice(tokens, 1, i), " "))
    fitting = F.filter(prefixes, lambda p: F.length(p) <= max_chars)
    return F.coalesce(F.element_at(fitting, -1), F.lit(""))


def greeting(name, max_chars: int = GREETING_MAX_CHARS, fallback: str | None = None) -> Column:
    """The slip greeting 'Hi <name>!'.

    The last token never fits (only proper prefixes count), so a one-word name
    gives 'Hi !'; ``fallback``, when given, is printed in place of an empty name.
    """
    shown = title_case_runs(greeting_name(name, max_chars))
    if fallback is not None:
        shown = F.when(shown == "", F.lit(fallback)).otherwise(shown)
    return F.concat(F.lit("Hi "), shown, F.lit("!"))


def title_text(product_name) -> Column:
    """The part of a product title that is printed: the text before the first '//'."""
    return F.substring_index(F.coalesce(_col(product_name), F.lit("")), "//", 1)


# Between a title's pieces: runs of spaces, and the place after a hyphen between two letters.
_BREAKS = re.compile(r"( +)|(?<=[^\W\d_]-)(?=[^\W\d_])")


def wrap_lines(text: str, width: int = TITLE_WIDTH) -> list[str]:
    """Greedy word wrap of one text.

    White space becomes spaces, and spaces at the start and end of a line are
    dropped. A piece longer than ``width`` fills the room left on its line and goes
    on on the next.
    """
    lines, line, gap = [], "", ""
    for piece in filter(None, _BREAKS.split(re.sub(r"\s", " ", text))):
        if piece[0] == " ":
            gap = piece if line else ""
            continue
        room = width - len(line) - len(gap)
        if len(piece) > width and line and room > 0:
            line, piece, room = line + gap + piece[:room], piece[room:], 0
            gap = ""
        if len(piece) > room and line:
            lines.append(line)
            line, gap = "", ""
        while len(piece) > width:
            lines.append(piece[:width])
            piece = piece[width:]
        line, gap = line + gap + piece, ""
    return lines + [line] * bool(line)


def wrap_text(text, width: int = TITLE_WIDTH) -> Column:
    """Greedy word wrap as an array of lines; null gives none.

    Product titles repeat across very many order lines, so each batch wraps
    every distinct text once.
    """

    @F.pandas_udf("array<string>")
    def _wrap(texts: pd.Series) -> pd.Series:
        wrapped = {t: wrap_lines(t, width) for t in texts.dropna().unique()}
        return texts.map(lambda t: wrapped.get(t, []))

    return _wrap(_col(text))


def title_wrap(product_name, width: int = TITLE_WIDTH) -> Column:
    """All wrapped lines of the printed part of a product title."""
    return wrap_text(title_text(product_name), width)


def title_lines(product_name, width: int = TITLE_WIDTH, max_lines: int = TITLE_MAX_LINES) -> Column:
    """The wrapped title lines that are printed, at most max_lines."""
    return F.slice(title_wrap(product_name, width), 1, max_lines)


def title_line_count(product_name, width: int = TITLE_WIDTH, max_lines: int = TITLE_MAX_LINES) -> Column:
    """How many title lines are printed (0 to max_lines)."""
    return F.least(F.size(title_wrap(product_name, width)), F.lit(max_lines)).cast("int")


def variation_values(variation, sku) -> Column:
    """Printed variation cell: up to two option values, then the SKU cut to 33 characters."""
    pieces = F.filter(F.split(F.coalesce(_col(variation), F.lit("")), ",", -1), lambda p: p != "")
    values = F.transform(pieces, lambda p: F.regexp_replace(p, r"(?s)^.*:", ""))
    kept = F.slice(values, 1, VARIATION_MAX_OPTIONS)
    return F.array_append(kept, F.substring(F.coalesce(_col(sku), F.lit("")), 1, SKU_PRINT_CHARS))


def variation_line_count(variation) -> Column:
    """Number of printed variation lines: option values (at most two) plus the SKU line."""
    pieces = F.filter(F.split(F.coalesce(_col(variation), F.lit("")), ",", -1), lambda p: p != "")
    return F.least(F.size(pieces), F.lit(VARIATION_MAX_OPTIONS)) + 1


def row_height(n_title_lines, n_variation_lines) -> Column:
    """Height of a printed table row in half-lines: 2 * max(lines) + 1."""
    return (F.greatest(_col(n_title_lines), _col(n_variation_lines)) * 2 + 1).cast("int")


def qty_text(qty) -> Column:
    """Quantity truncated toward zero, printed as an integer; null prints as ''.

    Doubles of magnitude 2**53 and more are whole numbers already and are
    printed through a wide decimal instead of a bigint.
    """
    q = _col(qty)
    small = F.abs(q) < F.lit(float(2**53))
    whole = F.when(small, q.cast("long").cast("string")).otherwise(q.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(whole, F.lit(""))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_trunc(ts, unit_micros: int) -> Column:
    """A timestamp truncated to a whole number of units since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000
DAY_MICROS = 86_400_000_000


def print_date_label(as_of) -> Column:
    """'Print Date: Thursday, Aug 05 2021' for the UTC date of as_of."""
    return F.concat(F.lit("Print Date: "), F.date_format(utc_date(as_of), "EEEE, MMM dd yyyy"))


def leading_order_token(text) -> Column:
    """Leading run of Unicode letters, digits and '_'; null when there is none."""
    token = F.regexp_extract(_col(text), r"^[\p{L}\p{N}_]*", 0)
    return F.when(token != "", token)


def first_line(text) -> Column:
    """Text before the first newline, untrimmed; all of it when there is none."""
    return F.substring_index(F.coalesce(_col(text), F.lit("")), "\n", 1)


def count_occurrences(text, token) -> Column:
    """Non-overlapping, case-sensitive occurrences of token in text."""
    t, k = _col(text), _col(token)
    return ((F.length(t) - F.length(F.replace(t, k, F.lit("")))) / F.length(k)).cast("int")


def scan_text(raw) -> Column:
    """Scanner input as classified: null as '', stripped of surrounding white space."""
    return strip_ws(F.coalesce(_col(raw), F.lit("")))


def scan_kind(text, min_order_len: int = 12, commands: tuple[str, ...] = COMMANDS) -> Column:
    """'command', 'order', 'empty' or 'partial', tested in that order."""
    t = _col(text)
    return (
        F.when(t.isin(*commands), "command")
        .when(F.length(t) >= min_order_len, "order")
        .when(t == "", "empty")
        .otherwise("partial")
    )


def command_actions(command) -> Column:
    """Ordered actions a command requests, as an array; empty for other text."""
    c = _col(command)
    expr = None
    for name, actions in COMMAND_ACTIONS.items():
        arr = F.array(*[F.lit(a) for a in actions])
        expr = F.when(c == name, arr) if expr is None else expr.when(c == name, arr)
    return expr.otherwise(F.array().cast("array<string>"))
