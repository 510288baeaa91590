"""RFC 5545 text: escaping, line folding and VEVENT blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kessan.functions.dates import utc_wallclock

CRLF = "\r\n"
MAX_OCTETS = 75
# As many octets as a line may have (the space before later lines is one), up to the end
# of a character (octets 80 to BF continue one), when more follow.
FOLD_PATTERN = rf"(?s)\G(?>(?:^.{{1,{MAX_OCTETS}}}|.{{1,{MAX_OCTETS - 1}}})(?![\x80-\xBF]))(?!\z)"

# Calendar wrapper lines.
PRODID = "-//kessan//earnings calendar//JA"
CALENDAR_HEADER = ["BEGIN:VCALENDAR", "VERSION:2.0", f"PRODID:{PRODID}"]
CALENDAR_FOOTER = ["END:VCALENDAR"]


def escape_text(col: Column) -> Column:
    """Escape a TEXT value: backslash, semicolon, comma, newline and carriage
    return.  The last has no escape in RFC 5545 but would break the line."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit(";"), F.lit("\\;"))
    out = F.replace(out, F.lit(","), F.lit("\\,"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def unescape_text(col: Column) -> Column:
    """Undo ``escape_text``.  Escaped backslashes are split out first so that
    ``\\\\n`` reads as a backslash followed by ``n``."""
    parts = F.split(col, r"\\\\")
    fixed = F.transform(parts, lambda p: F.replace(F.replace(F.replace(
        F.replace(F.replace(F.replace(p, F.lit("\\r"), F.lit("\r")), F.lit("\\n"), F.lit("\n")), F.lit("\\N"), F.lit("\n")),
        F.lit("\\;"), F.lit(";")), F.lit("\\,"), F.lit(",")), F.lit("\\:"), F.lit(":")))
    return F.array_join(fixed, "\\")


def fold_line(line: Column) -> Column:
    """Fold a content line at 75 octets with CRLF and one space, never inside
    a UTF-8 character.  Long lines are cut as text of one character per octet."""
    octets = F.decode(line.cast("binary"), "ISO-8859-1")
    folded = F.encode(F.regexp_replace(octets, FOLD_PATTERN, f"$0{CRLF} "), "ISO-8859-1").cast("string")
    return F.when(F.octet_length(line) > MAX_OCTETS, folded).otherwise(line)


def format_stamp(ts: Column) -> Column:
    """``yyyyMMdd'T'HHmmss'Z'`` in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyyMMdd'T'HHmmss'Z'")


def vevent_lines(uid: Column, summary: Column, event_date: Column, dtstamp: Column) -> Column:
    """The content lines of one all-day event, folded, as an array."""
    lines = [
        F.lit("BEGIN:VEVENT"),
        F.concat(F.lit("UID:"), escape_text(uid)),
        F.concat(F.lit("DTSTAMP:"), format_stamp(dtstamp)),
        F.concat(F.lit("DTSTART;VALUE=DATE:"), F.date_format(event_date, "yyyyMMdd")),
        F.concat(F.lit("SUMMARY:"), escape_text(F.coalesce(summary, F.lit("")))),
        F.lit("END:VEVENT"),
    ]
    return F.array(*[fold_line(x) for x in lines])


def render_vevent(uid: Column, summary: Column, event_date: Column, dtstamp: Column) -> Column:
    """One VEVENT block, lines joined by CRLF."""
    return F.array_join(vevent_lines(uid, summary, event_date, dtstamp), CRLF)


def unfold(text: Column) -> Column:
    """Join folded lines back together."""
    return F.regexp_replace(text, r"\r\n[ \t]", "")


def parse_stamp(value: Column) -> Column:
    """Read ``yyyyMMdd'T'HHmmss'Z'`` as a UTC instant."""
    return F.to_timestamp(F.concat(F.substring(value, 1, 15), F.lit("+0000")),
                          "yyyyMMdd'T'HHmmssZ")
