"""Request paths, course ids and referring hosts of web access lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions.fields import field, split_tokens

COURSE_PREFIX = "/class"
# The course id: a signed integer followed by the segment's last dot.
COURSE_SEGMENT_PATTERN = r"^([+-]?[0-9]+)[.][^.]*\z"


def request_path(request: Column) -> Column:
    """Second space-separated token of `METHOD path PROTOCOL`, else null.

    Every single space separates tokens (so two spaces make an empty token);
    trailing empty tokens are ignored.
    """
    return field(split_tokens(request, " "), 1)


def course_id(path: Column, prefix: str = COURSE_PREFIX) -> Column:
    """Course id of a path: 0 for non-course pages, null for malformed ones.

    A course path starts with `prefix` (a bare prefix, so `/classes/7.html`
    matches).  Its id is the integer before the last dot of the segment after
    the second slash; leading zeros are dropped and signs are kept.
    """
    segment = field(split_tokens(path, "/"), 2)
    # One match per row: the id group is never empty when the pattern matches,
    # so an empty extract means no match.
    digits = F.regexp_extract(segment, COURSE_SEGMENT_PATTERN, 1)
    parsed = F.when(digits != "", digits.try_cast("int"))
    return F.when(path.startswith(prefix), parsed).otherwise(F.lit(0))


def referrer_host(referrer: Column) -> Column:
    """Host of a referrer as the service always keyed it.

    `-` (a direct visit) gives ''.  Otherwise `//` is replaced by `/` from
    left to right, the text is split on `/` with trailing empty pieces
    ignored, and the second piece is taken; null when there is none.  Case,
    port and Unicode are kept; without a scheme, the first path segment comes
    out, which is what the stored counters hold.
    """
    pieces = split_tokens(F.replace(referrer, F.lit("//"), F.lit("/")), "/")
    return F.when(referrer == "-", F.lit("")).otherwise(field(pieces, 1))


#: Parameters that search pages carry their search text in.
SEARCH_PARAMETERS = ("q", "wd")


def search_text(address: Column, parameters: tuple[str, ...] = SEARCH_PARAMETERS) -> Column:
    """What was searched for, from the address of a result page; null without any, or with broken codes.

    The first of the named parameters in the address counts.  A plus sign is a
    space and `%XX` a byte of UTF-8; all else stays as it is.
    """
    query = F.regexp_extract(address, r"^[^?]*[?]([^#]*)", 1)
    coded = F.regexp_extract(query, f"(?s)(?:^|&)(?:{'|'.join(parameters)})=([^&]*)", 1)
    text = F.try_url_decode(F.when(~coded.rlike("%(?![0-9A-Fa-f]{2})"), coded))
    # Bytes that are no UTF-8 come out as the replacement character; it may also have been meant.
    unknown = "\N{REPLACEMENT CHARACTER}"
    meant = F.regexp_count(coded, F.lit(f"(?i)%EF%BF%BD|{unknown}"))
    return F.when((text != "") & (F.regexp_count(text, F.lit(unknown)) == meant), text)
