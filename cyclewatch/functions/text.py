"""Column expressions for raw log text: keyword flags, stripping and parsing.

Every function here returns a :class:`pyspark.sql.Column` built from built-in
Spark functions, so it runs inside whole-stage code generation and works the
same way in batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword classes of the health classifier. Matching is a case-sensitive
# substring test on exact code points.
# Error: ERROR, CRITICAL, FAILED, U+2717 (ballot x), U+1F4A5 (collision).
ERROR_KEYWORDS: tuple[str, ...] = ("ERROR", "CRITICAL", "FAILED", "✗", "\U0001f4a5")
# Success: SUCCESS, COMPLETED, U+2713 (check mark), U+1F680 (rocket).
SUCCESS_KEYWORDS: tuple[str, ...] = ("SUCCESS", "COMPLETED", "✓", "\U0001f680")
# Restart markers: the French word for "restart" with precomposed U+00E9,
# and U+1F504 (anticlockwise arrows).
RESTART_WORD = "Redémarrage"
RESTART_KEYWORDS: tuple[str, ...] = (RESTART_WORD, "\U0001f504")

# Log line layout written by the order job's logger:
# "yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message".
# The layout up to the message; the message is whatever follows. Matching only
# this prefix keeps the cost of parsing independent of the message length.
LOG_PREFIX_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ([^ ]+) - "

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
EDGE_SPACE = r"[\s\x{1c}-\x{1f}]"
_AT_EDGES = rf"(?U)^{EDGE_SPACE}+|{EDGE_SPACE}+$"


def contains_any(col: Column | str, keywords: Iterable[str]) -> Column:
    """True when ``col`` contains any keyword as a substring (NULL-safe: false)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = None
    for kw in keywords:
        term = c.contains(F.lit(kw))
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def strip_ws(col: Column | str) -> Column:
    """Remove all white space, Unicode included, at both ends of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _AT_EDGES, "")


def is_blank(col: Column | str) -> Column:
    """True for an empty string or one made only of white space."""
    return strip_ws(col) == F.lit("")


def log_time_text(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(c, LOG_PREFIX_PATTERN, 1)


def parsed_log_time(line: Column | str) -> Column:
    """The logged time of a well-formed line as timestamp_ntz, else NULL.

    A line is well formed when it matches the layout and its time is a valid
    calendar time; an impossible date such as Feb 30 makes it malformed.
    """
    c = F.col(line) if isinstance(line, str) else line
    text = F.regexp_extract(c, LOG_PREFIX_PATTERN, 1)
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("timestamp_ntz")


def log_parts(line: Column | str) -> dict[str, Column]:
    """logged_at, level and message columns of the time - level - message format.

    Only the first two separators split: the message keeps any further
    " - " and trailing white space. A line that is not well formed keeps its
    whole text as the message, with NULL time and level.
    """
    c = F.col(line) if isinstance(line, str) else line
    logged_at = parsed_log_time(c)
    ok = logged_at.isNotNull()
    prefix = F.regexp_extract(c, LOG_PREFIX_PATTERN, 0)
    return {
        "logged_at": logged_at,
        "level": F.when(ok, F.regexp_extract(c, LOG_PREFIX_PATTERN, 2)),
        "message": F.when(ok, F.substring(c, F.length(prefix) + 1, F.length(c))).otherwise(c),
    }


def keyword_flags(line: Column | str,
                  error_keywords: Iterable[str] = ERROR_KEYWORDS,
                  success_keywords: Iterable[str] = SUCCESS_KEYWORDS,
                  restart_keywords: Iterable[str] = RESTART_KEYWORDS) -> dict[str, Column]:
    """is_error, is_success and is_restart flags of a raw line."""
    return {
        "is_error": contains_any(line, error_keywords),
        "is_success": contains_any(line, success_keywords),
        "is_restart": contains_any(line, restart_keywords),
    }


def health_status(any_error: Column, any_success: Column) -> Column:
    """'error' beats 'healthy', which beats 'running'."""
    return (F.when(any_error, F.lit("error"))
            .when(any_success, F.lit("healthy"))
            .otherwise(F.lit("running")))
