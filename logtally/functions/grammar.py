"""Line grammars of the two parsable access-log formats, and the fast splitter.

Both grammars yield the same 13 text groups, in this order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSED_FIELDS = (
    "server_name",
    "remote_addr",
    "remote_logname",
    "remote_user",
    "time_text",
    "method",
    "uri",
    "protocol",
    "status_text",
    "bytes_text",
    "referrer",
    "user_agent",
    "taken_text",
)

# Apache "%V %h %l %u %t \"%r\" %>s %b \"%{Referer}i\" \"%{User-Agent}i\" %D":
# the virtual-host combined format. Java regular expression, 13 groups.
VHOST_COMBINED = (
    r'^(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+.(\S+\s+\S+).\s+"(\S+)\s+(.+?)\s+(HTTP[^"]+)"'
    r'\s+(\S+)\s+(\S+)\s+"([^"]*)"\s+"([^"]+)"\s+(.*)$'
)

# "%V %h \"%{X-Forwarded-For}i\" %l %u %t \"%r\" %>s %b \"%{Referer}i\" \"%{User-Agent}i\" %D":
# proxied servers; the proxy address is skipped and the client is the first of
# exactly two forwarded-for addresses. Java regular expression, 13 groups.
VHOST_FORWARDED = (
    r'^(\S+)\s+\S+\s+"(\S+),\s+\S+"\s+(\S+)\s+(\S+)\s+.(\S+\s+\S+).\s+"(\S+)\s+(.+?)\s+(HTTP[^"]+)"'
    r'\s+(\S+)\s+(\S+)\s+"([^"]*)"\s+"([^"]+)"\s+(.*)$'
)

GRAMMARS = {"vhost_combined": VHOST_COMBINED, "vhost_forwarded": VHOST_FORWARDED}

# Separator used to carry all 13 groups out of one regexp_replace call. A line
# that already holds it takes the slower per-group extraction instead.
_SEP = "\uffff"
_TEMPLATE = "".join(_SEP + f"${i}" for i in range(1, len(PARSED_FIELDS) + 1))


def whole(pattern: str) -> str:
    """Make a ``^...$`` grammar match only the entire line, like Java's ``matches``."""
    return f"(?:{pattern})\\z"


def joined_groups(line: Column, pattern: str) -> Column:
    """One regex pass: the 13 groups, each led by the separator, or the line unchanged.

    Null when the line holds the separator itself, so the caller can fall back.
    """
    return F.when(F.instr(line, _SEP) == 0, F.regexp_replace(line, whole(pattern), _TEMPLATE))


def groups_from_joined(line: Column, joined: Column, pattern: str) -> Column:
    """``array<string>`` of the 13 groups, or null when the line does not match."""
    slow = F.when(
        line.rlike(whole(pattern)),
        F.array(*[F.regexp_extract(line, whole(pattern), i) for i in range(1, len(PARSED_FIELDS) + 1)]),
    )
    fast = F.when(
        joined.startswith(_SEP),
        F.slice(F.split(joined, _SEP, -1), 2, len(PARSED_FIELDS)),
    )
    return F.when(joined.isNull(), slow).otherwise(fast)
