"""Server-name globs (``?``, ``*``, ``[..]``, ``{a,b}``) as Java regular expressions."""

from __future__ import annotations

import re


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob into a regex that must match the whole name.

    ``?`` is one character and ``*`` any run, neither crossing '/'; ``{a,b}`` is
    an alternation and may nest; ``[abc]`` and ``[!abc]`` are character classes;
    a backslash escapes the next character. Everything else is literal.
    """
    out: list[str] = []
    depth = 0
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "\\" and i + 1 < len(glob):
            out.append(re.escape(glob[i + 1]))
            i += 2
            continue
        if ch == "?":
            out.append("[^/]")
        elif ch == "*":
            out.append("[^/]*")
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "[":
            end = glob.find("]", i + 2)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : end]
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append(("[^" if negate else "[") + body + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    if depth:
        raise ValueError(f"unbalanced braces in glob {glob!r}")
    return "^(?:" + "".join(out) + ")$"
