"""Glob matching that behaves the same for delivery listings and filesystem paths."""

import re

from pyspark.sql import Column

_GLOB_METACHARACTER_PATTERN = re.compile(r"[*?\[\]{}\\]")
_GLOB_TOKEN_PATTERN = re.compile(r"\\(.)|\[([!^]?+)([^\]]+)\]|(.)", re.DOTALL)
_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def matches_glob(path: Column, glob: str) -> Column:
    """Return whether the full path matches the glob, case-sensitively. Leading dots and underscores are not special.

    ``*`` matches any number of characters and ``?`` exactly one; neither matches a slash. Character classes (``[01]``,
    ``[a-z]``, ``[!a]``) and alternation (``{a,b}``) are supported, and a backslash escapes the next character.
    """
    parts, brace_depth = [], 0
    for escaped, negation, class_chars, token in _GLOB_TOKEN_PATTERN.findall(glob):
        if class_chars:
            class_body = "".join(
                char if char == "-" else _escape_regex_char(char)
                for char in class_chars
            )
            parts.append(f"(?!/)[{'^' if negation else ''}{class_body}]")
        elif token == "{" or (brace_depth and token in (",", "}")):
            brace_depth += {"{": 1, ",": 0, "}": -1}[token]
            parts.append({"{": "(?:", ",": "|", "}": ")"}[token])
        else:
            parts.append(_WILDCARDS.get(token) or _escape_regex_char(escaped or token))
    if brace_depth:
        raise ValueError(f"the glob {glob!r} lacks a closing brace")
    return path.rlike(rf"\A{''.join(parts)}\z")


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else rf"\x{{{ord(character):x}}}"


def split_glob(path: str) -> tuple[str, str | None]:
    """Split a path into (base directory, glob) at the first wildcard segment. The glob is None if there is none."""
    match = _GLOB_METACHARACTER_PATTERN.search(path)
    if match is None:
        return path, None
    split_index = path.rfind("/", 0, match.start()) + 1
    return path[:split_index] or ".", path[split_index:]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so a path matches literally. Spark's readers treat every path as a glob."""
    return _GLOB_METACHARACTER_PATTERN.sub(r"\\\g<0>", path)
