"""Names that T-SQL text refers to, read outside comments and text literals."""

from __future__ import annotations

import re

#: What opens next: a comment, a text literal, a bracketed name, a plain name, or a dot.
_TOKEN = re.compile(r"--[^\n]*|(?P<nested>/\*)|'[^']*'?|\[(?P<bracketed>[^\]]*)\]?|(?P<plain>[\w@#$]+)|(?P<dot>\.)")
_COMMENT_EDGE = re.compile(r"/\*|\*/")


def referenced_names(text: str) -> set[tuple[str | None, str]]:
    """``(qualifier, name)`` of every whole name, where the qualifier stands right before a dot before the name.

    A name without a dot before it has no qualifier; one after a dot without a name before that
    is left out.  Comments (``/* */`` nest) and text in single quotes hold no names.
    """
    found, at = set(), 0
    before: str | None = None  # the name that ends where the next token starts
    qualifier: str | None = None  # the name before a dot that ends there
    dotted, last = False, 0
    while token := _TOKEN.search(text, at):
        at = token.end()
        if token.start() != last:
            before, dotted = None, False
        last = at
        if token["nested"]:
            depth = 1
            while depth and (edge := _COMMENT_EDGE.search(text, at)):
                at, depth = edge.end(), depth + (1 if edge[0] == "/*" else -1)
            if depth:
                break
            before, dotted, last = None, False, at
        elif token["dot"]:
            qualifier, before, dotted = before, None, True
        elif (name := token["bracketed"] if token["bracketed"] is not None else token["plain"]) is not None:
            if not dotted:
                found.add((None, name))
            elif qualifier is not None:
                found.add((qualifier, name))
            before, dotted = name, False
        else:
            before, dotted = None, False
    return found
