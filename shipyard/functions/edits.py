"""The shortest list of line changes between two texts."""

from __future__ import annotations

from math import isqrt


def text_lines(text: str) -> list[str]:
    """Lines of a text without their ends (LF or CRLF); what follows the last LF is a line unless empty."""
    *ended, rest = text.split("\n")
    return [line.removesuffix("\r") for line in ended] + ([rest] if rest else [])


def line_edits(old: list[str], new: list[str]) -> list[tuple[str, int, str]]:
    """``('delete', line, text)`` and ``('insert', line, text)``, top to bottom, as few as possible.

    Lines are numbered from 1, deleted ones in ``old`` and inserted ones in ``new``.  The longest common
    sequence of lines is found with one whole number per new line, whose bits stand for the old
    lines.  Only every so-manieth number is kept and the ones between are worked out again, so memory grows
    with the square root of the work.
    """
    head = 0
    while head < min(len(old), len(new)) and old[head] == new[head]:
        head += 1
    tail = 0
    while tail < min(len(old), len(new)) - head and old[-1 - tail] == new[-1 - tail]:
        tail += 1
    a, b = old[head : len(old) - tail], new[head : len(new) - tail]
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    whole = (1 << len(a)) - 1

    def rows(state: int, lines: list[str]) -> list[int]:
        """A number per line; its zero bits mark the old lines at which the common sequence grows."""
        out = []
        for line in lines:
            met = state & places.get(line, 0)
            state = ((state + met) | (state - met)) & whole
            out.append(state)
        return out

    step = isqrt(len(b)) + 1
    kept = [whole]
    for k in range(0, len(b), step):
        kept.append(rows(kept[-1], b[k : k + step])[-1])
    edits, i, j, block, first = [], len(a), len(b), [], len(b)
    while i and j:
        if j - 1 <= first:  # the numbers of this row and of the one before it are needed
            first = max(0, (j - 2) // step * step)
            block = rows(kept[first // step], b[first:j])
        if block[j - 1 - first] >> i - 1 & 1:
            i -= 1
            edits.append(("delete", head + i + 1, a[i]))
        else:
            j -= 1
            if j and not block[j - 1 - first] >> i - 1 & 1:
                edits.append(("insert", head + j + 1, b[j]))
            else:
                i -= 1
    edits += [("insert", head + k + 1, b[k]) for k in range(j - 1, -1, -1)] + [("delete", head + k + 1, a[k]) for k in range(i - 1, -1, -1)]
    return edits[::-1]
