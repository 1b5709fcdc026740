"""Column expressions for label lists written as Python list literals.

A label list cell looks like ``['Living Things [B]', "Substances [D]"]``. It is
parsed with regular expressions on the JVM, never evaluated: a cell parses
when it is ``[`` and ``]`` around zero or more quoted items separated by
commas, with white space allowed around items and brackets and no trailing
comma. An item is text in single or double quotes in which a backslash
escapes the next character. The code of an item is the text after its last
``[`` less the final character, and the item must end with ``]``.

All patterns use possessive quantifiers so that long cells cannot exhaust the
regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelkit.constants import CODES

_SINGLE = r"'(?:[^'\\]++|\\.)*+'"
_DOUBLE = r'"(?:[^"\\]++|\\.)*+"'
ITEM_PATTERN = rf"(?s)(?:{_SINGLE}|{_DOUBLE})"
_ITEM = rf"(?:{_SINGLE}|{_DOUBLE})"
LIST_PATTERN = rf"(?s)\A\s*+\[\s*+(?:{_ITEM}(?:\s*+,\s*+{_ITEM})*+)?\s*+\]\s*+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_list_literal(c: str | Column) -> Column:
    """True when the cell is a list literal of quoted strings; null for null."""
    return _col(c).rlike(LIST_PATTERN)


def parse_items(c: str | Column) -> Column:
    """The unquoted, unescaped items of a list literal; null when it does not parse."""
    col = _col(c)
    raw = F.regexp_extract_all(col, F.lit(ITEM_PATTERN), 0)
    items = F.transform(
        raw,
        lambda x: F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), r"(?s)\\(.)", "$1"),
    )
    return F.when(is_list_literal(col), items)


def parse_error(c: str | Column) -> Column:
    """``null`` when the cell parses, ``'null'`` for a null cell, else ``'malformed'``."""
    col = _col(c)
    return (F.when(col.isNull(), F.lit("null"))
            .when(~is_list_literal(col), F.lit("malformed")))


def item_has_code(x: Column) -> Column:
    """An item carries a code when it holds ``[`` and ends with ``]``."""
    return (F.instr(x, "[") > 0) & x.endswith("]")


def item_code(x: Column) -> Column:
    """Text after the last ``[`` less its final character (the closing bracket)."""
    tail = F.substring_index(x, "[", -1)
    return tail.substr(F.lit(1), F.length(tail) - 1)


def item_codes(items: Column) -> Column:
    """Codes of every item in order, repeats kept; null when an item has no code."""
    return F.when(F.forall(items, item_has_code), F.transform(items, item_code))


def is_valid_label_list(items: Column, codes: list[str] = CODES) -> Column:
    """Parsed, and every item ends in ``[CODE]`` with a known code. False for null items."""
    ok = F.forall(items, lambda x: item_has_code(x) & item_code(x).isin(codes))
    return F.coalesce(ok, F.lit(False))


def label_vector(code_array: Column, codes: list[str] = CODES) -> Column:
    """Multi-hot vector in code order: 1 when the code occurs (repeats count once)."""
    return F.array(*[F.array_contains(code_array, c).cast("int") for c in codes])


def vector_text(vec: Column) -> Column:
    """Text form of an integer vector: ``[0 1 0]``."""
    return F.concat(F.lit("["), F.array_join(F.transform(vec, lambda v: v.cast("string")), " "),
                    F.lit("]"))


def vector_mask(vec: Column, k: int = len(CODES)) -> Column:
    """A 0/1 vector packed into an int: bit ``i`` is entry ``i`` (K <= 31)."""
    total = F.lit(0)
    for i in range(k):
        total = total + F.element_at(vec, i + 1) * F.lit(1 << i)
    return total.cast("int")


def mask_vector(mask: Column, k: int = len(CODES)) -> Column:
    """The 0/1 vector of a packed int (inverse of :func:`vector_mask`)."""
    return F.array(*[F.shiftright(mask, i).bitwiseAND(1).cast("int") for i in range(k)])
