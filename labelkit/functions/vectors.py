"""Parsing integer label vectors written as text, such as ``[0 1 0]``.

The text form is NumPy's print form: values separated by white space (which
may include line breaks when the line wraps), inside brackets and sometimes
inside quotes. Parsing strips brackets and quotes, splits on any white space
and converts each piece to an integer. A vector of the wrong length, with
``...`` (NumPy's summarised form), with commas or with a non-integer piece is
an error, so a damaged vector can never pass as a shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_pieces(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    inner = F.regexp_replace(col, r"""^[\s'"\[]+|[\s'"\]]+$""", "")
    return F.filter(F.split(inner, r"\s+"), lambda x: x != "")


def parse_vector(c: str | Column, length: int) -> Column:
    """Integer array of the text vector, or a failing expression for a malformed one."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = vector_pieces(col)
    ok = (col.isNotNull()
          & (F.size(pieces) == length)
          & F.forall(pieces, lambda x: x.rlike(r"^[+-]?[0-9]+$")))
    message = F.concat(F.lit(f"malformed label vector (want {length} integers): "), F.coalesce(col, F.lit("null")))
    return F.when(ok, F.transform(pieces, lambda x: x.cast("int"))).otherwise(F.raise_error(message))
