"""Column expressions for comma-separated records read as plain lines.

Fields are addressed by position. A line splits at every comma; quotes mean nothing; trailing
empty fields are dropped (``1,x,x,`` has three fields, an empty line one, ``,,,`` none).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer text: an optional sign and one or more ASCII digits, nothing else.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Array of the fields of a line, trailing empty fields dropped. ``sep`` is taken literally."""
    sep = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(line, f"(?:{sep})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def split_at(line: Column, separator: Column) -> Column:
    """Array of the fields of a line between the places where ``separator``, a column of plain texts,
    stands; trailing empty fields are dropped. An empty or null separator splits nothing, and an empty
    line has one empty field."""
    # Quoted for the pattern; a separator may itself hold the mark that ends a quotation.
    quoted = F.concat(F.lit("\\Q"), F.replace(separator, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    fields = F.split(line, quoted, -1)
    used = F.array_max(F.transform(fields, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    whole = (line == "") | F.coalesce(separator == "", F.lit(True))
    return F.when(whole, F.array(line)).otherwise(F.slice(fields, F.lit(1), used))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a field array; null when the row is shorter."""
    return F.get(fields, F.lit(index))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is integer text (false for null)."""
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def before_dot(text: Column) -> Column:
    """The part of a decimal text before its first '.', or all of it when there is none:
    ``12.99`` gives ``12``, ``-0.5`` gives ``-0``, ``1.5E3`` gives ``1``, ``.5`` gives ``''``."""
    return F.substring_index(text, ".", 1)


def integer_or_null(text: Column, to: str = "long") -> Column:
    """Integer text read as a number; null when it is not integer text."""
    return F.when(is_integer_text(text), text.cast(to))


def quoted_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line read quote-aware: commas inside double quotes do not
    split, and a doubled quote inside quotes stands for one quote. Missing fields are null."""
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    return F.from_csv(line, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def canonical_code(code: Column) -> Column:
    """A code with U+0000..U+0020 stripped from both ends and leading zeros removed (all zeros
    give '0'), so that ``01``, ``1`` and `` 1`` meet."""
    trimmed = F.btrim(code, F.lit("".join(chr(c) for c in range(0x21))))
    return F.regexp_replace(trimmed, "^0+(?=.)", "")


# Line-level tests and field access. They give the same answers as splitting the line at
# every comma with trailing empty fields dropped, but each is one pattern match or substring
# call on the raw line, cheap enough to evaluate both in a filter and in a projection (Spark
# pushes filters below projections and would otherwise repeat a full split per reference).


def has_fields(line: Column, count: int) -> Column:
    """True when the line has at least ``count`` fields (trailing empty fields dropped)."""
    if count <= 0:
        return F.lit(True)
    if count == 1:
        return (line == "") | line.rlike("[^,]")
    return line.rlike("^(?:[^,]*,){%d}.*[^,]" % (count - 1))


def field_text(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a line known to have more than ``index`` fields."""
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def field_equals(line: Column, index: int, text: str) -> Column:
    """True when field ``index`` exists and is exactly ``text``."""
    return line.rlike("^(?:[^,]*,){%d}%s(?:,|\\z)" % (index, _quote(text)))


def field_is_integer(line: Column, index: int) -> Column:
    """True when field ``index`` exists and is integer text."""
    return line.rlike("^(?:[^,]*,){%d}[+-]?[0-9]+(?:,|\\z)" % index)


def field_integer_before_dot(line: Column, index: int) -> Column:
    """True when field ``index`` exists and its part before the first '.' is integer text."""
    return line.rlike("^(?:[^,]*,){%d}[+-]?[0-9]+(?:\\.[^,]*)?(?:,|\\z)" % index)


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in text)
