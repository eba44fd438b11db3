"""Column expressions for splitting text into lines and words and for normalising words.

Everything here builds Spark Column expressions from built-in functions, so the work runs
inside the JVM (whole-stage code generation where Spark supports it) and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF.
LINE_END = "\\r\\n|\\r|\\n"

# Raw words are maximal runs of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.
# Vertical tab and no-break space belong to words.
RAW_WORD = "[^ \\t\\n\\r\\f]+"

# The control characters U+0000..U+0020 that normalisation strips from both ends of a word.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# What normalisation deletes, in one left-to-right pass: these eleven marks
#   ? ( ) ; _ : , ! ' " -
# and these letter groups, matched case-sensitively anywhere in a word:
#   ly  ed  ing  ness
DELETED_GROUPS = ("ly", "ed", "ing", "ness")

# One regular expression does the end trimming and the deletion in a single scan. The two
# anchored alternatives remove control characters at the very start and the very end, which
# gives the same result as trimming first and deleting afterwards, because a deletion never
# involves a control character and the anchors only look at the original word's ends.
_TRIM_AND_DELETE = (
    "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z|[?();_:,!'\"\\-]|" + "|".join(DELETED_GROUPS)
)


# A raw word that normalises to empty: control characters other than the five separators,
# then nothing but deleted marks and letter groups, then control characters again. The
# lookarounds make it a whole raw word (the group is possessive, so a very long run of marks needs
# no stack): preceded by the line start or a separator, followed by a
# separator or the line end, and at least one character long.
_EMPTIED_WORD = (
    "(?<![^ \\t\\n\\r\\f])(?=[^ \\t\\n\\r\\f])"
    "[\\x00-\\x08\\x0b\\x0e-\\x1f]*"
    "(?:[?();_:,!'\"\\-]|" + "|".join(DELETED_GROUPS) + ")*+"
    "[\\x00-\\x08\\x0b\\x0e-\\x1f]*"
    "(?![^ \\t\\n\\r\\f])"
)


def split_lines(body: Column) -> Column:
    """Array of the lines of a text body.

    A line ends at CRLF, CR or LF, and a line end at the very end adds no line. A null or
    empty body has no lines; a body of just a line end has one blank line.
    """
    without_final_end = F.regexp_replace(body, "(?:\\r\\n|\\r|\\n)\\z", "")
    return (
        F.when(body.isNull() | (body == ""), F.array().cast("array<string>"))
        .when(without_final_end == "", F.array(F.lit("")))
        .otherwise(F.split(without_final_end, LINE_END, -1))
    )


def raw_words(text: Column) -> Column:
    """Array of the raw words of a text, in order; never holds an empty word."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(RAW_WORD), 0), F.array().cast("array<string>"))


def normalize_word(word: Column) -> Column:
    """Normalised form of one word.

    Strips U+0000..U+0020 from both ends, deletes the listed marks and letter groups in one
    pass without re-scanning (so ``e-d`` becomes ``ed``), then lower-cases. Full stops, em
    dashes and curly quotes stay.
    """
    return F.lower(F.regexp_replace(word, _TRIM_AND_DELETE, ""))


def normalize_words(words: Column) -> Column:
    """Normalise every element of an array of words."""
    return F.transform(words, normalize_word)


def first_empty(words: Column) -> Column:
    """1-based position of the first empty word of an array, 0 when there is none."""
    return F.array_position(words, "").cast("int")


def before_first_empty(words: Column) -> Column:
    """The words of an array that come before its first empty word."""
    cut = first_empty(words)
    return F.when(cut == 0, words).otherwise(F.slice(words, F.lit(1), cut - 1))


# Normalisation of every raw word of a line at once: control characters at each word's ends
# (a word's own control characters are those other than the five separators), then the
# deleted marks and letter groups, in one left-to-right pass.
_WORDS_TRIM_AND_DELETE = (
    "(?<![^ \\t\\n\\r\\f])[\\x00-\\x08\\x0b\\x0e-\\x1f]+"
    "|[\\x00-\\x08\\x0b\\x0e-\\x1f]+(?![^ \\t\\n\\r\\f])"
    "|[?();_:,!'\"\\-]|" + "|".join(DELETED_GROUPS)
)


def counted_words_of_line(line: Column) -> Column:
    """Array of the normalised counted words of a line, in order. The counted part of the line
    is normalised in one pass and split at its separators: none of its words becomes empty, so
    the split gives exactly the normalised words."""
    normalised = F.lower(F.regexp_replace(counted_part(line), _WORDS_TRIM_AND_DELETE, ""))
    return raw_words(normalised)


def counted_part(line: Column) -> Column:
    """The part of a line before its first raw word that normalises to empty (all of it when
    there is none). Its raw words are exactly the words the ranked word count counts, so they
    can be exploded and normalised one per row with generated code, without array lambdas."""
    return F.regexp_replace(line, "(?s)" + _EMPTIED_WORD + ".*", "")


# The same test for the single-space split of pair counting, on a line already stripped of
# U+0000..U+0020 at both ends. A token starts at the line start or after one space and ends
# before a space or at the line end; it may be empty (two spaces in a row). Inside a token the
# only control characters are those other than space, so trimming a token's ends means
# removing U+0000..U+001F there.
_EMPTIED_TOKEN_BODY = (
    "[\\x00-\\x1f]*(?:[?();_:,!'\"\\-]|" + "|".join(DELETED_GROUPS) + ")*+[\\x00-\\x1f]*(?=\\x20|\\z)"
)

# Normalisation of every token of a space-separated line at once: control characters at each
# token's ends, then the deleted marks and letter groups, in one left-to-right pass.
_TOKENS_TRIM_AND_DELETE = (
    "(?:^|(?<=\\x20))[\\x00-\\x1f]+|[\\x00-\\x1f]+(?=\\x20|\\z)|[?();_:,!'\"\\-]|"
    + "|".join(DELETED_GROUPS)
)


def trimmed_line(line: Column) -> Column:
    """A line stripped of U+0000..U+0020 at both ends (null becomes empty)."""
    return F.btrim(F.coalesce(line, F.lit("")), F.lit(CONTROL_CHARS))


def token_count(trimmed: Column) -> Column:
    """How many tokens the single-space split of a trimmed line has (1 for an empty line)."""
    return F.length(trimmed) - F.length(F.regexp_replace(trimmed, " ", "")) + F.lit(1)


def has_emptied_token(trimmed: Column) -> Column:
    """True when some token of a trimmed line normalises to empty (or is empty)."""
    return trimmed.rlike("(?:^|\\x20)" + _EMPTIED_TOKEN_BODY)


def kept_tokens(trimmed: Column) -> Column:
    """The normalised tokens of a trimmed line before its first token that normalises to empty.

    The line is cut before that token, the kept part normalised in one pass and split at its
    spaces: no token of the kept part becomes empty, so the split gives exactly its tokens."""
    kept = F.regexp_replace(trimmed, "(?s)(?:^|\\x20)" + _EMPTIED_TOKEN_BODY + ".*", "")
    normalised = F.lower(F.regexp_replace(kept, _TOKENS_TRIM_AND_DELETE, ""))
    return F.when(normalised == "", F.array().cast("array<string>")).otherwise(F.split(normalised, " ", -1))


def first_token(trimmed: Column) -> Column:
    """The first token of a trimmed line, normalised."""
    return normalize_word(F.substring_index(trimmed, " ", 1))


def last_token(trimmed: Column) -> Column:
    """The last token of a trimmed line, normalised."""
    return normalize_word(F.substring_index(trimmed, " ", -1))


def space_split(line: Column) -> Column:
    """Split a line for pair counting: strip U+0000..U+0020 from both ends, then split at
    every single space. Two spaces give an empty word; tabs stay inside words; a blank line
    gives one empty word."""
    trimmed = F.btrim(line, F.lit(CONTROL_CHARS))
    return F.when(trimmed == "", F.array(F.lit(""))).otherwise(F.split(trimmed, " ", -1))


def neighbour_pairs(words: Column) -> Column:
    """Array of structs (a, b) for each two neighbouring elements of an array, in order."""
    last = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(words, F.lit(1), last).alias("a"), F.slice(words, F.lit(2), last).alias("b")
    )


def unordered(a: Column, b: Column) -> tuple[Column, Column]:
    """The byte-order smaller and larger of two words, so both directions count together.

    Both are declared non-null (the words never are), which keeps joins on them from inferring
    a not-null filter that Spark would push below the projection and evaluate twice."""
    return F.coalesce(F.least(a, b), F.lit("")), F.coalesce(F.greatest(a, b), F.lit(""))
