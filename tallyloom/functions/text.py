"""Text cleaning, label formatting and regex matching. Whitespace always means Unicode whitespace."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column

Anchor = Literal["anywhere", "prefix", "suffix", "whole"]

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Use \A and \z instead of ^ and $, because $ also matches before a trailing newline.
_ANCHOR_TEMPLATES = {
    "anywhere": "{}",
    "prefix": r"\A(?:{})",
    "suffix": r"(?:{})\z",
    "whole": r"\A(?:{})\z",
}

# Words of visible Latin-1 characters, separated by a single space or hyphen.
_CLEAN_TEXT_PATTERN = r"\A[!-,.-~¡-ÿ]+(?:[ -][!-,.-~¡-ÿ]+)*+\z"


def clean_whitespace(text: ColumnLike) -> Column:
    """Trim the text, collapse repeated whitespace to a single space, and remove whitespace around hyphens.

    Most values are already clean, so a fast regex check lets them skip the two slower replacements.
    """
    text = to_column(text)
    collapsed = F.regexp_replace(text, f"{WHITESPACE_PATTERN}{{2,}}", " ")
    trimmed = F.regexp_replace(
        collapsed,
        rf"{WHITESPACE_PATTERN}(?:(?![^-])|(?<![^-]{WHITESPACE_PATTERN}))",
        "",
    )
    return F.when(text.rlike(_CLEAN_TEXT_PATTERN), text).otherwise(trimmed)


def has_extra_whitespace(text: ColumnLike) -> Column:
    """Return whether the text has leading, trailing or consecutive whitespace."""
    return to_column(text).rlike(
        rf"\A{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}|\z)"
    )


def normalize_text(
    text: ColumnLike, lower: bool = True, replace: Mapping[str, str] | None = None
) -> Column:
    """Optionally lowercase the text, then replace literal substrings in the order given."""
    text = F.lower(to_column(text)) if lower else to_column(text)
    for old, new in (replace or {}).items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def concat_label(parts: Sequence[ColumnLike], separator: str) -> Column:
    """Concatenate values with a separator, returning null if any value is null."""
    expressions = [
        expr
        for part in parts
        for expr in (F.lit(separator), to_column(part).cast("string"))
    ]
    return F.concat(*expressions[1:])


def regex_validate(text: ColumnLike, pattern: str, anchor: Anchor = "whole") -> Column:
    """Return whether the text matches the pattern. Null input returns false."""
    return to_column(text).isNotNull() & to_column(text).rlike(
        _ANCHOR_TEMPLATES[anchor].format(pattern)
    )


def regex_extract(
    text: ColumnLike, pattern: str, group: int = 0, anchor: Anchor = "anywhere"
) -> Column:
    """Extract the first match or one of its capture groups, returning null if there is no match."""
    extracted = F.regexp_extract(
        to_column(text), _ANCHOR_TEMPLATES[anchor].format(pattern), group
    )
    return F.when(regex_validate(text, pattern, anchor), extracted)
