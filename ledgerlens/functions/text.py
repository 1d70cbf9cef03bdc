"""Text normalisation and tokenisation. A word is a maximal run of Unicode letters and digits, lower-cased."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def normalise_text(text: Column | str) -> Column:
    """Normalise text to lower-case words separated by single spaces. Null becomes an empty string."""
    return lower(
        trim(regexp_replace(coalesce(text, lit("")), _WORD_SEPARATOR_PATTERN, " "))
    )


def split_normalised_text(normalised_text: Column | str) -> Column:
    """Split the output of ``normalise_text`` into words."""
    return array_remove(split(normalised_text, " "), "")


def words(text: Column | str) -> Column:
    """Tokenise text into an ordered array of normalised words."""
    return split_normalised_text(normalise_text(text))


def bigrams(col_name: str) -> Column:
    """Build space-separated bigrams from the named array column of words."""
    num_bigrams_sql = f"greatest(size(`{col_name}`) - 1, 0)"
    return expr(
        f"zip_with(slice(`{col_name}`, 1, {num_bigrams_sql}), slice(`{col_name}`, 2, {num_bigrams_sql}), (a, b) -> concat(a, ' ', b))"
    )
