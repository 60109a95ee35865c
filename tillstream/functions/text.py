"""String validation and normalisation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Suffix that terminals append to the merchant name to identify their location in the shop.
_TILL_SUFFIX = r" (?:(?:TILL|DESK|LANE|REGISTER) [0-9]+(?: .*)?|ANNEX)\z"


def all_non_empty(*col_names: str) -> Column:
    """Check that none of the columns is null or empty."""
    return reduce(and_, (F.col(col_name) != "" for col_name in col_names))


def trim_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex, ignoring leading and trailing whitespace."""
    return text.rlike(rf"\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z")


def rewrite_tokens(text: Column, token_pattern: str, rewrite_fn) -> Column:
    """Tokenise text, apply `rewrite_fn` to each token and concatenate the results.

    The pattern must cover every character, because any text between matches is dropped.
    """
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(token_pattern), 0), rewrite_fn), ""
    )


def normalise_unicode(text: Column, compatible: bool = False) -> Column:
    """Normalise text to NFC, or NFKC if `compatible` is set, using the ICU library bundled with Spark."""
    normaliser = F.lit("com.ibm.icu.text.Normalizer")
    return F.when(
        text.isNotNull(),
        F.java_method(normaliser, F.lit("compose"), text, F.lit(compatible)),
    )


def normalise_city_name(city: Column) -> Column:
    """Trim, uppercase and Unicode-normalise a city name. Accents are preserved."""
    trimmed = F.btrim(city, F.lit(WHITESPACE + NO_BREAK_SPACE))
    return normalise_unicode(F.upper(F.when(trimmed != "", trimmed)))


def merchant_key(name: Column) -> Column:
    """Normalise a merchant name into a matching key of uppercase words, without the till suffix.

    Branch numbers are part of the key. A name with no letters or digits gives ''.
    """
    upper = F.upper(normalise_unicode(name, compatible=True))
    words = F.regexp_replace(
        F.regexp_replace(upper, r"['’\p{Cf}]", ""), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return F.regexp_replace(F.trim(words), _TILL_SUFFIX, "")
