"""Text cleaning, standardization and masking."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column

# Maps each of the four standard categories to the spellings used by the source systems.
CATEGORY_SPELLINGS = {
    "Electronics": ("ELEC", "electronics", "Electronics"),
    "Clothing": ("CLOTH", "clothing", "Clothing"),
    "Furniture": ("FURN", "furniture", "Furniture"),
    "Home Appliances": (
        "HOME",
        "home appliances",
        "Home Appliances",
        "HOME APPLIANCES",
    ),
}
STANDARD_CATEGORIES = tuple(CATEGORY_SPELLINGS)

# All Unicode whitespace characters, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

TOKEN_LENGTH = 20

_UNCASED_RUN_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ]+"
_WORD_BREAK = "\x1f "


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace. Spark's default `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def lower_case(text: ColumnOrName) -> Column:
    """Strip whitespace and convert to lowercase."""
    return F.lower(strip_whitespace(text))


def title_case(text: ColumnOrName) -> Column:
    """Strip whitespace and capitalize each run of cased letters: `men's usb-c` becomes `Men'S Usb-C`.

    `initcap` only starts a word after a space, so a temporary `_WORD_BREAK` marker is inserted after each run of
    other uncased characters. A marker already in the input is split by the insertion, so it is preserved.
    """
    delimited = F.regexp_replace(
        strip_whitespace(text), _UNCASED_RUN_PATTERN, f"$0{_WORD_BREAK}"
    )
    return F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))


def standardize_category(
    category: ColumnOrName,
    spellings: Mapping[str, tuple[str, ...]] = CATEGORY_SPELLINGS,
) -> Column:
    """Map known spellings to their standard category by exact match, leaving other values unchanged."""
    category = as_column(category)
    cases = [
        F.when(category.isin(*variants), standard)
        for standard, variants in spellings.items()
    ]
    return F.coalesce(*cases, category)


def hash_token(
    value: ColumnOrName, length: int = TOKEN_LENGTH, null_token: str | None = None
) -> Column:
    """Pseudonymize a value deterministically as the first `length` hex digits of its unsalted SHA-256 hash.

    Nulls are preserved unless `null_token` provides a placeholder to hash instead.
    """
    text = as_column(value).cast("string")
    if null_token is not None:
        text = F.coalesce(text, F.lit(null_token))
    return F.substring(F.sha2(text, 256), 1, length)
