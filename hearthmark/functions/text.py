"""String helpers for cleaning, normalizing comparison keys, and building object keys and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    regexp_replace,
    replace,
    sha2,
    to_json,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from hearthmark.functions.dates import EXACT_TIME_FORMAT

# No whitespace, exactly one '@', a non-empty local part, and a domain containing a dot with text on both sides.
EMAIL_PATTERN = r"(?U)\A[^\s@]++@[^\s@]+\.[^\s@]++\z"
MAX_FOLDER_NAME_LENGTH = 64


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def clean_cell(text: Column) -> Column:
    """Replace each '?' (a placeholder for a character lost in an earlier export) with a space, then trim."""
    return trim(replace(text, lit("?"), lit(" ")))


def place_key(text: Column) -> Column:
    """Normalize a user-entered state or city for comparison: trim, uppercase, and return null if blank."""
    return upper(empty_to_null(trim(text)))


def address_key(text: Column) -> Column:
    """Normalize an address for comparison: uppercase, trim, and collapse repeated spaces."""
    return regexp_replace(trim(upper(text)), " {2,}", " ")


def is_email(text: Column) -> Column:
    """Check whether ``text`` is formatted like an email address."""
    return text.rlike(EMAIL_PATTERN)


def is_latin1_encodable(text: Column) -> Column:
    """Check whether ``text`` can be encoded as ISO-8859-1."""
    return ~text.rlike(r"[^\x00-\xFF]")


def city_key(state: Column, city: Column) -> Column:
    """Build the '<state>-<city>' key under which a city's listings are stored."""
    return concat(state, lit("-"), city)


def object_key(state: Column, city: Column) -> Column:
    """Build the object key of a city's gzipped CSV file."""
    return concat(city_key(state, city), lit(".csv.gz"))


def safe_folder_name(text: Column) -> Column:
    """Return a filesystem-safe folder name: ``text`` if it is already safe, otherwise a sanitized stem plus a hash."""
    stem = left(regexp_replace(text, "[^A-Za-z0-9-]", "_"), lit(MAX_FOLDER_NAME_LENGTH))
    return when((stem == text) & (text != ""), text).otherwise(
        concat(stem, lit("~"), F.hex(xxhash64(text)))
    )


def fingerprint(value: Column) -> Column:
    """Return the SHA-256 hash of a struct, array or map, for use in equality comparisons."""
    return unhex(
        sha2(
            to_json(value, {"timestampFormat": EXACT_TIME_FORMAT, "timeZone": "UTC"}),
            256,
        )
    )
