"""Extract join keys and amounts from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import ColumnOrName

PHONE_LENGTH = 10
PLACEHOLDER_PHONE = "9999999999"


def normalize_phone(phone: ColumnOrName) -> Column:
    """Return the last ten characters of a phone number, or null for blanks and the placeholder."""
    key = F.substring(F.trim(phone), -PHONE_LENGTH, PHONE_LENGTH)
    return F.when(~key.isin("", PLACEHOLDER_PHONE), key)


def parse_amount(note: ColumnOrName, prefix: str) -> Column:
    """The amount in a note such as 'Verified_Income- 19500'; null for ranges and remarks."""
    text = F.upper(note)
    for token in (prefix.upper(), "NA", " "):
        text = F.replace(text, F.lit(token))
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
