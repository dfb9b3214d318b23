"""Column expressions for a profile's tenant, consent status and email address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

TENANT = ("tpid", "eapid")
SEGMENT = (*TENANT, "segment_type_id")
RECIPIENT = (*TENANT, "email_address")

# Email consent codes in the mer_status column.
OPTED_OUT = 0
ACTIVE = 1


def is_active() -> Column:
    """Check whether the traveler has opted in to email; null if consent is unknown."""
    return F.col("mer_status") == ACTIVE


def is_opted_out() -> Column:
    """Check whether the traveler has opted out of email; null if consent is unknown."""
    return F.col("mer_status") == OPTED_OUT


def has_tenant() -> Column:
    """Check that both the point-of-sale ID and the affiliate ID are non-null."""
    return F.col("tpid").isNotNull() & F.col("eapid").isNotNull()


def has_address() -> Column:
    """Check that the email address is non-null. Empty strings count as present."""
    return F.col("email_address").isNotNull()


def is_well_formed(address: Column) -> Column:
    """Check that an address has no spaces, exactly one '@', and non-empty local and domain parts."""
    return address.rlike(r"\A[^@ ]+@[^@ ]+\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using `lower` as a fast path for the common all-ASCII case."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalized_address() -> Column:
    """Normalize the email address for consent tracking by trimming spaces and lowercasing A-Z."""
    return ascii_lower(F.trim("email_address"))
