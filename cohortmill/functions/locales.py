"""Helpers for parsing locales such as `en_nz` and substituting them into path templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_LOCALE = "[a-z]{2}_[a-z]{2}"


def is_run_locale(locale: Column) -> Column:
    """Check whether a locale matches the format that jobs require; `en_US` and `en-us` do not."""
    return locale.rlike(rf"\A{RUN_LOCALE}\z")


def country(locale: Column) -> Column:
    """Extract the uppercase country code: `en_nz` becomes `NZ`."""
    return F.upper(F.substring_index(locale, "_", -1))


def locale_key(locale: Column) -> Column:
    """Format a locale as a process configuration key: `en_nz` becomes `en_NZ`."""
    return F.concat(F.substring_index(locale, "_", 1), F.lit("_"), country(locale))


def fill_template(template: Column, *values: Column) -> Column:
    """Substitute values into `{}` placeholders in order, keeping extra placeholders and ignoring extra values."""
    parts = F.split(template, r"\{\}", len(values) + 1)
    filled_parts = [
        F.when(F.size(parts) > index, F.concat(value, F.get(parts, index))).otherwise(
            ""
        )
        for index, value in enumerate(values, start=1)
    ]
    return F.concat(F.get(parts, 0), *filled_parts)
