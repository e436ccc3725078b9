"""PII masking and template rendering."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation patterns for mainland China mobile numbers and for email addresses.
MOBILE_NUMBER_PATTERN = (
    r"(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}"
)
EMAIL_ADDRESS_PATTERN = r"[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+"


def mask_name(name: Column) -> Column:
    """Keep the first character and replace the rest with ``*``."""
    return F.concat(name.substr(1, 1), F.lit("*"))


def mask_phone(phone: Column) -> Column:
    """Keep the first three digits and replace the rest with ``*``; null for an invalid mobile number."""
    return F.when(
        _is_full_match(phone, MOBILE_NUMBER_PATTERN),
        F.concat(phone.substr(1, 3), F.lit("*")),
    )


def mask_email(email: Column) -> Column:
    """Keep the domain and replace the local part with ``*``; null for an invalid email address."""
    domain = F.substring_index(email, "@", -1)
    return F.when(
        _is_full_match(email, EMAIL_ADDRESS_PATTERN), F.concat(F.lit("*@"), domain)
    )


def render_template_by_code(code_col: str, templates: Mapping[str, str]) -> Column:
    """Render the template for each row's code, substituting column values for ``{column}`` placeholders.

    Returns null if the code has no template or a referenced column is null.
    """
    return F.coalesce(
        *(
            F.when(F.col(code_col) == code, _render_template(text))
            for code, text in templates.items()
        )
    )


def _render_template(template: str) -> Column:
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)


def _is_full_match(text: Column, pattern: str) -> Column:
    # Anchor with \z because $ would also match before a trailing newline.
    return text.rlike(rf"\A(?:{pattern})\z")
