"""Filling the placeholders of the DuckDB SQL texts kept beside each report."""

from __future__ import annotations

TRACKED_ADDRESS_SQL = (
    "(SELECT lower(coalesce(display_address, address)) FROM address_labels "
    "WHERE lower(trim(label)) = 'keys market: shares v1')"
)


def fill(template: str, **values: object) -> str:
    """Replace each `{name}` in the template by str(value); other braces stay."""
    out = template
    for name, value in values.items():
        out = out.replace("{" + name + "}", str(value))
    return out
