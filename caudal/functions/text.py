"""Text expressions: display labels, LIKE patterns and numeric-looking text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels shown to people for stored alert codes (unknown codes pass through).
ALERT_TYPE_LABELS = {
    "consumo_alto": "Consumo Alto",
    "variacion_brusca": "Variación Brusca",
    "consumo_cero": "Consumo Cero",
}
# Labels for stored report types (unknown types pass through).
REPORT_TYPE_LABELS = {
    "consumo": "Reporte de Consumo",
    "alertas": "Reporte de Alertas",
    "usuarios": "Reporte de Usuarios",
    "zonas": "Reporte por Zonas",
}
# Status words for the boolean flags.
RESOLVED_LABEL, PENDING_LABEL = "Resuelta", "Pendiente"
SYNCED_LABEL = "Sincronizado"
ACTIVE_LABEL, INACTIVE_LABEL = "Activo", "Inactivo"
MISSING_NAME = "N/A"

# A numeric-looking text: optional minus, digits, optional point, at least one digit after it.
NUMERIC_TEXT = r"^-?\d*\.?\d+\z"
# An integer id written as text; leading zeros allowed.
INTEGER_TEXT = r"^\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_label(c: Column | str, labels: dict[str, str]) -> Column:
    """Map a stored code to its label; codes without a label pass through unchanged."""
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    col = _col(c)
    return F.coalesce(F.try_element_at(mapping, col), col)


def flag_label(c: Column | str, yes: str, no: str) -> Column:
    """``yes`` when the flag is true, ``no`` when false or null."""
    return F.when(_col(c), F.lit(yes)).otherwise(F.lit(no))


def name_or_missing(c: Column | str) -> Column:
    """The text, or ``N/A`` when null or empty."""
    col = _col(c)
    return F.when(col.isNull() | (col == ""), F.lit(MISSING_NAME)).otherwise(col)


def like_pattern(pattern: str) -> str:
    """A user pattern for ``LIKE``: ``%`` and ``_`` stay wildcards, backslashes are literal."""
    return pattern.replace("\\", "\\\\")


def contains_pattern(text: str) -> str:
    """``%text%`` with the user's own wildcards kept."""
    return "%" + like_pattern(text) + "%"


def is_numeric_text(c: Column | str) -> Column:
    """Text of the form optional minus, digits, optional point, digits (no spaces or exponent)."""
    return _col(c).rlike(NUMERIC_TEXT)


def is_integer_text(c: Column | str) -> Column:
    """Text made only of digits (leading zeros allowed)."""
    return _col(c).rlike(INTEGER_TEXT)


def is_blank(c: Column | str) -> Column:
    """Null, empty or only white space (any Unicode space, tab or line break)."""
    col = _col(c)
    return col.isNull() | col.rlike(r"^[\s\p{Z}]*$")


def is_empty(c: Column | str) -> Column:
    """Null or the empty text (spaces count as present)."""
    col = _col(c)
    return col.isNull() | (col == "")
