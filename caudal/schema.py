"""Declared schemas of the stored tables and raw inputs, and the request viewer.

Table and column names stay in Spanish, as stored, so existing exports load
unchanged: zona = zone, usuario = user, medidor = meter, lectura = reading,
valor = value, fecha = timestamp, resuelta = resolved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
BOOL = BooleanType()
TS = TimestampNTZType()
VALOR = DecimalType(10, 2)
LATITUD = DecimalType(10, 8)
LONGITUD = DecimalType(11, 8)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ZONAS = _struct(
    ("zona_id", BIGINT), ("nombre_zona", TEXT), ("comuna", TEXT), ("region", TEXT),
    ("created_at", TS), ("updated_at", TS),
)
USUARIOS = _struct(
    ("user_id", BIGINT), ("nombre", TEXT), ("email", TEXT), ("telefono", TEXT), ("rol", TEXT),
    ("activo", BOOL), ("ultimo_login", TS), ("zona_id", BIGINT), ("created_at", TS),
    ("updated_at", TS),
)
MEDIDORES = _struct(
    ("medidor_id", BIGINT), ("serial", TEXT), ("ubicacion", TEXT), ("user_id", BIGINT),
    ("activo", BOOL), ("created_at", TS), ("updated_at", TS),
)
LECTURAS = _struct(
    ("lectura_id", BIGINT), ("medidor_id", BIGINT), ("fecha", TS), ("valor", VALOR),
    ("observacion", TEXT), ("latitud", LATITUD), ("longitud", LONGITUD),
    ("sincronizado", BOOL), ("created_at", TS), ("updated_at", TS),
)
ALERTAS = _struct(
    ("alerta_id", BIGINT), ("lectura_id", BIGINT), ("tipo", TEXT), ("mensaje", TEXT),
    ("resuelta", BOOL), ("fecha", TS), ("created_at", TS),
)
REPORTES = _struct(
    ("reporte_id", BIGINT), ("user_id", BIGINT), ("tipo_reporte", TEXT), ("parametros", TEXT),
    ("fecha_generacion", TS), ("resumen", TEXT), ("created_at", TS),
)

# Raw inputs the jobs receive.
SYNC_PAYLOADS = _struct(
    ("batch_id", BIGINT), ("submitter_id", BIGINT), ("submitter_role", TEXT),
    ("received_at", TS), ("body", TEXT),
)
SYNC_ACKS = _struct(("lectura_id", BIGINT), ("dispositivo", TEXT), ("acked_at", TS))
LOGIN_EVENTS = _struct(("user_id", BIGINT), ("login_at", TS))
_REQUEST_HEAD = (
    ("seq", BIGINT), ("submitter_id", BIGINT), ("submitter_role", TEXT), ("accion", TEXT),
)
METER_REQUESTS = _struct(
    *_REQUEST_HEAD, ("medidor_id", BIGINT), ("serial", TEXT), ("ubicacion", TEXT),
    ("user_id", BIGINT), ("activo", BOOL), ("set_fields", ArrayType(TEXT)), ("requested_at", TS),
)
USER_REQUESTS = _struct(
    *_REQUEST_HEAD, ("user_id", BIGINT), ("nombre", TEXT), ("email", TEXT), ("telefono", TEXT),
    ("rol", TEXT), ("zona_id", BIGINT), ("activo", BOOL), ("set_fields", ArrayType(TEXT)),
    ("requested_at", TS),
)
ALERT_REQUESTS = _struct(
    *_REQUEST_HEAD, ("alerta_id", BIGINT), ("lectura_id", BIGINT), ("tipo", TEXT),
    ("mensaje", TEXT), ("requested_at", TS),
)

SCHEMAS: dict[str, StructType] = {
    "zonasrurales": ZONAS,
    "usuarios": USUARIOS,
    "medidores": MEDIDORES,
    "lecturas": LECTURAS,
    "alertas": ALERTAS,
    "reportes": REPORTES,
    "sync_payloads": SYNC_PAYLOADS,
    "sync_acks": SYNC_ACKS,
    "login_events": LOGIN_EVENTS,
    "meter_requests": METER_REQUESTS,
    "user_requests": USER_REQUESTS,
    "alert_requests": ALERT_REQUESTS,
}

# Primary key of each stored table.
PRIMARY_KEYS = {
    "zonasrurales": "zona_id",
    "usuarios": "user_id",
    "medidores": "medidor_id",
    "lecturas": "lectura_id",
    "alertas": "alerta_id",
    "reportes": "reporte_id",
}

# Stored codes.
ROLE_ADMIN = "admin"
ROLE_READER = "lector"
ALERT_HIGH = "consumo_alto"
ALERT_ZERO = "consumo_cero"
ALERT_SUDDEN = "variacion_brusca"


@dataclass(frozen=True)
class Viewer:
    """Who asks: a user id and the role claimed in the request.

    Only the exact text ``admin`` is an administrator; ``Lector``, ``supervisor``
    or a missing role see only rows of their own meters.
    """

    user_id: int | None
    role: str | None

    @property
    def is_admin(self) -> bool:
        return self.role == ROLE_ADMIN


CENTRAL_ADMIN = Viewer(100, ROLE_ADMIN)
