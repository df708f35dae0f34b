"""Table maintenance from change sets: acknowledgements, logins, change requests, checks.

Every job takes the current table and a change set and returns the new table
version (plus per-request outcomes); nothing is updated in place.  Requests
carry an ordering column ``seq``; "later wins" is decided with ``max_by`` on
``seq`` per key and column, so no group is ever collected whole.  Checks are
applied in a fixed order and the first failure is the outcome.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.periods import ts_literal
from caudal.functions.text import is_blank, is_empty
from caudal.operators.access import alert_owners, is_admin_role, owns
from caudal.operators.ranking import assign_ids, checked_broadcast, max_key
from caudal.schema import PRIMARY_KEYS, ROLE_READER, SCHEMAS
from caudal.sources.tables import Tables

OK = "ok"
# Up to this many changed keys are sent to the table's rows; more are shuffled with them.
FEW_KEYS = 1_000_000


def _requests(df: DataFrame, accion: str) -> DataFrame:
    return df.where(F.col("accion") == F.lit(accion))


# Acknowledgements and logins -----------------------------------------------------------------

def mark_synced(t: Tables, acks: DataFrame, as_of) -> DataFrame:
    """Readings acknowledged by a device become synced with ``updated_at`` = as_of (idempotent)."""
    acked = checked_broadcast(acks.select("lectura_id").distinct().withColumn("_ack", F.lit(True)), FEW_KEYS)
    j = t.lecturas.join(acked, "lectura_id", "left")
    hit = F.col("_ack").isNotNull()
    cols = [F.when(hit, F.lit(True)).otherwise(F.col("sincronizado")).alias("sincronizado")
            if c == "sincronizado" else
            F.when(hit, ts_literal(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at" else F.col(c) for c in t.lecturas.columns]
    return j.select(*cols)


def record_logins(t: Tables, logins: DataFrame) -> DataFrame:
    """Active users' ``ultimo_login`` becomes the latest of the stored value and their logins."""
    last = logins.groupBy("user_id").agg(F.max("login_at").alias("_last"))
    j = t.usuarios.join(last, "user_id", "left")
    stamp = F.when(F.col("activo") == F.lit(True), F.greatest("ultimo_login", "_last")).otherwise(
        F.col("ultimo_login"))
    return j.select(*[stamp.alias(c) if c == "ultimo_login" else F.col(c) for c in t.usuarios.columns])


# Alerts --------------------------------------------------------------------------------------

def resolve_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Decision for each resolve request: not_found, forbidden or ok."""
    req = _requests(requests, "resolver").select("seq", "alerta_id", "submitter_id", "submitter_role")
    owners = alert_owners(t, req).select("alerta_id", "owner_id", F.lit(True).alias("_found"))
    j = req.join(owners, "alerta_id", "left")
    estado = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(~(is_admin_role("submitter_role") | owns("owner_id", "submitter_id")), F.lit("forbidden"))
              .otherwise(F.lit(OK)))
    return j.select("seq", "alerta_id", estado.alias("estado"))


def resolve_alerts(t: Tables, outcomes: DataFrame) -> DataFrame:
    """``alertas`` with ``resuelta`` true for alerts that have at least one allowed request."""
    ok = checked_broadcast(
        outcomes.where(F.col("estado") == OK).select("alerta_id").distinct().withColumn("_ok", F.lit(True)), FEW_KEYS)
    j = t.alertas.join(ok, "alerta_id", "left")
    return j.select(*[F.when(F.col("_ok").isNotNull(), F.lit(True)).otherwise(F.col("resuelta")).alias("resuelta")
                      if c == "resuelta" else F.col(c) for c in t.alertas.columns])


def manual_alert_outcomes(t: Tables, requests: DataFrame, as_of) -> DataFrame:
    """Admin-entered alerts: forbidden, missing_field, reading_not_found or creada with a new id."""
    req = _requests(requests, "crear").select("seq", "submitter_role", "lectura_id", "tipo", "mensaje")
    readings = t.lecturas.select("lectura_id", F.lit(True).alias("_found"))
    j = req.join(readings, "lectura_id", "left")
    estado = (F.when(~is_admin_role("submitter_role"), F.lit("forbidden"))
              .when(F.col("lectura_id").isNull() | is_empty("tipo") | is_empty("mensaje"), F.lit("missing_field"))
              .when(F.col("_found").isNull(), F.lit("reading_not_found"))
              .otherwise(F.lit("creada")))
    j = j.withColumn("estado", estado)
    created = assign_ids(j.where(F.col("estado") == "creada").select("seq"), ["seq"], "alerta_id",
                         max_key(t.alertas, "alerta_id"))
    out = j.join(created, "seq", "left")
    made = F.col("estado") == "creada"
    return out.select("seq", "estado", "alerta_id", "lectura_id", "tipo", "mensaje",
                      F.when(made, F.lit(False)).alias("resuelta"), F.when(made, ts_literal(as_of)).alias("fecha"))


def appended_alert_rows(t: Tables, requests: DataFrame, as_of) -> DataFrame:
    """Creation requests with a reading and a type, inserted as-is with new ids and defaults."""
    req = _requests(requests, "crear").where(F.col("lectura_id").isNotNull() & F.col("tipo").isNotNull())
    ided = assign_ids(req.select("seq", "lectura_id", "tipo", "mensaje"), ["seq"], "alerta_id",
                      max_key(t.alertas, "alerta_id"))
    now = ts_literal(as_of)
    return ided.select("seq", "alerta_id", "lectura_id", "tipo", "mensaje", F.lit(False).alias("resuelta"),
                       now.alias("fecha"), now.alias("created_at"))


# Meters --------------------------------------------------------------------------------------

def deactivate_meter_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Decision for each meter deactivation request: not_found, forbidden or ok."""
    req = _requests(requests, "desactivar").select("seq", "medidor_id", "submitter_id", "submitter_role")
    meters = t.medidores.select("medidor_id", F.col("user_id").alias("owner_id"), F.lit(True).alias("_found"))
    j = req.join(meters, "medidor_id", "left")
    estado = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(~(is_admin_role("submitter_role") | owns("owner_id", "submitter_id")), F.lit("forbidden"))
              .otherwise(F.lit(OK)))
    return j.select("seq", "medidor_id", estado.alias("estado"))


def _soft_delete(table: DataFrame, key: str, outcomes: DataFrame, as_of) -> DataFrame:
    ok = outcomes.where(F.col("estado") == OK).select(key).distinct().withColumn("_hit", F.lit(True))
    j = table.join(ok, key, "left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "activo" else
                      F.when(hit, ts_literal(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at" else
                      F.col(c) for c in table.columns])


def deactivate_meters(t: Tables, outcomes: DataFrame, as_of) -> DataFrame:
    """Soft delete: ``activo`` false and ``updated_at`` as_of for allowed targets; readings untouched."""
    return _soft_delete(t.medidores, "medidor_id", outcomes, as_of)


def delete_meter_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Hard-delete decisions per requested meter id: not_found, has_children or deleted."""
    ids = _requests(requests, "desactivar").where(F.col("medidor_id").isNotNull()).select("medidor_id").distinct()
    found = t.medidores.select("medidor_id", F.lit(True).alias("_found"))
    children = t.lecturas.where(F.col("medidor_id").isNotNull()).select("medidor_id").distinct() \
        .withColumn("_child", F.lit(True))
    j = ids.join(found, "medidor_id", "left").join(children, "medidor_id", "left")
    estado = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(F.col("_child").isNotNull(), F.lit("has_children")).otherwise(F.lit("deleted")))
    return j.select("medidor_id", estado.alias("estado"))


def delete_meters(t: Tables, outcomes: DataFrame) -> DataFrame:
    """Meters without the ones whose hard delete was decided."""
    return t.medidores.join(outcomes.where(F.col("estado") == "deleted").select("medidor_id"), "medidor_id",
                            "left_anti")


def register_meter_outcomes(t: Tables, requests: DataFrame, as_of) -> DataFrame:
    """Creation requests applied in ``seq`` order: missing_field, serial_taken, owner_not_found, creado.

    A serial is taken when a stored meter has it or an earlier request created
    it; the earlier creator is the first request for that serial whose owner
    check passes, found with one aggregate per serial.
    """
    req = _requests(requests, "crear").select("seq", "submitter_id", "submitter_role", "serial", "ubicacion",
                                              "user_id")
    owner = F.when(is_admin_role("submitter_role"), F.col("user_id")).otherwise(F.col("submitter_id"))
    users = t.usuarios.select(F.col("user_id").alias("_owner"), F.lit(True).alias("_owner_found"))
    stored = t.medidores.select("serial").distinct().withColumn("_taken", F.lit(True))
    j = (req.withColumn("_owner", owner).join(users, "_owner", "left").join(stored, "serial", "left")
         .withColumn("_missing", is_empty("serial") | is_empty("ubicacion"))
         .withColumn("_owner_ok", F.col("_owner").isNull() | F.col("_owner_found").isNotNull()))
    first_ok = (j.where(~F.col("_missing") & F.col("_taken").isNull() & F.col("_owner_ok"))
                .groupBy("serial").agg(F.min("seq").alias("_first")))
    j = j.join(first_ok, "serial", "left")
    estado = (F.when(F.col("_missing"), F.lit("missing_field"))
              .when(F.col("_taken").isNotNull() | (F.col("seq") > F.col("_first")), F.lit("serial_taken"))
              .when(~F.col("_owner_ok"), F.lit("owner_not_found")).otherwise(F.lit("creado")))
    j = j.withColumn("estado", estado)
    created = assign_ids(j.where(F.col("estado") == "creado").select("seq"), ["seq"], "medidor_id",
                         max_key(t.medidores, "medidor_id"))
    made = F.col("estado") == "creado"
    return j.join(created, "seq", "left").select(
        "seq", "estado", "medidor_id", "serial", "ubicacion", F.col("_owner").alias("user_id"),
        F.when(made, F.lit(True)).alias("activo"))


def patch_rows(table: DataFrame, key: str, patches: DataFrame, fields: dict[str, Column], as_of,
               touched: DataFrame | None = None) -> DataFrame:
    """Overwrite columns by key, the latest ``seq`` winning per column; an unknown key changes nothing.

    ``fields`` maps each patchable column to the condition under which a patch
    row sets it (null values included).  Keys in ``touched`` (default: every
    patched key) get ``updated_at`` = as_of.
    """
    aggs = [F.max_by(F.when(cond, F.struct(F.col(c).alias("v"))), F.when(cond, F.col("seq"))).alias(f"_p_{c}")
            for c, cond in fields.items()]
    latest = patches.groupBy(key).agg(*aggs)
    touched_keys = (touched if touched is not None else patches).select(key).distinct() \
        .withColumn("_touched", F.lit(True))
    j = table.join(latest, key, "left").join(touched_keys, key, "left")
    cols = []
    for c in table.columns:
        if c in fields:
            cols.append(F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_touched").isNotNull(), ts_literal(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def deactivations_as_patches(requests: DataFrame) -> DataFrame:
    """``requests`` with each deactivation as a patch of ``activo``, so that one pass applies both in ``seq`` order."""
    off = F.col("accion") == "desactivar"
    return requests.withColumns({
        "set_fields": F.when(off, F.array(F.lit("activo"))).otherwise(F.col("set_fields")),
        "activo": F.when(off, F.lit(False)).otherwise(F.col("activo")),
        "accion": F.when(off, F.lit("actualizar")).otherwise(F.col("accion")),
    })


def patch_meters(t: Tables, requests: DataFrame, as_of) -> DataFrame:
    """Meter update requests applied without business checks: latest request per column wins."""
    patches = _requests(requests, "actualizar")
    fields = {c: F.array_contains("set_fields", c) for c in ("serial", "ubicacion", "user_id", "activo")}
    return patch_rows(t.medidores, "medidor_id", patches, fields, as_of)


def upsert_meters(t: Tables, requests: DataFrame, as_of) -> DataFrame:
    """Bulk load keyed by serial: update the location of known serials, insert the others."""
    rows = _requests(requests, "crear").where(~is_blank("serial"))
    latest = rows.groupBy("serial").agg(
        F.max_by(F.struct("seq", "ubicacion", "user_id"), F.col("seq")).alias("r")
    ).select("serial", "r.seq", "r.ubicacion", "r.user_id")
    known = t.medidores.select("serial").distinct()
    updates = latest.join(known, "serial", "left_semi").select(
        "serial", "seq", "ubicacion", F.array(F.lit("ubicacion")).alias("set_fields"))
    patched = patch_rows(t.medidores.withColumnRenamed("serial", "_key").withColumn("serial", F.col("_key")),
                         "_key", updates.withColumnRenamed("serial", "_key"),
                         {"ubicacion": F.lit(True)}, as_of).drop("_key")
    patched = patched.select(*t.medidores.columns)
    inserts = assign_ids(latest.join(known, "serial", "left_anti"), ["seq"], "medidor_id",
                         max_key(t.medidores, "medidor_id"))
    now = ts_literal(as_of)
    new = inserts.select("medidor_id", "serial", "ubicacion", "user_id", F.lit(True).alias("activo"),
                         now.alias("created_at"), now.alias("updated_at"))
    return patched.unionByName(new)


def insert_new_meters(t: Tables, requests: DataFrame, as_of) -> DataFrame:
    """Bulk load keyed by serial that only adds: meters stored before stay as they are.

    Of rows with the same new serial the first in ``seq`` order counts, so loading again changes nothing.
    """
    rows = _requests(requests, "crear").where(~is_blank("serial"))
    first = rows.groupBy("serial").agg(F.min_by(F.struct("seq", "ubicacion", "user_id"), F.col("seq")).alias("r"))
    fresh = first.select("serial", "r.*").join(t.medidores.select("serial").distinct(), "serial", "left_anti")
    now = ts_literal(as_of)
    new = assign_ids(fresh, ["seq"], "medidor_id", max_key(t.medidores, "medidor_id")).select(
        "medidor_id", "serial", "ubicacion", "user_id", F.lit(True).alias("activo"), now.alias("created_at"),
        now.alias("updated_at"))
    return t.medidores.unionByName(new)


# Users ---------------------------------------------------------------------------------------

def register_user_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Admin-only creation in ``seq`` order: forbidden, missing_field, email_taken (any letter case), creado."""
    req = _requests(requests, "crear").select("seq", "submitter_role", "nombre", "email", "telefono", "rol",
                                              "zona_id")
    stored = t.usuarios.where(F.col("email").isNotNull()).select(F.lower("email").alias("_email")).distinct() \
        .withColumn("_taken", F.lit(True))
    j = (req.withColumn("_email", F.lower("email")).join(stored, "_email", "left")
         .withColumn("_forbidden", ~is_admin_role("submitter_role"))
         .withColumn("_missing", is_empty("nombre") | is_empty("email")))
    first = (j.where(~F.col("_forbidden") & ~F.col("_missing") & F.col("_taken").isNull())
             .groupBy("_email").agg(F.min("seq").alias("_first")))
    j = j.join(first, "_email", "left")
    estado = (F.when(F.col("_forbidden"), F.lit("forbidden")).when(F.col("_missing"), F.lit("missing_field"))
              .when(F.col("_taken").isNotNull() | (F.col("seq") > F.col("_first")), F.lit("email_taken"))
              .otherwise(F.lit("creado")))
    j = j.withColumn("estado", estado)
    created = assign_ids(j.where(F.col("estado") == "creado").select("seq"), ["seq"], "user_id",
                         max_key(t.usuarios, "user_id"))
    made = F.col("estado") == "creado"
    return j.join(created, "seq", "left").select(
        "seq", "estado", "user_id", "nombre",
        F.when(made, F.col("_email")).otherwise(F.col("email")).alias("email"), "telefono",
        F.when(made, F.coalesce("rol", F.lit(ROLE_READER))).otherwise(F.col("rol")).alias("rol"),
        "zona_id", F.when(made, F.lit(True)).alias("activo"))


def update_user_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """User patch requests with their decision: forbidden, not_found or ok."""
    req = _requests(requests, "actualizar")
    found = t.usuarios.select("user_id", F.lit(True).alias("_found"))
    j = req.join(found, "user_id", "left")
    estado = (F.when(~(is_admin_role("submitter_role") | owns("user_id", "submitter_id")), F.lit("forbidden"))
              .when(F.col("_found").isNull(), F.lit("not_found")).otherwise(F.lit(OK)))
    return j.withColumn("estado", estado)


def update_users(t: Tables, outcomes: DataFrame, as_of) -> DataFrame:
    """Allowed user patches: name (non-blank) and phone by self or admin; zone and flag by admins only."""
    ok = outcomes.where(F.col("estado") == OK)
    admin = is_admin_role("submitter_role")
    fields = {
        "nombre": F.array_contains("set_fields", "nombre") & ~is_blank("nombre"),
        "telefono": F.array_contains("set_fields", "telefono"),
        "zona_id": F.array_contains("set_fields", "zona_id") & admin,
        "activo": F.array_contains("set_fields", "activo") & admin,
    }
    return patch_rows(t.usuarios, "user_id", ok, fields, as_of, touched=ok)


def deactivate_user_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Decision for each user deactivation: forbidden, self_delete, not_found or ok."""
    req = _requests(requests, "desactivar").select("seq", "user_id", "submitter_id", "submitter_role")
    found = t.usuarios.select("user_id", F.lit(True).alias("_found"))
    j = req.join(found, "user_id", "left")
    estado = (F.when(~is_admin_role("submitter_role"), F.lit("forbidden"))
              .when(owns("user_id", "submitter_id"), F.lit("self_delete"))
              .when(F.col("_found").isNull(), F.lit("not_found")).otherwise(F.lit(OK)))
    return j.select("seq", "user_id", estado.alias("estado"))


def deactivate_users(t: Tables, outcomes: DataFrame, as_of) -> DataFrame:
    """Soft delete of the users with an allowed request."""
    return _soft_delete(t.usuarios, "user_id", outcomes, as_of)


# Declared constraints ------------------------------------------------------------------------

NOT_NULL = {"zonasrurales": ["nombre_zona"], "usuarios": ["nombre"], "medidores": ["serial"],
            "lecturas": ["fecha", "valor"], "alertas": ["tipo", "fecha"], "reportes": ["tipo_reporte", "fecha_generacion"]}
UNIQUE = {"usuarios": ["email"], "medidores": ["serial"]}
FOREIGN = {"medidores": [("user_id", "usuarios")], "usuarios": [("zona_id", "zonasrurales")],
           "lecturas": [("medidor_id", "medidores")], "alertas": [("lectura_id", "lecturas")],
           "reportes": [("user_id", "usuarios")]}
ORPHAN_BROADCAST_ROWS = 1_000_000
# Declared maximum text lengths.
MAX_LENGTH = {"zonasrurales": {"nombre_zona": 100, "comuna": 100, "region": 100},
              "usuarios": {"nombre": 100, "email": 100, "telefono": 20, "rol": 20},
              "medidores": {"serial": 50}, "alertas": {"tipo": 50}, "reportes": {"tipo_reporte": 50}}


def check_constraints(t: Tables) -> DataFrame:
    """Every (table, row key, rule) broken among the six stored tables; clean rows give nothing."""
    parts = []

    def rows(df: DataFrame, table: str, key: str, rule: Column) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                         rule.alias("rule"))

    for table, key in PRIMARY_KEYS.items():
        df = t.table(table)
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(rows(dup, table, key, F.lit("pk_duplicate")))
        # All rules that a row breaks by itself take one scan.
        broken = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, [])]
        broken += [F.when(F.char_length(c) > n, F.lit(f"length:{c}")) for c, n in MAX_LENGTH.get(table, {}).items()]
        if table == "lecturas":
            broken.append(F.when(F.col("valor") < 0, F.lit("check:valor")))
        parts.append(rows(df, table, key, F.explode(F.array_compact(F.array(*broken)))))
        for c in UNIQUE.get(table, []):
            shared = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")) \
                .where(F.col("_n") > 1).select(c)
            parts.append(rows(df.join(shared, c, "left_semi"), table, key, F.lit(f"unique:{c}")))
        for c, parent in FOREIGN.get(table, []):
            # Orphan values first (distinct values, map-side combined), then the rows holding them:
            # the child table is only filtered, never shuffled.
            pk = PRIMARY_KEYS[parent]
            values = df.where(F.col(c).isNotNull()).select(c).distinct()
            missing = values.join(t.table(parent).select(F.col(pk).alias(c)), c, "left_anti")
            orphans = df.join(checked_broadcast(missing, ORPHAN_BROADCAST_ROWS), c, "left_semi")
            parts.append(rows(orphans, table, key, F.lit(f"fk:{c}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def declared_columns(table: str) -> list[str]:
    """Column names of a stored table in declared order."""
    return [f.name for f in SCHEMAS[table].fields]


# Ordered meter patches with checks ------------------------------------------------------------

SEQ_CHUNK = 1 << 16


def _chunk(seq: str = "seq") -> Column:
    return F.call_function("div", F.col(seq), F.lit(SEQ_CHUNK))


def _value_before(requests: DataFrame, events: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """For each request, the ``value`` of its ``key`` set by the last event with a smaller ``seq``.

    Requests and events are merged per (key, seq chunk) and scanned by a running
    ``last`` (the value is wrapped in a struct so a null value still counts as
    set; an event at the request's own ``seq`` sorts after it).  A request with
    no earlier event in its chunk takes the value carried from the key's
    earlier chunks, found on a table of one row per (key, chunk).
    """
    wrapped = F.struct(F.col(value).alias("v"))
    merged = (requests.select(key, "seq", F.lit(0).alias("_kind"), F.lit(None).alias("_v"))
              .unionByName(events.select(key, "seq", F.lit(1).alias("_kind"), wrapped.alias("_v")))
              .withColumn("_c", _chunk()))
    w = Window.partitionBy(key, "_c").orderBy("seq", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = merged.withColumn("_last", F.last("_v", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    chunk_last = events.groupBy(key, _chunk().alias("_c")).agg(
        F.max_by(wrapped, F.col("seq")).alias("_v"))
    chunks = (local.select(key, "_c").distinct().select(key, "_c", F.lit(None).alias("_v"), F.lit(0).alias("_kind"))
              .unionByName(chunk_last.withColumn("_kind", F.lit(1))))
    # A chunk's request marker sorts before its own events: it carries only earlier chunks.
    cw = Window.partitionBy(key).orderBy("_c", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("_carry", F.last("_v", ignorenulls=True).over(cw)).where(
        F.col("_kind") == 0).select(key, "_c", "_carry")
    out = local.join(carried, [key, "_c"], "left")
    return out.select("seq", F.coalesce("_last", "_carry")["v"].alias(name))


def _holders_before(claims: DataFrame, serial_events: DataFrame) -> DataFrame:
    """For each serial claim ``(seq, serial)``, how many meters hold that serial just before ``seq``.

    A meter holds a serial from the event that sets it until its next serial
    event.  Holdings are counted with a +1/-1 sweep per (serial, seq chunk),
    each chunk starting from the sum of all earlier chunks' changes.
    """
    w = Window.partitionBy("medidor_id").orderBy("seq")
    spans = serial_events.select("serial", F.col("seq").alias("start"), F.lead("seq").over(w).alias("end"))
    points = spans.select("serial", F.col("start").alias("seq"), F.lit(1).alias("_d")).unionByName(
        spans.where(F.col("end").isNotNull()).select("serial", F.col("end").alias("seq"), F.lit(-1).alias("_d")))
    merged = (claims.select("serial", "seq", F.lit(0).alias("_d"), F.lit(0).alias("_kind"))
              .unionByName(points.withColumn("_kind", F.lit(1))).withColumn("_c", _chunk()))
    sweep = Window.partitionBy("serial", "_c").orderBy("seq", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = merged.withColumn("_held", F.sum("_d").over(sweep)).where(F.col("_kind") == 0)
    chunk_sum = points.groupBy("serial", _chunk().alias("_c")).agg(F.sum("_d").alias("_s"))
    chunks = (local.select("serial", "_c").distinct().select("serial", "_c", F.lit(0).cast("bigint").alias("_s"))
              .unionByName(chunk_sum.select("serial", "_c", F.col("_s").cast("bigint"))))
    cw = Window.partitionBy("serial").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.groupBy("serial", "_c").agg(F.sum("_s").alias("_s")).withColumn(
        "_before", F.coalesce(F.sum("_s").over(cw), F.lit(0)))
    out = local.join(before.select("serial", "_c", "_before"), ["serial", "_c"], "left")
    return out.select("seq", (F.col("_held") + F.coalesce("_before", F.lit(0))).alias("_holders"))


def _meter_patch_round(req: DataFrame, meters: DataFrame, ok: DataFrame) -> DataFrame:
    """Statuses of all requests given which earlier requests are taken as applied (``ok``)."""
    applied = req.join(ok.where(F.col("ok")).select("seq"), "seq", "left_semi")
    first = F.lit(-1).cast("bigint")
    owner_events = meters.select("medidor_id", F.col("user_id").alias("owner"), first.alias("seq")).unionByName(
        applied.where(F.col("_sets_owner")).select("medidor_id", F.col("user_id").alias("owner"), "seq"))
    serial_events = meters.select("medidor_id", "serial", first.alias("seq")).unionByName(
        applied.where(F.col("_sets_serial")).select("medidor_id", "serial", "seq"))
    owner_now = _value_before(req, owner_events, "medidor_id", "owner", "_owner_now")
    claims = req.where(F.col("_sets_serial"))
    own_serial = _value_before(claims, serial_events, "medidor_id", "serial", "_own_serial")
    holders = _holders_before(claims, serial_events)
    taken = (claims.select("seq", "serial").join(own_serial, "seq").join(holders, "seq")
             .where(F.col("_holders") - F.when(F.col("_own_serial") == F.col("serial"), 1).otherwise(0) > 0)
             .select("seq", F.lit(True).alias("_taken")))
    j = req.join(owner_now, "seq", "left").join(taken, "seq", "left")
    estado = (F.when(~F.col("_found"), F.lit("not_found"))
              .when(~(is_admin_role("submitter_role") | owns("_owner_now", "submitter_id")), F.lit("forbidden"))
              .when(~F.col("_sets_any"), F.lit("empty_patch"))
              .when(F.col("_taken").isNotNull(), F.lit("serial_taken"))
              .otherwise(F.lit(OK)))
    return j.select("seq", estado.alias("estado"), (estado == OK).alias("ok"))


def meter_patch_fields() -> dict[str, Column]:
    """Which of the named fields a meter patch sets: serial and location unless null or empty
    (spaces are text), activo, and the owner for admins only."""
    def named(field: str) -> Column:
        return F.coalesce(F.array_contains("set_fields", field), F.lit(False))

    return {
        "serial": named("serial") & ~is_empty("serial"),
        "ubicacion": named("ubicacion") & ~is_empty("ubicacion"),
        "user_id": named("user_id") & F.coalesce(is_admin_role("submitter_role"), F.lit(False)),
        "activo": named("activo"),
    }


def update_meter_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Meter patches applied one at a time in ``seq`` order; the outcome of every request.

    A request's checks depend only on requests with a smaller ``seq`` (the
    owner it sees, the serials other meters hold).  Each round recomputes every
    status from the previous round's applied set with running-value sweeps per
    meter and per serial (linear, no request-by-event pairs); after
    round k the first k links of every dependency chain are final, so the
    rounds stop when no status changes.  Each round's statuses are written to
    the checkpoint folder, so the plan does not grow with the rounds.
    """
    spark = requests.sparkSession
    from caudal.session import checkpoint_root

    checkpoint_root(spark)
    fields = meter_patch_fields()
    meters = t.medidores.select("medidor_id", "serial", "user_id")
    req = (_requests(requests, "actualizar")
           .join(meters.select("medidor_id", F.lit(True).alias("_found")), "medidor_id", "left")
           .select("seq", "medidor_id", "submitter_id", "submitter_role", "serial", "ubicacion", "user_id",
                   "activo", "set_fields", F.coalesce("_found", F.lit(False)).alias("_found"))
           .withColumns({"_sets_serial": fields["serial"], "_sets_owner": fields["user_id"],
                         "_sets_any": reduce(or_, fields.values())})
           .checkpoint(eager=True))
    statuses = req.select("seq", F.lit(OK).alias("estado"), F.col("_found").alias("ok")).checkpoint(eager=True)
    while True:
        nxt = _meter_patch_round(req, meters, statuses).checkpoint(eager=True)
        changed = nxt.alias("a").join(statuses.alias("b"), "seq").where(
            F.col("a.estado") != F.col("b.estado")).limit(1).count()
        statuses = nxt
        if changed == 0:
            break
    return req.join(statuses, "seq").select("seq", "medidor_id", "estado", "submitter_role", "serial", "ubicacion",
                                            "user_id", "activo", "set_fields")


def update_meters(t: Tables, outcomes: DataFrame, as_of) -> DataFrame:
    """Apply the allowed meter patches."""
    ok = outcomes.where(F.col("estado") == OK)
    return patch_rows(t.medidores, "medidor_id", ok, meter_patch_fields(), as_of, touched=ok)


def duplicate_readings(t: Tables) -> DataFrame:
    """Readings stored more than once under different ids (same meter, fecha and valor).

    One row per stored copy with the id of the first copy and the number of
    copies.  Copies are found by one aggregate keyed by (meter, time, value), so
    no meter's readings are gathered in one place.
    """
    key = ["medidor_id", "fecha", "valor"]
    readings = t.lecturas.where(F.col("medidor_id").isNotNull()).select("lectura_id", *key)
    groups = readings.groupBy(*key).agg(F.count(F.lit(1)).alias("copias"),
                                        F.min("lectura_id").alias("primera_lectura_id")).where(F.col("copias") > 1)
    return readings.join(groups, key).select("lectura_id", "medidor_id", "fecha", "valor", "primera_lectura_id",
                                             "copias")


def near_duplicate_keys(t: Tables) -> DataFrame:
    """Rows whose natural key equals another row's once case and outer spaces are ignored.

    Serials and emails are compared trimmed and lower-cased; zones by
    (nombre_zona, comuna, region) as stored, a missing comuna or region matching
    a missing one.  Each row that is not the first of
    its group (smallest key) is listed with that first row's key as
    ``canonical_key``; groups are found by one aggregate, never as pairs.
    """
    def folded(df: DataFrame, table: str, key: str, natural: list[Column], rule: str) -> DataFrame:
        keyed = df.select(F.col(key).alias("row_key"),
                          F.struct(*[c.alias(f"k{i}") for i, c in enumerate(natural)]).alias("_nk"))
        groups = keyed.groupBy("_nk").agg(F.min("row_key").alias("canonical_key"), F.count(F.lit(1)).alias("_n"))
        return keyed.join(groups.where(F.col("_n") > 1), "_nk").where(F.col("row_key") != F.col("canonical_key")) \
            .select(F.lit(table).alias("table_name"), "row_key", "canonical_key", F.lit(rule).alias("rule"))

    def fold(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    serials = folded(t.medidores.where(F.col("serial").isNotNull()), "medidores", "medidor_id",
                     [fold("serial")], "serial_folded")
    emails = folded(t.usuarios.where(F.col("email").isNotNull()), "usuarios", "user_id",
                    [fold("email")], "email_folded")
    zones = folded(t.zonas, "zonasrurales", "zona_id",
                   [F.col("nombre_zona"), F.col("comuna"), F.col("region")], "zone_repeat")
    return serials.unionByName(emails).unionByName(zones)


def merged_duplicates(t: Tables) -> DataFrame:
    """Rows to remove or to point elsewhere when repeated zones and readings are merged.

    ``table_name``, ``row_key`` and ``kept_id``, the zone or reading that stays.  Zones repeat when name,
    comuna and region do, readings when meter, time and value do; the row with the least id stays.
    """
    same = ["nombre_zona", "comuna", "region"]
    first = F.min("zona_id").over(Window.partitionBy(*same))  # zones are few, and a repeated zone has few rows
    zones = t.zonas.select("zona_id", first.alias("kept_id")).where("zona_id <> kept_id")
    readings = duplicate_readings(t).select("lectura_id", F.col("primera_lectura_id").alias("kept_id")).where("lectura_id <> kept_id")
    users = t.usuarios.select("user_id", "zona_id").join(F.broadcast(zones), "zona_id")
    alerts = t.alertas.select("alerta_id", "lectura_id").join(readings, "lectura_id")
    parts = {"zonasrurales": (zones, "zona_id"), "lecturas": (readings, "lectura_id"), "usuarios": (users, "user_id"), "alertas": (alerts, "alerta_id")}
    found = [df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "kept_id") for name, (df, key) in parts.items()]
    return reduce(DataFrame.unionByName, found)


def without_merged(table: DataFrame, name: str, merged: DataFrame) -> DataFrame:
    """``table`` after ``merged_duplicates``: removed rows are gone, and references name the rows kept."""
    mine = checked_broadcast(merged.where(F.col("table_name") == name).select(F.col("row_key").alias("_key"), "kept_id"), FEW_KEYS)
    key = PRIMARY_KEYS[name]
    if name in ("zonasrurales", "lecturas"):
        return table.join(mine, F.col(key) == F.col("_key"), "left_anti")
    reference = {"usuarios": "zona_id", "alertas": "lectura_id"}[name]
    return table.join(mine, F.col(key) == F.col("_key"), "left").select(
        *[F.coalesce("kept_id", reference).alias(c) if c == reference else F.col(c) for c in table.columns])
