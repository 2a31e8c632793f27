"""Schemas of the landed feed and of the two stored tables.

Column names and labels are Spanish because they are the data contract that
dashboards and downstream users read; function names are English.
"""

from pyspark.sql import types as T

FEED_PAGES = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("attempts", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

# Text columns of a posting, in table order, and the feed key each comes from.
TEXT_COLUMNS = [
    "codigo_vacante", "titulo_vacante", "descripcion_vacante", "nivel_estudios",
    "rango_salarial", "departamento", "municipio", "tipo_contrato", "cargo",
]
COUNT_COLUMNS = ["cantidad_vacantes", "meses_experiencia_cargo"]
FLAG_COLUMNS = ["teletrabajo", "discapacidad", "hidrocarburos", "plaza_practica"]
DATE_COLUMNS = ["fecha_vencimiento", "fecha_publicacion"]

POSTINGS = T.StructType([
    T.StructField("codigo_vacante", T.StringType(), False),
    T.StructField("titulo_vacante", T.StringType(), True),
    T.StructField("descripcion_vacante", T.StringType(), True),
    T.StructField("nivel_estudios", T.StringType(), True),
    T.StructField("rango_salarial", T.StringType(), True),
    T.StructField("departamento", T.StringType(), True),
    T.StructField("municipio", T.StringType(), True),
    T.StructField("tipo_contrato", T.StringType(), True),
    T.StructField("cantidad_vacantes", T.IntegerType(), True),
    T.StructField("cargo", T.StringType(), True),
    T.StructField("sector_economico", T.StringType(), True),
    T.StructField("teletrabajo", T.IntegerType(), False),
    T.StructField("discapacidad", T.IntegerType(), False),
    T.StructField("hidrocarburos", T.IntegerType(), False),
    T.StructField("plaza_practica", T.IntegerType(), False),
    T.StructField("meses_experiencia_cargo", T.IntegerType(), True),
    T.StructField("fecha_vencimiento", T.DateType(), True),
    T.StructField("fecha_publicacion", T.DateType(), True),
    T.StructField("fecha_carga", T.TimestampType(), False),
])
POSTING_COLUMNS = [f.name for f in POSTINGS.fields]
# The 17 feed-derived columns besides the key (everything but fecha_carga).
POSTING_VALUE_COLUMNS = [c for c in POSTING_COLUMNS if c not in ("codigo_vacante", "fecha_carga")]

PROVIDERS = T.StructType([
    T.StructField("codigo_vacante", T.StringType(), False),
    T.StructField("nombre_prestador", T.StringType(), True),
    T.StructField("url_detalle_vacante", T.StringType(), True),
])
PROVIDER_COLUMNS = [f.name for f in PROVIDERS.fields]

SCHEMAS = {"feed_pages": FEED_PAGES, "postings": POSTINGS, "providers": PROVIDERS}

# Columns of the listing screen, in display order.
LISTING_COLUMNS = [
    "codigo_vacante", "titulo_vacante", "cargo", "departamento", "municipio",
    "rango_salarial", "tipo_contrato", "nivel_estudios", "cantidad_vacantes",
    "fecha_publicacion", "fecha_vencimiento",
]

# Feed keys of the raw records, upper case as the feed writes them.
FEED_KEYS = [c.upper() for c in POSTING_COLUMNS if c != "fecha_carga"]
PROVIDER_LIST_KEY = "DETALLES_PRESTADOR"
