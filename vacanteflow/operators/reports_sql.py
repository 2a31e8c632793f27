"""Reference SQL (DuckDB dialect) for the reports, over views ``postings`` and ``providers``.

Used by the tests to check each Spark report against an independent engine.
Sums are cast to BIGINT and NULL ordering is spelled out, since DuckDB's
defaults differ from Spark's.
"""

POSTINGS_SUMMARY = """
SELECT count(*) AS total_vacantes,
       CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
       count(*) FILTER (WHERE teletrabajo = 1) AS con_teletrabajo,
       count(*) FILTER (WHERE discapacidad = 1) AS para_discapacidad
FROM postings
"""


def _count_by(key: str, where: str = "", top: int | None = None, keep_null: bool = False) -> str:
    conds = [] if keep_null else [f"{key} IS NOT NULL"]
    if where:
        conds.append(where)
    where_sql = ("WHERE " + " AND ".join(conds)) if conds else ""
    limit = f"LIMIT {top}" if top else ""
    return f"""
SELECT {key}, count(*) AS total FROM postings {where_sql}
GROUP BY {key} ORDER BY total DESC, {key} ASC NULLS FIRST {limit}
"""


POSTINGS_PER_DEPARTMENT = _count_by("departamento")
POSTINGS_PER_SALARY_BAND = _count_by("rango_salarial")
POSTINGS_PER_EDUCATION_LEVEL = _count_by("nivel_estudios")
TOP_15_SECTORS = _count_by("sector_economico", top=15)
POSTINGS_PER_CONTRACT_TYPE = _count_by("tipo_contrato")
DISABILITY_POSTINGS_TOP_15_DEPARTMENTS = _count_by("departamento", "discapacidad = 1", 15, keep_null=True)
TELEWORK_POSTINGS_TOP_10_SECTORS = _count_by("sector_economico", "teletrabajo = 1", 10)
DISABILITY_POSTINGS_PER_EDUCATION_LEVEL = _count_by("nivel_estudios", "discapacidad = 1")

# The listing check filters on the most frequent department and education level.
_TOP_DEPARTMENT = ("(SELECT departamento FROM postings WHERE departamento IS NOT NULL "
                   "GROUP BY departamento ORDER BY count(*) DESC, departamento LIMIT 1)")
_TOP_EDUCATION = ("(SELECT nivel_estudios FROM postings WHERE nivel_estudios IS NOT NULL "
                  "GROUP BY nivel_estudios ORDER BY count(*) DESC, nivel_estudios LIMIT 1)")

LISTING_COUNT_TOP_DEPARTMENT_AND_EDUCATION = f"""
SELECT count(*) AS total FROM postings
WHERE departamento = {_TOP_DEPARTMENT} AND nivel_estudios = {_TOP_EDUCATION}
"""

LISTING_PAGE_2_TOP_DEPARTMENT = f"""
SELECT codigo_vacante, titulo_vacante, cargo, departamento, municipio, rango_salarial, tipo_contrato,
       nivel_estudios, cantidad_vacantes, fecha_publicacion, fecha_vencimiento
FROM postings WHERE departamento = {_TOP_DEPARTMENT}
ORDER BY fecha_publicacion DESC NULLS LAST, codigo_vacante ASC
LIMIT 20 OFFSET 20
"""

# The trend check is taken as of the day of the latest feed landing.
DAILY_TREND_AS_OF_LATEST_LANDING = """
SELECT strftime(fecha_publicacion, '%Y-%m-%d') AS fecha, count(*) AS total,
       CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas
FROM postings
WHERE fecha_publicacion IS NOT NULL
  AND fecha_publicacion >= (SELECT CAST(max(fetched_at) AT TIME ZONE 'UTC' AS DATE) FROM feed_pages) - INTERVAL 60 DAY
GROUP BY fecha_publicacion ORDER BY fecha_publicacion
"""

TOP_30_MUNICIPALITIES = """
SELECT municipio, departamento, count(*) AS total, CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas
FROM postings WHERE municipio IS NOT NULL
GROUP BY municipio, departamento
ORDER BY total DESC, municipio ASC NULLS FIRST, departamento ASC NULLS FIRST LIMIT 30
"""

POSTINGS_PER_DEPARTMENT_AND_SALARY_BAND = """
SELECT departamento, rango_salarial, count(*) AS total FROM postings
WHERE departamento IS NOT NULL AND rango_salarial IS NOT NULL AND rango_salarial <> 'A Convenir'
GROUP BY departamento, rango_salarial ORDER BY departamento, total DESC, rango_salarial
"""

POSTINGS_PER_EDUCATION_AND_EXPERIENCE = """
SELECT nivel_estudios,
       CASE WHEN meses_experiencia_cargo = 0 THEN 'Sin experiencia'
            WHEN meses_experiencia_cargo BETWEEN 1 AND 6 THEN '1-6 meses'
            WHEN meses_experiencia_cargo BETWEEN 7 AND 12 THEN '7-12 meses'
            WHEN meses_experiencia_cargo BETWEEN 13 AND 24 THEN '1-2 años'
            WHEN meses_experiencia_cargo BETWEEN 25 AND 60 THEN '2-5 años'
            ELSE 'Más de 5 años' END AS rango_experiencia,
       count(*) AS total
FROM postings WHERE nivel_estudios IS NOT NULL AND meses_experiencia_cargo IS NOT NULL
GROUP BY 1, 2 ORDER BY nivel_estudios, total DESC, rango_experiencia
"""

INCLUSION_FLAG_SUMS = """
SELECT CAST(sum(discapacidad) AS BIGINT) AS vacantes_discapacidad,
       CAST(sum(teletrabajo) AS BIGINT) AS vacantes_teletrabajo,
       CAST(sum(hidrocarburos) AS BIGINT) AS vacantes_hidrocarburos,
       CAST(sum(plaza_practica) AS BIGINT) AS plazas_practica,
       count(*) AS total
FROM postings
"""

TOP_15_SECTOR_GAP = """
SELECT sector_economico, total_vacantes, total_plazas, departamentos, municipios,
       CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10.0 END AS experiencia_promedio
FROM (
  SELECT sector_economico, count(*) AS total_vacantes, CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
         count(DISTINCT departamento) AS departamentos, count(DISTINCT municipio) AS municipios,
         CAST(sum(meses_experiencia_cargo) AS BIGINT) AS s, count(meses_experiencia_cargo) AS n
  FROM postings WHERE sector_economico IS NOT NULL GROUP BY sector_economico
) ORDER BY total_vacantes DESC, sector_economico LIMIT 15
"""

_PROVIDER_PAIRS = """
  (SELECT DISTINCT nombre_prestador, codigo_vacante FROM providers WHERE nombre_prestador IS NOT NULL) pr
  JOIN postings po USING (codigo_vacante)
"""

PROVIDER_REACH = f"""
SELECT nombre_prestador, count(*) AS total_vacantes, CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
       count(DISTINCT departamento) AS departamentos_cubiertos
FROM {_PROVIDER_PAIRS} GROUP BY nombre_prestador ORDER BY total_vacantes DESC, nombre_prestador
"""

TOP_15_PROVIDERS = PROVIDER_REACH + " LIMIT 15"

PROVIDER_DEPARTMENT_POSTINGS = f"""
SELECT nombre_prestador, departamento, count(*) AS postings, CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas
FROM {_PROVIDER_PAIRS} GROUP BY nombre_prestador, departamento
ORDER BY nombre_prestador, departamento NULLS FIRST
"""

DEPARTMENT_DASHBOARD = """
SELECT departamento, count(*) AS total, CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas,
       count(*) FILTER (WHERE teletrabajo = 1) AS con_teletrabajo,
       count(*) FILTER (WHERE discapacidad = 1) AS para_discapacidad,
       count(DISTINCT municipio) AS municipios
FROM postings GROUP BY departamento ORDER BY total DESC, departamento NULLS FIRST
"""

ORPHAN_PROVIDER_ROWS = """
SELECT codigo_vacante, nombre_prestador, url_detalle_vacante FROM providers pr
WHERE NOT EXISTS (SELECT 1 FROM postings po WHERE po.codigo_vacante = pr.codigo_vacante)
"""

POSTING_RULE_BREAKS = """
SELECT codigo_vacante, 'flag_fuera_de_rango' AS regla FROM postings
WHERE teletrabajo NOT IN (0, 1) OR discapacidad NOT IN (0, 1) OR hidrocarburos NOT IN (0, 1) OR plaza_practica NOT IN (0, 1)
UNION ALL
SELECT codigo_vacante, 'meses_negativos' FROM postings WHERE meses_experiencia_cargo < 0
UNION ALL
SELECT codigo_vacante, 'vence_antes_de_publicar' FROM postings WHERE fecha_vencimiento < fecha_publicacion
"""

EXPIRY_BY_DEPARTMENT_AS_OF_LATEST_LANDING = """
WITH d AS (SELECT CAST(max(fetched_at) AT TIME ZONE 'UTC' AS DATE) AS as_of FROM feed_pages)
SELECT departamento, count(*) AS total,
       count(*) FILTER (WHERE fecha_vencimiento < as_of) AS vencidas,
       count(*) FILTER (WHERE fecha_vencimiento >= as_of) AS vigentes,
       count(*) FILTER (WHERE fecha_vencimiento IS NULL) AS sin_vencimiento
FROM postings, d GROUP BY departamento ORDER BY total DESC, departamento NULLS FIRST
"""
