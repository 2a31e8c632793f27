"""Brute-force, single-process reading of the feed rules, used to check the Spark jobs.

Works record by record in plain Python over the raw page bodies, independently
of the Spark expressions, on tables small enough for one process.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

FLAGS = ["TELETRABAJO", "DISCAPACIDAD", "HIDROCARBUROS", "PLAZA_PRACTICA"]
TEXTS = ["CODIGO_VACANTE", "TITULO_VACANTE", "DESCRIPCION_VACANTE", "NIVEL_ESTUDIOS", "RANGO_SALARIAL",
         "DEPARTAMENTO", "MUNICIPIO", "TIPO_CONTRATO", "CARGO"]
COUNTS = ["CANTIDAD_VACANTES", "MESES_EXPERIENCIA_CARGO"]
DATES = ["FECHA_VENCIMIENTO", "FECHA_PUBLICACION"]
_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_INT_TEXT = re.compile("^[" + re.escape(_WS) + "]*[+-]?[0-9]+[" + re.escape(_WS) + "]*$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
_ABSENT = object()


def load_feed(location: str) -> list[dict]:
    return pq.read_table(f"{location}/feed_pages.parquet").to_pylist()


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def usable(doc) -> bool:
    return isinstance(doc, dict) and ("resultados" not in doc or isinstance(doc["resultados"], list))


def chosen_pages(feed: list[dict]) -> dict:
    best = {}
    for row in feed:
        doc = parse(row["body"])
        if not usable(doc):
            continue
        key = (row["run_id"], row["page"])
        rank = (row["fetched_at"], row["body"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, doc)
    return {k: v[1] for k, v in best.items()}


def records(feed: list[dict]) -> list[tuple]:
    out = []
    for (run, page), doc in sorted(chosen_pages(feed).items()):
        for pos, rec in enumerate(doc.get("resultados", [])):
            out.append((run, page, pos, rec))
    return out


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def falsy(x) -> bool:
    if x is _ABSENT or x is None or x is False:
        return True
    if is_number(x):
        return x == 0
    return x in ("", [], {}) if isinstance(x, (str, list, dict)) else False


def in_int(n):
    return n if -2**31 <= n < 2**31 else None


def text(x):
    if x is _ABSENT or x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def count(x):
    if is_number(x):
        if isinstance(x, float) and x != int(x):
            return None
        return in_int(int(x))
    if isinstance(x, str) and _INT_TEXT.match(x):
        return in_int(int(x.strip(_WS)))
    return None


def flag(x):
    if falsy(x):
        return 0
    if x is True:
        return 1
    if is_number(x):
        return in_int(int(x))
    if isinstance(x, str) and _INT_TEXT.match(x):
        return in_int(int(x.strip(_WS)))
    return None


def date(x):
    if not isinstance(x, str) or x == "":
        return None
    head = x[:10]
    if not _DATE.match(head) or head[:4] == "0000":
        return None
    y, m, d = (int(p) for p in head.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


REPAIRS = [("\u00c3\u00b3", "\u00f3"), ("\u00c3\u00ad", "\u00ed"), ("\u00c3\u00a9", "\u00e9"),
           ("\u00c3\u00ba", "\u00fa"), ("\u00c3\u00a1", "\u00e1"), ("\u00c3", "\u00cd")]


def sector(x):
    if not isinstance(x, str) or x == "":
        return None
    for bad, good in REPAIRS:
        x = x.replace(bad, good)
    return x.strip(_WS)


def get(rec, key):
    return rec.get(key, _ABSENT)


def classify(rec) -> tuple:
    """(code, status, walked providers)"""
    if not isinstance(rec, dict):
        return None, "rejected", []
    code = get(rec, "CODIGO_VACANTE")
    if falsy(code):
        return None, "skipped", []
    code = text(code)
    bad = any(flag(get(rec, f)) is None for f in FLAGS)
    s = get(rec, "SECTOR_ECONOMICO")
    bad = bad or (s is not _ABSENT and s is not None and not falsy(s) and not isinstance(s, str))
    for c in COUNTS:
        v = get(rec, c)
        bad = bad or (v is not _ABSENT and v is not None and count(v) is None)
    if bad:
        return code, "rejected", []
    provs = get(rec, "DETALLES_PRESTADOR")
    if provs is _ABSENT:
        return code, "ok", []
    if not isinstance(provs, list):
        return code, "partial", []
    walked = []
    for p in provs:
        if not isinstance(p, dict):
            return code, "partial", walked
        walked.append((text(get(p, "NOMBRE_PRESTADOR")), text(get(p, "URL_DETALLE_VACANTE"))))
    return code, "ok", walked


def values(rec) -> dict:
    out = {k.lower(): text(get(rec, k)) for k in TEXTS}
    out.update({k.lower(): count(get(rec, k)) for k in COUNTS})
    out.update({k.lower(): flag(get(rec, k)) for k in FLAGS})
    out.update({k.lower(): date(get(rec, k)) for k in DATES})
    out["sector_economico"] = sector(get(rec, "SECTOR_ECONOMICO"))
    return out


def winners(feed: list[dict]) -> dict:
    best = {}
    for run, page, pos, rec in records(feed):
        code, status, walked = classify(rec)
        if status in ("ok", "partial"):
            if code not in best or (run, page, pos) > best[code][0]:
                best[code] = ((run, page, pos), rec, walked)
    return best
