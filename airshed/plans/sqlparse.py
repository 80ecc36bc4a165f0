"""Reference SQL for parsing raw NDJSON lines, as DuckDB JSON functions.

States independently what ``airshed.sources.ndjson.parse_lines`` returns, so
tests can compare the two.
"""

from __future__ import annotations

_CLEAN = ("CASE WHEN starts_with(x, chr(65279)) THEN substr(x, 2) ELSE x END")
_NO_CR = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
CLEAN_TEXT_SQL = _CLEAN.replace("x", f"({_NO_CR})")

KIND_SQL = ("CASE WHEN regexp_full_match(text, '\\s*') THEN 'blank' "
            "WHEN json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT' THEN 'object' "
            "ELSE 'corrupt' END")

# Cleaned text, kind and JSON of every line of upload_lines.
CLASSIFIED_LINES_SQL = f"""
SELECT file_name, line_no, line, text, kind,
       CASE WHEN kind = 'object' THEN CAST(text AS JSON) END AS j
FROM (SELECT file_name, line_no, line, text, {KIND_SQL} AS kind
      FROM (SELECT file_name, line_no, line, {CLEAN_TEXT_SQL} AS text FROM upload_lines) a) b
"""


def _s(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


def _d(j: str, path: str, text: bool = False) -> str:
    out = (f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
           f"THEN CAST(json_extract_string({j}, '{path}') AS DOUBLE)")
    if text:
        out += (f" WHEN json_type({j}, '{path}') = 'VARCHAR' AND regexp_full_match("
                f"json_extract_string({j}, '{path}'), "
                "'\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
                f"THEN TRY_CAST(trim(json_extract_string({j}, '{path}')) AS DOUBLE)")
    return out + " END"


def _obj(j: str, path: str) -> str:
    return f"json_type({j}, '{path}') = 'OBJECT'"


PARSED_FIELDS_SQL = f"""
  {_s('j', '$.location')} AS location, {_s('j', '$.city')} AS city,
  {_s('j', '$.country')} AS country, {_s('j', '$.parameter')} AS parameter,
  {_d('j', '$.value', True)} AS value, {_s('j', '$.unit')} AS unit,
  CASE WHEN {_obj('j', '$.date')} THEN struct_pack(utc := {_s('j', '$.date.utc')},
       "local" := {_s('j', '$.date.local')}) END AS "date",
  CASE WHEN {_obj('j', '$.coordinates')} THEN struct_pack(latitude := {_d('j', '$.coordinates.latitude')},
       longitude := {_d('j', '$.coordinates.longitude')}) END AS coordinates,
  CASE WHEN {_obj('j', '$.averaging_period')} THEN struct_pack("value" := {_d('j', '$.averaging_period.value')},
       unit := {_s('j', '$.averaging_period.unit')}) END AS averaging_period,
  {_s('j', '$.source_name')} AS source_name, {_s('j', '$.source_type')} AS source_type,
  CASE WHEN json_type(j, '$.mobile') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.mobile') AS BOOLEAN) END AS mobile,
  CASE WHEN json_type(j, '$.attribution') = 'ARRAY' THEN list_transform(
       CAST(json_extract(j, '$.attribution[*]') AS JSON[]),
       lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(name := {_s('e', '$.name')},
                 url := {_s('e', '$.url')}) END) END AS attribution,
  {_s('j', '$.qc_flag')} AS qc_flag
"""

# One parsed row per non-blank line of upload_lines.
PARSED_LINES_SQL = f"""
SELECT file_name, line_no, {PARSED_FIELDS_SQL},
       CASE WHEN kind = 'corrupt' THEN text END AS corrupt_line
FROM ({CLASSIFIED_LINES_SQL}) c WHERE kind <> 'blank'
"""
