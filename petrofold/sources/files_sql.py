"""SQL (DuckDB dialect) for landed files and stage manifests.

Zip contents have no SQL form; these cover listing, hashing, pending
archives and the manifest views, parsed with DuckDB's JSON functions.
"""

from __future__ import annotations

_BASE = "regexp_extract({c}, '[^/\\\\]*$')"


def _base(c: str) -> str:
    return _BASE.format(c=c)


SCAN_ARCHIVES_SQL = f"""
SELECT path, {_base("path")} AS file_name,
       CASE WHEN regexp_matches({_base("path")}, '^co [0-9]{{4}}')
            THEN CAST(substr({_base("path")}, 4, 4) AS INTEGER) END AS year,
       length, modification_time
FROM archives WHERE suffix({_base("path")}, '.zip')
"""

CONTENT_HASH_SQL = "SELECT path, sha256(content) AS sha256 FROM archives"

PENDING_ARCHIVES_SQL = f"""
SELECT path, regexp_replace({_base("path")}, '\\.zip$', '') || '.mdb' AS expected_db FROM archives
WHERE regexp_replace({_base("path")}, '\\.zip$', '') || '.mdb' NOT IN (SELECT {_base("path")} FROM extracted_files)
"""

_VALID = """
  SELECT * FROM manifest_files WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""


def _entries(valid: str) -> str:
    """One row per hash key of the manifests selected by ``valid``."""
    return f"""
WITH v AS ({valid}),
k AS (SELECT path, stage, written_at, body, unnest(json_keys(body)) AS sha256 FROM v),
e AS (SELECT path, stage, written_at, sha256, json_extract(body, '$."' || sha256 || '"') AS j FROM k)
SELECT path, stage, written_at, sha256,
       CASE WHEN regexp_full_match(trim(j ->> '$.year'), '[0-9]+') THEN CAST(trim(j ->> '$.year') AS INTEGER) END AS year,
       TRY_CAST(j ->> '$.timestamp' AS TIMESTAMP) AS timestamp,
       j ->> '$.path' AS entry_path, j ->> '$.db_path' AS db_path,
       j ->> '$.production_path' AS production_path, j ->> '$.completions_path' AS completions_path
FROM e
"""


MANIFEST_JSON_SQL = _entries(_VALID)

ARCHIVE_MANIFEST_SQL = f"""
SELECT path, sha256, year,
  {", ".join(f"CASE WHEN {c} IS NOT NULL THEN '/versions/20270101-000000/' || {_base(c)} END AS {c}"
             for c in ("entry_path", "db_path", "production_path", "completions_path"))}
FROM ({MANIFEST_JSON_SQL})
"""


def _latest_valid(stage: str) -> str:
    return f"""(SELECT * FROM ({_VALID}) WHERE stage = '{stage}'
                ORDER BY written_at DESC, path DESC LIMIT 1)"""


DERIVE_MANIFEST_SQL = f"""
WITH e AS ({_entries(_latest_valid("database"))})
SELECT sha256, year, timestamp, entry_path AS db_path,
       '/out/parquet/production_' || CAST(year AS VARCHAR) || '.parquet' AS production_path,
       '/out/parquet/completions_' || CAST(year AS VARCHAR) || '.parquet' AS completions_path,
       '/out/csv/' || CAST(year AS VARCHAR) || '.csv' AS export_path
FROM e
"""

DETECT_CHANGES_SQL = f"""
WITH v AS ({_VALID}),
r AS (SELECT stage, path, body, row_number() OVER (PARTITION BY stage ORDER BY written_at DESC, path DESC) AS rn FROM v),
l AS (SELECT stage, path AS latest_path, json_keys(body) AS lk FROM r WHERE rn = 1),
p AS (SELECT stage, path AS previous_path, json_keys(body) AS pk FROM r WHERE rn = 2)
SELECT l.stage, l.latest_path, p.previous_path,
       CAST(len(list_filter(list_distinct(l.lk), lambda x: NOT list_contains(coalesce(p.pk, []), x))) AS BIGINT) AS added,
       CAST(len(list_filter(list_distinct(coalesce(p.pk, [])), lambda x: NOT list_contains(l.lk, x))) AS BIGINT) AS removed,
       p.previous_path IS NULL
         OR len(list_filter(list_distinct(l.lk), lambda x: NOT list_contains(coalesce(p.pk, []), x))) > 0
         OR len(list_filter(list_distinct(coalesce(p.pk, [])), lambda x: NOT list_contains(l.lk, x))) > 0 AS changed
FROM l LEFT JOIN p USING (stage)
"""

REFRESH_IF_CHANGED_SQL = f"""
WITH latest AS {_latest_valid("archive")},
prev AS (SELECT DISTINCT unnest(json_keys(body)) AS sha256 FROM latest),
cur AS (SELECT DISTINCT sha256(content) AS sha256 FROM archives),
j AS (SELECT coalesce(c.sha256, p.sha256) AS sha256, c.sha256 IS NOT NULL AS in_current,
             p.sha256 IS NOT NULL AS in_previous
      FROM cur c FULL OUTER JOIN prev p ON c.sha256 = p.sha256)
SELECT sha256, in_current, in_previous,
       (SELECT count(*) FROM latest) = 0 OR (SELECT count(*) FROM j WHERE in_current <> in_previous) > 0 AS changed
FROM j
"""
