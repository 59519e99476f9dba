"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over views named after the input tables. They are
used as independent statements of the expected result in tests; the jobs
themselves are written with the DataFrame API.
"""

# Lines with one trailing carriage return dropped, their fields, status and reason.
_LINES_CTES = """
t AS (
  SELECT file_id, line_no, read_at, line AS raw_line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM pair_lines
), s AS (
  SELECT *, string_split(line, ';') AS f FROM t
), tagged AS (
  SELECT *,
    CASE WHEN line = 'source_address;source_city;target_address;target_city' THEN 'header'
         WHEN len(f) = 4 THEN 'record' ELSE 'error' END AS status,
    CASE WHEN line = 'source_address;source_city;target_address;target_city' OR len(f) = 4 THEN NULL
         WHEN len(f) = 1 THEN '__new__() missing 3 required positional arguments: ''source_city'', ''target_address'', and ''target_city'''
         WHEN len(f) = 2 THEN '__new__() missing 2 required positional arguments: ''target_address'' and ''target_city'''
         WHEN len(f) = 3 THEN '__new__() missing 1 required positional argument: ''target_city'''
         ELSE '__new__() takes 5 positional arguments but ' || CAST(len(f) + 1 AS VARCHAR) || ' were given' END AS error
  FROM s
)
"""
_LINES = "WITH " + _LINES_CTES

_WS = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)"
    " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
    " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288)"
)

DROP_HEADER_SQL = _LINES + """
SELECT file_id, line_no, raw_line AS line, read_at FROM tagged
WHERE line <> 'source_address;source_city;target_address;target_city'
"""

PARSE_RECORDS_SQL = _LINES + """
SELECT file_id, line_no, f[1] AS source_address, f[2] AS source_city, f[3] AS target_address, f[4] AS target_city
FROM tagged WHERE status = 'record'
"""

REJECT_RECORDS_SQL = _LINES + """
SELECT file_id, line_no, error, line FROM tagged WHERE status = 'error'
"""

EXTRACT_SQL = _LINES + """
SELECT file_id, line_no, status, line,
  CASE WHEN status = 'record' THEN f[1] END AS source_address,
  CASE WHEN status = 'record' THEN f[2] END AS source_city,
  CASE WHEN status = 'record' THEN f[3] END AS target_address,
  CASE WHEN status = 'record' THEN f[4] END AS target_city,
  error
FROM tagged WHERE status <> 'header'
"""

PARSE_COUNTERS_SQL = _LINES + """
SELECT count(*) AS input_records, count(*) FILTER (WHERE status = 'record') AS correct_records,
       count(*) FILTER (WHERE status = 'error') AS wrong_records
FROM tagged
"""

REBALANCE_LINES_SQL = "SELECT file_id, line_no, line, read_at FROM pair_lines"

HEADER_LOOKALIKES_SQL = _LINES + """
, folded AS (
  SELECT file_id, line,
    translate(regexp_replace(lower(line), '^' || chr(65279), ''), """ + _WS + """, '') AS key,
    len(f) AS n
  FROM tagged
)
SELECT line, count(*) AS rows, count(DISTINCT file_id) AS files,
       CASE WHEN any_value(n) = 4 THEN 'record' ELSE 'error' END AS outcome
FROM folded
WHERE key = 'source_address;source_city;target_address;target_city'
  AND line <> 'source_address;source_city;target_address;target_city'
GROUP BY line
"""

ERROR_REASON_COUNTS_SQL = _LINES + """
, fed AS (SELECT t.*, m.feed FROM tagged t LEFT JOIN landed_files m USING (file_id)),
per_feed AS (SELECT feed, count(*) AS lines FROM fed GROUP BY feed)
SELECT e.feed, e.error, e.errors, p.lines, e.errors / p.lines AS share
FROM (SELECT feed, error, count(*) AS errors FROM fed WHERE status = 'error' GROUP BY feed, error) e
JOIN per_feed p ON p.feed IS NOT DISTINCT FROM e.feed
"""

ERROR_EXAMPLES_SQL = _LINES + """
, d AS (SELECT DISTINCT file_id, line_no, error, line FROM tagged WHERE status = 'error'),
r AS (SELECT *, row_number() OVER (PARTITION BY error ORDER BY file_id, line_no) AS rank FROM d)
SELECT error, CAST(rank AS INTEGER) AS rank, file_id, line_no, line FROM r WHERE rank <= 3
"""

REPEATED_LINE_REPORT_SQL = """
WITH c AS (SELECT file_id, line_no, count(*) AS n FROM pair_lines GROUP BY ALL HAVING count(*) > 1)
SELECT file_id, count(*) AS repeated_lines, sum(n - 1) AS extra_rows,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM c GROUP BY file_id
"""

FILE_QUALITY_REPORT_SQL = _LINES + """
, d AS (SELECT DISTINCT file_id, line_no, status FROM tagged),
p AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE status = 'header') AS headers,
             count(*) FILTER (WHERE status = 'record') AS records,
             count(*) FILTER (WHERE status = 'error') AS errors
      FROM d GROUP BY file_id)
SELECT coalesce(m.file_id, p.file_id) AS file_id, m.path, m.feed,
       coalesce(p.lines, 0) AS lines, coalesce(p.headers, 0) AS headers,
       coalesce(p.records, 0) AS records, coalesce(p.errors, 0) AS errors, m.declared_lines,
       coalesce(p.lines, 0) = m.declared_lines AS count_ok
FROM landed_files m FULL OUTER JOIN p ON m.file_id = p.file_id
"""

MANIFEST_RECONCILIATION_SQL = """
WITH r AS (SELECT file_id, count(*) AS rows FROM pair_lines GROUP BY file_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS n
           FROM landed_files)
SELECT 'no_lines' AS kind, m.file_id, m.path, CAST(0 AS BIGINT) AS rows
FROM landed_files m WHERE m.file_id NOT IN (SELECT file_id FROM r)
UNION ALL
SELECT 'no_manifest', r.file_id, NULL, r.rows FROM r WHERE r.file_id NOT IN (SELECT file_id FROM landed_files)
UNION ALL
SELECT 'redelivered', k.file_id, k.path, coalesce(r.rows, 0) FROM ranked k LEFT JOIN r USING (file_id) WHERE k.n > 1
"""

LATE_FILE_REPORT_SQL = """
WITH r AS (SELECT file_id, count(*) AS rows FROM pair_lines GROUP BY file_id)
SELECT m.file_id, m.path, m.feed, m.exported_at, m.landed_at,
       epoch_us(m.landed_at - m.exported_at) / 3600000000.0 AS delay_hours,
       coalesce(r.rows, 0) AS rows,
       (SELECT count(*) FROM landed_files o
        WHERE o.feed = m.feed AND o.exported_at > m.exported_at AND o.landed_at < m.landed_at) AS overtaken
FROM landed_files m LEFT JOIN r USING (file_id)
WHERE m.exported_at IS NOT NULL AND epoch_us(m.landed_at - m.exported_at) > 48 * 3600000000
"""

FEED_DAILY_VOLUME_SQL = _LINES + """
, d AS (SELECT m.feed, CAST(t.read_at AS DATE) AS day, count(*) AS lines,
               count(*) FILTER (WHERE status = 'record') AS records,
               count(*) FILTER (WHERE status = 'error') AS errors
        FROM tagged t LEFT JOIN landed_files m USING (file_id) GROUP BY ALL)
SELECT *, sum(lines) OVER (PARTITION BY feed ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_lines
FROM d
"""

NORMALIZE_TEXT_SQL = """
SELECT pair_id,
  trim(lower(source_address), """ + _WS + """) AS source_address,
  trim(lower(source_city), """ + _WS + """) AS source_city,
  trim(lower(target_address), """ + _WS + """) AS target_address,
  trim(lower(target_city), """ + _WS + """) AS target_city
FROM candidate_pairs
"""

_DICTIONARY_CTES = """
parts AS (
  SELECT entry_no, string_split(entry, '=') AS p FROM abbreviations
), entries AS (
  SELECT entry_no, trim(p[1], """ + _WS + """) AS abbreviation, trim(p[2], """ + _WS + """) AS expansion FROM parts
), dict AS (
  SELECT abbreviation, arg_max(expansion, entry_no) AS expansion FROM entries GROUP BY abbreviation
), m AS (
  SELECT map_from_entries(list({'key': abbreviation, 'value': expansion})) AS m FROM dict
)
"""
_DICTIONARY = "WITH " + _DICTIONARY_CTES
_LINES_AND_DICTIONARY = "WITH " + _LINES_CTES + ", " + _DICTIONARY_CTES


def _norm(x: str) -> str:
    """Lowercase, then strip the 29 whitespace code points."""
    return f"trim(lower({x}), " + _WS + ")"


def _expand(x: str) -> str:
    """Replace whole space-separated tokens found in map ``m``."""
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: coalesce(map_extract_value(m, w), w)), ' ')"


def _grams(x: str) -> str:
    return f"(CASE WHEN length({x}) < 3 THEN [] ELSE list_transform(range(1, length({x}) - 1), lambda i: substring({x}, i, 3)) END)"


def _dice(a: str, b: str) -> str:
    """Multiset trigram Dice of two non-null string columns."""
    ga, gb = _grams(a), _grams(b)
    total = f"(greatest(length({a}) - 2, 0) + greatest(length({b}) - 2, 0))"
    shared = (
        f"coalesce(list_sum(list_transform(list_distinct({ga}), lambda x: least("
        f"len(list_filter({ga}, lambda y: y = x)), len(list_filter({gb}, lambda y: y = x))))), 0)"
    )
    return f"(CASE WHEN {a} = {b} THEN 1.0 WHEN {total} = 0 THEN 0.0 ELSE 2.0 * {shared} / {total} END)"


LOAD_ABBREVIATIONS_SQL = _DICTIONARY + """
SELECT abbreviation, expansion FROM dict
"""

DICTIONARY_CONFLICTS_SQL = _DICTIONARY + """
, k AS (
  SELECT abbreviation, count(*) AS entries, count(DISTINCT expansion) AS "values",
         arg_max(expansion, entry_no) AS winner
  FROM entries GROUP BY abbreviation
), flagged AS (
  SELECT *, entries > 1 AS repeated, "values" > 1 AS conflicting,
         (contains(abbreviation, ' ') OR abbreviation = '' OR abbreviation <> lower(abbreviation)) AS unmatchable
  FROM k
)
SELECT * FROM flagged WHERE repeated OR conflicting OR unmatchable
"""

ADDRESS_SIMILARITY_SQL = """
WITH g AS (
  SELECT pair_id, source_address AS a, target_address AS b,
    CASE WHEN length(source_address) < 3 THEN [] ELSE
      list_transform(range(1, length(source_address) - 1), lambda i: substring(source_address, i, 3)) END AS ga,
    CASE WHEN length(target_address) < 3 THEN [] ELSE
      list_transform(range(1, length(target_address) - 1), lambda i: substring(target_address, i, 3)) END AS gb
  FROM candidate_pairs
)
SELECT pair_id,
  CASE WHEN a IS NULL OR b IS NULL THEN NULL
       WHEN a = b THEN 1.0
       WHEN len(ga) + len(gb) = 0 THEN 0.0
       ELSE 2.0 * coalesce(list_sum(list_transform(list_distinct(ga),
              lambda x: least(len(list_filter(ga, lambda y: y = x)), len(list_filter(gb, lambda y: y = x))))), 0)
            / (len(ga) + len(gb)) END AS address_similarity
FROM g
"""

REVIEWER_AGREEMENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM match_labels),
c AS (
  SELECT a.reviewer, count(*) AS comparisons, count(*) FILTER (WHERE a.is_match = b.is_match) AS agreements
  FROM v a JOIN v b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.reviewer <> b.reviewer
  WHERE a.is_match IS NOT NULL AND b.is_match IS NOT NULL
  GROUP BY a.reviewer
)
SELECT r.reviewer, count(*) AS verdicts, count(*) FILTER (WHERE r.is_match IS NULL) AS unsure,
       coalesce(any_value(c.comparisons), 0) AS comparisons, coalesce(any_value(c.agreements), 0) AS agreements,
       CASE WHEN coalesce(any_value(c.comparisons), 0) > 0 THEN any_value(c.agreements) / any_value(c.comparisons) END AS agreement_rate
FROM v r LEFT JOIN c USING (reviewer)
GROUP BY r.reviewer
"""

LABEL_COVERAGE_SQL = _LINES + """
, valid AS (SELECT DISTINCT file_id, line_no FROM tagged WHERE status = 'record'),
v AS (SELECT DISTINCT * FROM match_labels),
per_line AS (SELECT file_id, line_no, count(*) AS n_any, count(is_match) AS n_decided,
                    count(*) - count(is_match) AS n_unsure FROM v GROUP BY ALL)
SELECT m.feed, count(*) AS pairs, count(*) FILTER (WHERE n_any > 0) AS labeled,
       count(*) FILTER (WHERE n_decided > 0) AS decided,
       count(*) FILTER (WHERE n_decided > 0) / count(*) AS coverage,
       coalesce(sum(n_unsure), 0) AS unsure_verdicts
FROM valid LEFT JOIN per_line USING (file_id, line_no) LEFT JOIN landed_files m USING (file_id)
GROUP BY m.feed
"""

CANDIDATE_PAIR_PROFILE_SQL = """
WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY source_address, source_city, target_address, target_city) AS same
  FROM candidate_pairs
), long AS (
  SELECT submitted_by, 'source_address' AS field, source_address AS v, same FROM c
  UNION ALL SELECT submitted_by, 'source_city', source_city, same FROM c
  UNION ALL SELECT submitted_by, 'target_address', target_address, same FROM c
  UNION ALL SELECT submitted_by, 'target_city', target_city, same FROM c
)
SELECT submitted_by, field, count(*) AS rows, count(*) - count(v) AS nulls,
       count(*) FILTER (WHERE v = '') AS empties,
       count(*) FILTER (WHERE length(v) BETWEEN 1 AND 2) AS short,
       count(*) FILTER (WHERE length(v) > 200) AS long,
       CAST(max(length(v)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE same > 1) AS repeated
FROM long GROUP BY submitted_by, field
"""

APPROX_TOP_CITIES_SQL = _LINES + """
, c AS (SELECT trim(lower(f[2]), """ + _WS + """) AS source_city FROM tagged WHERE status = 'record'),
n AS (SELECT source_city, count(*) AS pairs FROM c GROUP BY source_city)
SELECT source_city, pairs FROM n WHERE pairs >= 0.01 * (SELECT count(*) FROM c)
"""

EXPAND_ABBREVIATIONS_SQL = _DICTIONARY + """
SELECT pair_id, """ + _expand("source_address") + """ AS source_address,
       """ + _expand("target_address") + """ AS target_address
FROM candidate_pairs, m
"""

CLEAN_TEXT_SQL = _DICTIONARY + """
SELECT pair_id, """ + _expand(_norm("source_address")) + """ AS with_dictionary,
       """ + _norm("source_address") + """ AS without_dictionary
FROM candidate_pairs, m
"""

CLEAN_RECORDS_SQL = _LINES_AND_DICTIONARY + """
SELECT file_id, line_no,
  """ + _expand(_norm("f[1]")) + """ AS source_address, """ + _norm("f[2]") + """ AS source_city,
  """ + _expand(_norm("f[3]")) + """ AS target_address, """ + _norm("f[4]") + """ AS target_city
FROM tagged, m WHERE status = 'record'
"""

ABBREVIATION_USAGE_SQL = _LINES_AND_DICTIONARY + """
, rec AS (SELECT row_number() OVER () AS rid, f FROM tagged WHERE status = 'record'),
tok AS (SELECT rid, unnest(list_concat(string_split(""" + _norm("f[1]") + """, ' '),
                                       string_split(""" + _norm("f[3]") + """, ' '))) AS t FROM rec)
SELECT d.abbreviation, d.expansion, count(tok.t) AS replacements, count(DISTINCT tok.rid) AS lines
FROM dict d LEFT JOIN tok ON tok.t = d.abbreviation
GROUP BY d.abbreviation, d.expansion
"""

TOKEN_FREQUENCIES_SQL = _LINES_AND_DICTIONARY + """
, rec AS (SELECT row_number() OVER () AS rid, """ + _expand(_norm("f[1]")) + """ AS sa,
                 """ + _expand(_norm("f[3]")) + """ AS ta FROM tagged, m WHERE status = 'record'),
tok AS (SELECT rid, unnest(list_concat(string_split(sa, ' '), string_split(ta, ' '))) AS t FROM rec),
c AS (SELECT t AS token, count(*) AS occurrences, count(DISTINCT rid) AS lines FROM tok WHERE t <> '' GROUP BY t),
r AS (SELECT *, row_number() OVER (ORDER BY occurrences DESC, token) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, token, occurrences, lines,
       token IN (SELECT expansion FROM dict) AS in_dictionary
FROM r WHERE rank <= 1000
"""

DUPLICATE_PAIR_COUNTS_SQL = _LINES_AND_DICTIONARY + """
, c AS (SELECT DISTINCT file_id, line_no,
          """ + _expand(_norm("f[1]")) + """ AS source_address, """ + _norm("f[2]") + """ AS source_city,
          """ + _expand(_norm("f[3]")) + """ AS target_address, """ + _norm("f[4]") + """ AS target_city
        FROM tagged, m WHERE status = 'record')
SELECT source_address, source_city, target_address, target_city,
       count(*) AS occurrences, count(DISTINCT file_id) AS files
FROM c GROUP BY ALL HAVING count(*) > 1
"""

DICTIONARY_IMPACT_SQL = _LINES_AND_DICTIONARY + """
, rec AS (SELECT file_id, """ + _norm("f[1]") + """ AS sa0, """ + _norm("f[3]") + """ AS ta0
          FROM tagged WHERE status = 'record'),
cleaned AS (SELECT file_id, sa0, ta0, """ + _expand("sa0") + """ AS sa, """ + _expand("ta0") + """ AS ta FROM rec, m),
both_scores AS (SELECT file_id, """ + _dice("sa", "ta") + """ AS w, """ + _dice("sa0", "ta0") + """ AS wo FROM cleaned)
SELECT l.feed, count(*) AS pairs, count(*) FILTER (WHERE w <> wo) AS changed,
       avg(w) AS mean_with, avg(wo) AS mean_without, avg(w) - avg(wo) AS mean_gain
FROM both_scores LEFT JOIN landed_files l USING (file_id)
GROUP BY l.feed
"""
