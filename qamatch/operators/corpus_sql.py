"""Plain SQL statements of what the corpus operators return.

Each constant is a self-contained query over views named after the staged
tables (``questions``, ``answers``, ``tags``, ``postlinks``).  They are written
in the portable subset shared by DuckDB and most SQL engines, and the test
suite compares the Spark operators with them row by row.
"""

# Text dates: 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' or 'yyyy-MM-ddTHH:mm:ss[.f{1,6}][Z]'.
_DATE_RE = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)"
)


def parse_date_sql(col: str) -> str:
    """SQL expression parsing a text creation date, null when malformed."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_DATE_RE}') THEN "
        f"try_cast(replace(regexp_replace({col}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END"
    )


_ALLOWED = "('python', 'java', 'javascript')"

# Building blocks shared by the statements below.
CORPUS_CTES = f"""
best AS (
  SELECT parent_id, id AS answer_id, score FROM (
    SELECT parent_id, id, score,
           row_number() OVER (PARTITION BY parent_id ORDER BY score DESC NULLS LAST, id) AS rn
    FROM (SELECT DISTINCT parent_id, id, score FROM answers
          WHERE parent_id IS NOT NULL AND id IS NOT NULL) a) r
  WHERE rn = 1),
q AS (
  SELECT DISTINCT id, {parse_date_sql('creation_date')} AS date, body AS text
  FROM questions WHERE id IS NOT NULL),
t AS (SELECT DISTINCT id, tag FROM tags WHERE tag IN {_ALLOWED} AND id IS NOT NULL),
links AS (SELECT DISTINCT post_id, related_post_id FROM postlinks WHERE link_type_id = 3),
originals AS (
  SELECT q.id, b.answer_id, q.date, q.text, t.tag
  FROM q JOIN best b ON b.parent_id = q.id JOIN t ON t.id = q.id),
duplicates AS (
  SELECT l.post_id AS id, b.answer_id, q.date, q.text, t.tag
  FROM links l JOIN best b ON b.parent_id = l.related_post_id
  JOIN t ON t.id = l.related_post_id JOIN q ON q.id = l.post_id)
"""

BEST_ANSWER_SQL = f"WITH {CORPUS_CTES} SELECT parent_id, answer_id, score FROM best"

ORIGINALS_SQL = f"WITH {CORPUS_CTES} SELECT id, answer_id, date, text, tag FROM originals"

ORIGINALS_ALL_ANSWERS_SQL = f"""
WITH {CORPUS_CTES}
SELECT q.id, a.id AS answer_id, q.date, q.text, t.tag
FROM q JOIN (SELECT DISTINCT parent_id, id FROM answers) a ON a.parent_id = q.id
JOIN t ON t.id = q.id
"""

DUPLICATES_SQL = f"WITH {CORPUS_CTES} SELECT id, answer_id, date, text, tag FROM duplicates"

DUPLICATES_AS_WRITTEN_SQL = f"""
SELECT pl.post_id AS id, a.id AS answer_id, {parse_date_sql('q.creation_date')} AS date,
       q.body AS text, t.tag
FROM postlinks pl
JOIN answers a ON a.parent_id = pl.related_post_id
JOIN tags t ON t.id = pl.related_post_id
JOIN questions q ON q.id = pl.related_post_id
WHERE pl.link_type_id = 3 AND t.tag IN {_ALLOWED}
"""

DUPLICATE_LINKS_SQL = """
SELECT post_id, related_post_id, count(*) AS n_rows, min(creation_date) AS first_linked
FROM postlinks WHERE link_type_id = 3
GROUP BY post_id, related_post_id
"""

CLASS_SIZES_SQL = f"""
WITH {CORPUS_CTES},
o AS (SELECT tag, answer_id, count(*) AS n FROM originals GROUP BY 1, 2),
d AS (SELECT tag, answer_id, count(*) AS n FROM duplicates GROUP BY 1, 2)
SELECT coalesce(o.tag, d.tag) AS tag, coalesce(o.answer_id, d.answer_id) AS answer_id,
       coalesce(o.n, 0) AS n_originals, coalesce(d.n, 0) AS n_duplicates
FROM o FULL OUTER JOIN d ON o.tag = d.tag AND o.answer_id = d.answer_id
"""

DUPLICATE_HISTOGRAM_SQL = f"""
WITH {CORPUS_CTES},
sizes AS (SELECT tag, answer_id, count(*) AS n FROM duplicates GROUP BY 1, 2),
b AS (SELECT tag, CASE WHEN n <= 2 THEN '1-2' WHEN n <= 4 THEN '3-4' WHEN n <= 10 THEN '5-10'
                       WHEN n <= 20 THEN '11-20' ELSE '21+' END AS bucket FROM sizes),
grid AS (SELECT tg.tag, bk.bucket FROM (VALUES ('python'), ('java'), ('javascript')) tg(tag)
         CROSS JOIN (VALUES ('1-2'), ('3-4'), ('5-10'), ('11-20'), ('21+')) bk(bucket))
SELECT g.tag, g.bucket, count(b.tag) AS n_classes
FROM grid g LEFT JOIN b ON b.tag = g.tag AND b.bucket = g.bucket
GROUP BY g.tag, g.bucket
"""

TOP_CANONICAL_QUESTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT id, tag FROM tags WHERE tag IN {_ALLOWED} AND id IS NOT NULL),
c AS (SELECT related_post_id AS id, count(DISTINCT post_id) AS n FROM postlinks
      WHERE link_type_id = 3 AND post_id IS NOT NULL GROUP BY 1),
r AS (SELECT t.tag, t.id, c.n,
             row_number() OVER (PARTITION BY t.tag ORDER BY c.n DESC, t.id) AS position
      FROM t JOIN c ON c.id = t.id)
SELECT tag, CAST(position AS INTEGER) AS position, id AS question_id, n AS n_duplicates
FROM r WHERE position <= 10
"""

CORPUS_SUMMARY_SQL = f"""
WITH {CORPUS_CTES},
qt AS (SELECT DISTINCT t.id, t.tag FROM t JOIN (SELECT DISTINCT id FROM questions) qq ON qq.id = t.id),
ans AS (SELECT DISTINCT parent_id FROM answers),
s1 AS (SELECT tag, count(*) AS n_questions, count(ans.parent_id) AS n_answered
       FROM qt LEFT JOIN ans ON ans.parent_id = qt.id GROUP BY tag),
s2 AS (SELECT tag, count(*) AS n FROM originals GROUP BY tag),
s3 AS (SELECT tag, count(*) AS n, count(DISTINCT answer_id) AS k FROM duplicates GROUP BY tag)
SELECT g.tag, coalesce(s1.n_questions, 0) AS n_questions, coalesce(s1.n_answered, 0) AS n_answered,
       coalesce(s2.n, 0) AS n_originals, coalesce(s3.n, 0) AS n_duplicates, coalesce(s3.k, 0) AS n_classes
FROM (VALUES ('python'), ('java'), ('javascript')) g(tag)
LEFT JOIN s1 ON s1.tag = g.tag LEFT JOIN s2 ON s2.tag = g.tag LEFT JOIN s3 ON s3.tag = g.tag
"""

PARSE_CREATION_DATES_SQL = f"""
SELECT DISTINCT table_name, id, raw, {parse_date_sql('raw')} AS date FROM (
  SELECT 'questions' AS table_name, id, creation_date AS raw FROM questions
  UNION ALL
  SELECT 'answers', id, creation_date FROM answers) u
"""

STAGED_TABLE_CHECKS_SQL = f"""
WITH qids AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
rq AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM questions)) AS n FROM questions),
ra AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM answers)) AS n FROM answers),
rt AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tags)) AS n FROM tags),
rp AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postlinks)) AS n FROM postlinks)
SELECT 'questions' AS table_name, 'repeated_row' AS rule, (SELECT n FROM rq) AS n_rows
UNION ALL SELECT 'questions', 'bad_date',
  (SELECT count(*) FROM questions WHERE {parse_date_sql('creation_date')} IS NULL)
UNION ALL SELECT 'answers', 'repeated_row', (SELECT n FROM ra)
UNION ALL SELECT 'answers', 'bad_date',
  (SELECT count(*) FROM answers WHERE {parse_date_sql('creation_date')} IS NULL)
UNION ALL SELECT 'answers', 'orphan',
  (SELECT count(*) FROM answers a WHERE NOT EXISTS (SELECT 1 FROM qids WHERE qids.id = a.parent_id))
UNION ALL SELECT 'answers', 'null_score', (SELECT count(*) FROM answers WHERE score IS NULL)
UNION ALL SELECT 'tags', 'repeated_row', (SELECT n FROM rt)
UNION ALL SELECT 'tags', 'orphan',
  (SELECT count(*) FROM tags t WHERE NOT EXISTS (SELECT 1 FROM qids WHERE qids.id = t.id))
UNION ALL SELECT 'tags', 'not_lower_trimmed',
  (SELECT count(*) FROM tags
   WHERE tag IS DISTINCT FROM lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')))
UNION ALL SELECT 'postlinks', 'repeated_row', (SELECT n FROM rp)
UNION ALL SELECT 'postlinks', 'source_missing',
  (SELECT count(*) FROM postlinks p WHERE NOT EXISTS (SELECT 1 FROM qids WHERE qids.id = p.post_id))
UNION ALL SELECT 'postlinks', 'target_missing',
  (SELECT count(*) FROM postlinks p
   WHERE NOT EXISTS (SELECT 1 FROM qids WHERE qids.id = p.related_post_id))
UNION ALL SELECT 'postlinks', 'null_type', (SELECT count(*) FROM postlinks WHERE link_type_id IS NULL)
"""

LINK_INTEGRITY_REPORT_SQL = f"""
WITH links AS (SELECT DISTINCT post_id, related_post_id FROM postlinks WHERE link_type_id = 3),
qids AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
answered AS (SELECT DISTINCT parent_id AS id FROM answers WHERE parent_id IS NOT NULL),
tagged AS (SELECT DISTINCT id FROM tags WHERE tag IN {_ALLOWED}),
s AS (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM qids WHERE qids.id = l.post_id) THEN 'source_missing'
    WHEN NOT EXISTS (SELECT 1 FROM qids WHERE qids.id = l.related_post_id) THEN 'target_missing'
    WHEN NOT EXISTS (SELECT 1 FROM answered a WHERE a.id = l.related_post_id) THEN 'target_unanswered'
    WHEN NOT EXISTS (SELECT 1 FROM tagged g WHERE g.id = l.related_post_id) THEN 'target_not_tagged'
    ELSE 'ok' END AS status
  FROM links l)
SELECT g.status, count(s.status) AS n_links
FROM (VALUES ('source_missing'), ('target_missing'), ('target_unanswered'),
             ('target_not_tagged'), ('ok')) g(status)
LEFT JOIN s ON s.status = g.status GROUP BY g.status
"""

BUILD_CORPUS_SQL = f"""
WITH {CORPUS_CTES}
SELECT 'original' AS kind, id, answer_id, date, text, tag FROM originals
UNION ALL
SELECT 'duplicate' AS kind, id, answer_id, date, text, tag FROM duplicates
"""

CORPUS_TAG_SCAN_SQL = f"SELECT * FROM ({BUILD_CORPUS_SQL}) c WHERE tag = 'java'"

DUPLICATES_ORIGINAL_TEXT_SQL = f"""
WITH {CORPUS_CTES}
SELECT l.post_id AS id, b.answer_id, q.date, q.text, t.tag
FROM links l JOIN best b ON b.parent_id = l.related_post_id
JOIN t ON t.id = l.related_post_id JOIN q ON q.id = l.related_post_id
"""

SQL_OVER_VIEWS_SQL = f"""
WITH {CORPUS_CTES}
SELECT tag, count(DISTINCT answer_id) AS n_classes, count(*) AS n_duplicates
FROM duplicates GROUP BY tag
"""

DUPLICATE_LAG_SQL = f"""
WITH {CORPUS_CTES},
dates AS (SELECT DISTINCT id, date FROM q WHERE date IS NOT NULL),
lag AS (
  SELECT t.tag, datediff('day', CAST(o.date AS DATE), CAST(d.date AS DATE)) AS lag_days
  FROM links l JOIN dates d ON d.id = l.post_id JOIN dates o ON o.id = l.related_post_id
  JOIN t ON t.id = l.related_post_id),
per_tag AS (
  SELECT tag, count(*) AS n, quantile_cont(lag_days, 0.5) AS p50, quantile_cont(lag_days, 0.9) AS p90,
         sum(CASE WHEN lag_days < 0 THEN 1 ELSE 0 END) AS neg
  FROM lag GROUP BY tag)
SELECT g.tag, coalesce(p.n, 0) AS n_pairs, p.p50 AS median_days, p.p90 AS p90_days,
       CAST(coalesce(p.neg, 0) AS BIGINT) AS n_before_original
FROM (VALUES ('python'), ('java'), ('javascript')) g(tag) LEFT JOIN per_tag p ON p.tag = g.tag
"""

ANSWER_DRIFT_SQL = f"""
WITH {CORPUS_CTES}
SELECT tag, answer_id, strftime(date, '%Y-%m') AS month, count(*) AS n_duplicates
FROM duplicates GROUP BY tag, answer_id, strftime(date, '%Y-%m')
"""

ACCEPTED_ANSWER_CHECK_SQL = f"""
WITH {CORPUS_CTES},
valid AS (
  SELECT DISTINCT c.id AS question_id, c.accepted_answer_id AS accepted
  FROM accepted_answers c JOIN answers a ON a.id = c.accepted_answer_id AND a.parent_id = c.id),
o AS (
  SELECT o.tag, count(*) AS n_originals, count(v.accepted) AS n_accepted,
         count(*) FILTER (WHERE v.accepted = o.answer_id) AS n_same
  FROM originals o LEFT JOIN valid v ON v.question_id = o.id GROUP BY o.tag),
d AS (
  SELECT d.tag, count(*) AS n_duplicates, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM valid v JOIN answers a ON a.parent_id = v.question_id
    WHERE a.id = d.answer_id AND v.accepted <> d.answer_id)) AS n_relabelled
  FROM duplicates d GROUP BY d.tag)
SELECT g.tag, coalesce(n_originals, 0) AS n_originals, coalesce(n_accepted, 0) AS n_accepted,
       coalesce(n_same, 0) AS n_same, coalesce(n_duplicates, 0) AS n_duplicates,
       coalesce(n_relabelled, 0) AS n_relabelled
FROM (VALUES ('python'), ('java'), ('javascript')) g(tag)
LEFT JOIN o ON o.tag = g.tag LEFT JOIN d ON d.tag = g.tag
"""
