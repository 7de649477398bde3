"""Plain SQL statements of what the split, class and text operators return.

They extend the corpus statements of ``corpus_sql`` with the seeded split
(``percent_rank`` over the MD5 order key), the training union, class pruning
and class labels, and the text cleaning and tokenizing expressions.  The test
suite compares the Spark operators with them.
"""

from qamatch.operators.corpus_sql import CORPUS_CTES

_SEED = "42"
_FRACTION = "0.75"
_THRESHOLD = "20"

SPLIT_CTES = f"""{CORPUS_CTES},
split AS (
  SELECT d.id, d.answer_id, d.date, d.text, d.tag,
         percent_rank() OVER (PARTITION BY d.tag, d.answer_id ORDER BY
           md5(concat_ws(':', '{_SEED}', d.tag, CAST(d.id AS VARCHAR), CAST(d.answer_id AS VARCHAR)))) AS rank
  FROM duplicates d),
split2 AS (SELECT *, CASE WHEN rank < {_FRACTION} THEN 'train' ELSE 'test' END AS split FROM split),
training AS (
  SELECT DISTINCT id, answer_id, date, text, tag FROM (
    SELECT id, answer_id, date, text, tag FROM split2 WHERE split = 'train'
    UNION ALL SELECT id, answer_id, date, text, tag FROM originals) u),
support AS (
  SELECT tag, answer_id, count(*) AS n_samples FROM training GROUP BY tag, answer_id
  HAVING count(*) > {_THRESHOLD}),
test_rows AS (
  SELECT s.id, s.answer_id, s.date, s.text, s.tag FROM split2 s
  WHERE s.split = 'test' AND EXISTS (
    SELECT 1 FROM support c WHERE c.tag = s.tag AND c.answer_id = s.answer_id)),
labels AS (
  SELECT tag, answer_id, n_samples,
         CAST(row_number() OVER (PARTITION BY tag ORDER BY n_samples DESC,
                                 CAST(answer_id AS VARCHAR)) - 1 AS INTEGER) AS label
  FROM support),
balance AS (
  SELECT tag, label, answer_id, sum(n_samples) OVER (PARTITION BY tag) AS n_rows, n_samples AS n_pos
  FROM labels)
"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT tag, id, answer_id, rank, split FROM split2"

TRAINING_UNION_SQL = f"WITH {SPLIT_CTES} SELECT id, answer_id, date, text, tag FROM training"

CLASS_SUPPORT_SQL = f"WITH {SPLIT_CTES} SELECT tag, answer_id, n_samples FROM support"

SUPPORTED_TEST_ROWS_SQL = f"WITH {SPLIT_CTES} SELECT id, answer_id, date, text, tag FROM test_rows"

LABEL_INDEX_SQL = f"WITH {SPLIT_CTES} SELECT tag, answer_id, n_samples, label FROM labels"

CLASS_BALANCE_SQL = f"""
WITH {SPLIT_CTES}
SELECT tag, label, answer_id, CAST(n_rows AS BIGINT) AS n_rows, n_pos,
       CAST(n_rows - n_pos AS BIGINT) AS n_neg, n_pos / n_rows AS pos_ratio
FROM balance
"""

CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_CTES}
SELECT tag, label, answer_id, (n_rows - n_pos) / n_rows AS pos_weight, n_pos / n_rows AS neg_weight
FROM balance
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SPLIT_CTES},
per_class AS (
  SELECT t.tag, t.answer_id, t.n AS n_train, coalesce(e.n, 0) AS n_test
  FROM (SELECT tag, answer_id, count(*) AS n FROM training GROUP BY tag, answer_id) t
  LEFT JOIN (SELECT tag, answer_id, count(*) AS n FROM split2 WHERE split = 'test'
             GROUP BY tag, answer_id) e ON e.tag = t.tag AND e.answer_id = t.answer_id),
grid AS (SELECT g.tag, h.threshold FROM (VALUES ('python'), ('java'), ('javascript')) g(tag)
         CROSS JOIN (VALUES (12), (13), (20), (30)) h(threshold))
SELECT grid.tag, CAST(grid.threshold AS INTEGER) AS threshold, count(p.answer_id) AS num_classes,
       CAST(coalesce(sum(p.n_train), 0) AS BIGINT) AS n_train,
       CAST(coalesce(sum(p.n_test), 0) AS BIGINT) AS n_test
FROM grid LEFT JOIN per_class p ON p.tag = grid.tag AND p.n_train > grid.threshold
GROUP BY grid.tag, grid.threshold
"""

SPLIT_LEAK_CHECK_SQL = f"""
WITH {SPLIT_CTES},
leak AS (
  SELECT tag, count(*) AS n FROM test_rows r
  WHERE EXISTS (SELECT 1 FROM training t WHERE t.tag = r.tag AND t.text = r.text)
  GROUP BY tag),
tot AS (SELECT tag, count(*) AS n FROM test_rows GROUP BY tag)
SELECT g.tag, coalesce(tot.n, 0) AS n_test, coalesce(leak.n, 0) AS n_text_in_train
FROM (VALUES ('python'), ('java'), ('javascript')) g(tag)
LEFT JOIN tot ON tot.tag = g.tag LEFT JOIN leak ON leak.tag = g.tag
"""

# Text cleaning, as in ``qamatch.functions.text``.
_FULL = (
    r"(?s)<pre[^>]*>[ \t\n\r\f\x0B]*<code[^>]*>.*?</code>[ \t\n\r\f\x0B]*</pre>"
    r"|<[^>]+>|https?://[^ \t\n\r\f\x0B<]*"
)
_MARKUP = r"<pre><code>.*?</code></pre>|<[^>]+>"
_SEPARATORS = r"[ \t\n\r\f\x0B]+"

_BODIES = "(SELECT DISTINCT id, body FROM questions WHERE id IS NOT NULL) q"

CLEAN_TEXT_SQL = f"SELECT id, regexp_replace(body, '{_FULL}', ' ', 'g') AS clean FROM {_BODIES}"

CLEAN_TEXT_MARKUP_ONLY_SQL = (
    f"SELECT id, regexp_replace(body, '{_MARKUP}', '', 'g') AS clean FROM {_BODIES}"
)

TOKENIZE_SQL = f"""
SELECT id, list_filter(
  regexp_split_to_array(lower(coalesce(regexp_replace(body, '{_FULL}', ' ', 'g'), '')),
                        '{_SEPARATORS}'),
  lambda x: x <> '') AS tokens
FROM {_BODIES}
"""
