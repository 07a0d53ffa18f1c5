"""SQL restatements (DuckDB dialect) of the jobs whose result SQL can state.

The statements read the input tables registered as views under their own
names and recompute each result independently of Spark, so the tests can
compare the two.  They are plain relational restatements of the rules in the
job docstrings: current version per file, tokeniser, TF-IDF, ontology
matching, ranking.
"""

from __future__ import annotations

# White space trimmed from report text (ASCII and Unicode spaces).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SHAPE = r"[a-zA-Z][a-zA-Z0-9_&-]*[a-zA-Z]"
_VALUE = r"[A-Za-z0-9_ \t\n\r\f\x0B&-]*"
_SEP = r"[ \t\n\x0B\f\r;,#]"


def _base_ctes(merge: bool, docs: str = "corpus") -> str:
    merged = (
        "SELECT doc_id, list_reduce(ps, lambda acc, x: replace(acc, x.p, x.j), text) AS text "
        "FROM normalized, phrase_list" if merge else "SELECT doc_id, text FROM normalized")
    return f"""
corpus AS (
  SELECT doc_id, issuer_id, report_year, kind, lang, coalesce(text, '') AS text, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id
                                     ORDER BY loaded_at DESC, text DESC NULLS LAST) AS rn
        FROM report_texts WHERE suffix(doc_id, '.txt'))
  WHERE rn = 1
),
pairs AS (
  SELECT DISTINCT lower(topic_cd) AS topic, replace(lower(term), ' ', '_') AS term,
         lower(term) AS phrase
  FROM ontology_terms
  WHERE topic_cd IS NOT NULL AND term IS NOT NULL
    AND regexp_full_match(topic_cd, '{_VALUE}') AND regexp_full_match(term, '{_VALUE}')
),
stop AS (SELECT list(DISTINCT word) AS sl FROM stop_words WHERE list_name = 'english'),
phrase_list AS (
  SELECT coalesce(list({{'p': phrase, 'j': replace(phrase, ' ', '_')}}
                       ORDER BY length(phrase) DESC, phrase), []) AS ps
  FROM (SELECT DISTINCT phrase FROM pairs WHERE contains(phrase, ' '))
),
normalized AS (
  SELECT doc_id, lower(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g')) AS text FROM {docs}
),
merged AS ({merged}),
stripped AS (
  SELECT doc_id, regexp_replace(regexp_replace(regexp_replace(text, '_{{2,}}', '', 'g'),
                 '-{{2,}}', '', 'g'), '&{{2,}}', '', 'g') AS text
  FROM merged
),
pieces AS (SELECT doc_id, string_split_regex(text, '{_SEP}') AS pieces FROM stripped),
shaped AS (
  SELECT doc_id, list_filter(pieces, lambda w: regexp_full_match(w, '{_SHAPE}')) AS tokens
  FROM pieces
),
unstopped AS (
  SELECT doc_id, list_filter(tokens, lambda w: NOT list_contains(coalesce(sl, []), w)) AS tokens
  FROM shaped, stop
),
tokens AS (
  SELECT doc_id, list_filter(tokens, lambda w: length(w) >= 3) AS tokens FROM unstopped
),
tf AS (
  SELECT doc_id, term, count(*) AS tf
  FROM (SELECT doc_id, unnest(tokens) AS term FROM tokens)
  GROUP BY doc_id, term
),
n AS (SELECT count(*) AS n FROM {docs}),
counts AS (SELECT term, sum(tf)::BIGINT AS cf, count(*) AS df FROM tf GROUP BY term),
vocab AS (
  SELECT term, cf, (row_number() OVER (ORDER BY cf DESC, term) - 1)::INTEGER AS term_id
  FROM counts
  QUALIFY term_id < 262144
),
idf AS (
  SELECT c.term, c.df, ln((n.n + 1.0) / (c.df + 1.0)) AS idf
  FROM counts c, n WHERE c.term IN (SELECT term FROM vocab)
),
weights AS (
  SELECT tf.doc_id, tf.term, tf.tf, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)
),
doc_weights AS (
  SELECT d.doc_id, coalesce(sum(w.weight), 0.0) AS total_weight
  FROM {docs} d LEFT JOIN weights w USING (doc_id) GROUP BY d.doc_id
),
matches AS (
  SELECT w.doc_id, p.topic, w.term, w.weight
  FROM weights w JOIN (SELECT DISTINCT topic, term FROM pairs) p USING (term)
  WHERE w.weight > 0
),
scores AS (SELECT doc_id, topic, sum(weight) AS weight FROM matches GROUP BY doc_id, topic),
totals AS (SELECT topic, sum(weight) AS weight FROM scores GROUP BY topic)
"""


SCORING_CTES = "WITH" + _base_ctes(merge=True)
PLAIN_CTES = "WITH" + _base_ctes(merge=False)

READ_TEXT_CORPUS_SQL = SCORING_CTES + "SELECT * FROM corpus"
NORMALIZE_ONTOLOGY_TERMS_SQL = SCORING_CTES + "SELECT * FROM pairs"
NORMALIZE_TEXT_SQL = SCORING_CTES + "SELECT * FROM normalized"
MERGE_PHRASES_SQL = SCORING_CTES + "SELECT * FROM merged"
STRIP_REPEATED_CHARS_SQL = PLAIN_CTES + "SELECT * FROM stripped"
SPLIT_TOKENS_SQL = PLAIN_CTES + "SELECT * FROM pieces"
FILTER_WORD_SHAPE_SQL = PLAIN_CTES + "SELECT * FROM shaped"
REMOVE_STOPWORDS_SQL = PLAIN_CTES + "SELECT * FROM unstopped"
FILTER_MIN_LENGTH_SQL = PLAIN_CTES + "SELECT * FROM tokens"
TOKENIZE_DOCUMENTS_SQL = PLAIN_CTES + "SELECT * FROM tokens"
TERM_FREQUENCIES_SQL = PLAIN_CTES + "SELECT * FROM tf"
TERM_COUNTS_SQL = PLAIN_CTES + "SELECT * FROM counts"
TOP_VOCABULARY_SQL = SCORING_CTES + "SELECT * FROM vocab"
INVERSE_DOCUMENT_FREQUENCY_SQL = SCORING_CTES + "SELECT * FROM idf"
TFIDF_WEIGHTS_SQL = SCORING_CTES + "SELECT * FROM weights"
DOCUMENT_WEIGHTS_SQL = SCORING_CTES + "SELECT * FROM doc_weights"
MATCH_ONTOLOGY_SQL = SCORING_CTES + "SELECT * FROM matches"
DOCUMENT_TOPIC_WEIGHTS_SQL = SCORING_CTES + "SELECT * FROM scores"
GROUP_TOPIC_WEIGHTS_SQL = SCORING_CTES + "SELECT * FROM totals"

_RANK = "row_number() OVER ({part} ORDER BY round(weight, 6) DESC, {tie})::INTEGER AS rank"

RANK_GROUP_TOPICS_SQL = SCORING_CTES + (
    f"SELECT topic, weight, {_RANK.format(part='', tie='topic')} FROM totals")
CORPUS_TOPIC_RANKING_SQL = RANK_GROUP_TOPICS_SQL
SHIPPED_TOPIC_TOTALS_WITHOUT_PHRASES_SQL = PLAIN_CTES + (
    f"SELECT topic, weight, {_RANK.format(part='', tie='topic')} FROM totals")
RANK_DOCUMENT_TOPICS_SQL = SCORING_CTES + (
    f"SELECT doc_id, topic, weight, {_RANK.format(part='PARTITION BY doc_id', tie='topic')} "
    "FROM scores")
RANK_TOPIC_TERMS_SQL = SCORING_CTES + (
    "SELECT doc_id, topic, term, weight, "
    f"{_RANK.format(part='PARTITION BY doc_id, topic', tie='term')} FROM matches")

FREQUENT_VOCABULARY_SQL = PLAIN_CTES + """
SELECT term, cf, (row_number() OVER (ORDER BY cf DESC, term) - 1)::INTEGER AS term_id
FROM counts WHERE cf > 1"""

ENCODE_TERMS_SQL = PLAIN_CTES + """,
fv AS (SELECT term, (row_number() OVER (ORDER BY cf DESC, term) - 1)::INTEGER AS term_id
       FROM counts WHERE cf > 1)
SELECT tf.doc_id, fv.term_id, tf.tf FROM tf JOIN fv USING (term)"""

CORPUS_STATS_SQL = PLAIN_CTES + """
SELECT (SELECT count(*) FROM corpus) AS n_docs,
       (SELECT count(*) FROM counts WHERE cf > 1) AS n_terms,
       (SELECT coalesce(sum(tf), 0) FROM tf)::BIGINT AS n_tokens"""


def _ranked(part: str, tie: str = "topic") -> str:
    return _RANK.format(part=f"PARTITION BY {part}" if part else "", tie=tie)


TOPIC_WEIGHTS_BY_ISSUER_SQL = SCORING_CTES + f"""
SELECT issuer_id, topic, weight, {_ranked('issuer_id')}
FROM (SELECT c.issuer_id, s.topic, sum(s.weight) AS weight
      FROM scores s JOIN corpus c USING (doc_id) GROUP BY ALL)"""

TOPIC_WEIGHTS_BY_ISSUER_YEAR_SQL = SCORING_CTES + f"""
SELECT issuer_id, report_year, topic, weight, n_docs, {_ranked('issuer_id, report_year')}
FROM (SELECT c.issuer_id, c.report_year, s.topic, sum(s.weight) AS weight, count(*) AS n_docs
      FROM scores s JOIN corpus c USING (doc_id) GROUP BY ALL)"""

TOPIC_TREND_BY_YEAR_SQL = SCORING_CTES + """,
per_topic AS (SELECT c.report_year, s.topic, sum(s.weight) AS weight, count(*) AS n_docs
              FROM scores s JOIN corpus c USING (doc_id) GROUP BY ALL),
per_year AS (SELECT c.report_year, sum(w.total_weight) AS yw
             FROM doc_weights w JOIN corpus c USING (doc_id) GROUP BY ALL)
SELECT t.report_year, t.topic, t.weight, t.n_docs,
       CASE WHEN y.yw <> 0 THEN t.weight / y.yw END AS share
FROM per_topic t LEFT JOIN per_year y ON t.report_year IS NOT DISTINCT FROM y.report_year"""

TOPIC_YEAR_OVER_YEAR_CHANGE_SQL = SCORING_CTES + """,
rows AS (SELECT c.issuer_id, c.report_year, s.topic, sum(s.weight) AS weight
         FROM scores s JOIN corpus c USING (doc_id)
         WHERE c.issuer_id IS NOT NULL AND c.report_year IS NOT NULL GROUP BY ALL)
SELECT r.issuer_id, r.report_year, r.topic, r.weight, p.weight AS prev_weight,
       r.weight - p.weight AS delta
FROM rows r LEFT JOIN rows p
  ON p.issuer_id = r.issuer_id AND p.topic = r.topic AND p.report_year = r.report_year - 1"""

TOP_REPORTS_PER_TOPIC_SQL = SCORING_CTES + """
SELECT topic, rank, doc_id, weight FROM (
  SELECT topic, doc_id, weight,
         row_number() OVER (PARTITION BY topic ORDER BY round(weight, 6) DESC, doc_id)::INTEGER AS rank
  FROM scores) WHERE rank <= 10"""

TOPIC_COOCCURRENCE_SQL = SCORING_CTES + """,
n_topic AS (SELECT topic, count(*) AS n FROM scores GROUP BY topic),
pairs2 AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_docs
           FROM scores a JOIN scores b ON a.doc_id = b.doc_id AND a.topic < b.topic GROUP BY ALL)
SELECT p.topic_a, p.topic_b, p.n_docs, p.n_docs / (na.n + nb.n - p.n_docs) AS jaccard
FROM pairs2 p JOIN n_topic na ON na.topic = p.topic_a JOIN n_topic nb ON nb.topic = p.topic_b"""

TOPIC_TERM_DRIVERS_SQL = SCORING_CTES + f"""
SELECT topic, term, weight, n_docs, share, {_ranked('topic', 'term')}
FROM (SELECT m.topic, m.term, sum(m.weight) AS weight, count(*) AS n_docs,
             sum(m.weight) / any_value(t.weight) AS share
      FROM matches m JOIN totals t USING (topic) GROUP BY m.topic, m.term)"""

ONTOLOGY_TERM_COVERAGE_SQL = SCORING_CTES + """
SELECT p.topic, p.term, coalesce(c.cf, 0)::BIGINT AS cf, coalesce(c.df, 0)::BIGINT AS df,
       coalesce(c.df, 0) = (SELECT n FROM n) AS zero_weight
FROM (SELECT DISTINCT topic, term FROM pairs) p LEFT JOIN counts c USING (term)"""

UNMATCHED_REPORTS_SQL = SCORING_CTES + f"""
SELECT c.doc_id, len(t.tokens)::BIGINT AS n_tokens, w.total_weight,
       regexp_full_match(c.text, '{_WS}*') AS blank
FROM corpus c JOIN tokens t USING (doc_id) JOIN doc_weights w USING (doc_id)
WHERE c.doc_id NOT IN (SELECT doc_id FROM scores)"""

ONTOLOGY_EXPANSION_CANDIDATES_SQL = SCORING_CTES + """,
cand AS (SELECT doc_id, term, weight FROM weights
         WHERE weight > 0 AND term NOT IN (SELECT term FROM pairs)),
stats AS (SELECT s.topic, c.term, count(*) AS n_docs, sum(c.weight) AS weight
          FROM cand c JOIN scores s USING (doc_id) GROUP BY ALL)
SELECT topic, rank, term, n_docs, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY topic
                               ORDER BY n_docs DESC, round(weight, 6) DESC, term)::INTEGER AS rank
  FROM stats) WHERE rank <= 20"""

PER_GROUP_IDF_TOPIC_WEIGHTS_SQL = SCORING_CTES + f""",
gtf AS (SELECT c.issuer_id, tf.doc_id, tf.term, tf.tf FROM tf JOIN corpus c USING (doc_id)),
gcounts AS (SELECT issuer_id, term, sum(tf) AS cf, count(*) AS df FROM gtf GROUP BY ALL),
gvocab AS (SELECT * FROM gcounts
           QUALIFY row_number() OVER (PARTITION BY issuer_id ORDER BY cf DESC, term) <= 262144),
gn AS (SELECT issuer_id, count(*) AS n FROM corpus GROUP BY ALL),
gidf AS (SELECT v.issuer_id, v.term, ln((gn.n + 1.0) / (v.df + 1.0)) AS idf
         FROM gvocab v JOIN gn ON v.issuer_id IS NOT DISTINCT FROM gn.issuer_id),
gm AS (SELECT g.issuer_id, p.topic, g.tf * i.idf AS weight
       FROM gtf g JOIN (SELECT DISTINCT topic, term FROM pairs) p USING (term)
       JOIN gidf i ON i.term = g.term AND i.issuer_id IS NOT DISTINCT FROM g.issuer_id
       WHERE g.tf * i.idf > 0)
SELECT issuer_id, topic, weight, {_ranked('issuer_id')}
FROM (SELECT issuer_id, topic, sum(weight) AS weight FROM gm GROUP BY ALL)"""

TOPIC_SHARE_OF_REPORT_SQL = SCORING_CTES + """
SELECT s.doc_id, s.topic, s.weight, s.weight / w.total_weight AS share
FROM scores s JOIN doc_weights w USING (doc_id)"""

CORPUS_PROFILE_BY_LANGUAGE_SQL = PLAIN_CTES + """
SELECT c.lang, count(*) AS n_docs, count(*) FILTER (WHERE len(t.tokens) = 0) AS n_empty,
       sum(len(t.tokens))::BIGINT AS n_tokens, sum(length(c.text))::BIGINT AS n_chars
FROM corpus c JOIN tokens t USING (doc_id) GROUP BY c.lang"""

TOPIC_WEIGHTS_BY_REPORT_KIND_SQL = SCORING_CTES + f"""
SELECT kind, topic, weight, n_docs, {_ranked('kind')}
FROM (SELECT lower(regexp_replace(c.kind, '^{_WS}+|{_WS}+$', '', 'g')) AS kind, s.topic,
             sum(s.weight) AS weight, count(*) AS n_docs
      FROM scores s JOIN corpus c USING (doc_id) GROUP BY ALL)"""

ISSUER_TOPIC_LEADERS_SQL = SCORING_CTES + """,
bi AS (SELECT c.issuer_id, s.topic, sum(s.weight) AS weight
       FROM scores s JOIN corpus c USING (doc_id) WHERE c.issuer_id IS NOT NULL GROUP BY ALL),
it AS (SELECT c.issuer_id, sum(w.total_weight) AS total
       FROM doc_weights w JOIN corpus c USING (doc_id) WHERE c.issuer_id IS NOT NULL GROUP BY ALL),
sh AS (SELECT bi.topic, bi.issuer_id, bi.weight / it.total AS share FROM bi JOIN it USING (issuer_id))
SELECT topic, rank, issuer_id, name, share FROM (
  SELECT sh.*, i.name,
         row_number() OVER (PARTITION BY topic ORDER BY round(share, 6) DESC, issuer_id)::INTEGER AS rank
  FROM sh LEFT JOIN issuers i USING (issuer_id)) WHERE rank <= 10"""

ISSUER_REPORT_COVERAGE_SQL = SCORING_CTES + f"""
SELECT i.issuer_id, y.report_year::INTEGER AS report_year,
       count(c.doc_id)::BIGINT AS n_reports,
       count(c.doc_id) FILTER (WHERE regexp_full_match(c.text, '{_WS}*'))::BIGINT AS n_blank
FROM issuers i CROSS JOIN range(2015, 2025) y(report_year)
LEFT JOIN corpus c ON c.issuer_id = i.issuer_id AND c.report_year = y.report_year
GROUP BY ALL"""


PHRASE_MERGE_CORPUS_SQL = MERGE_PHRASES_SQL

READ_HTML_PAGES_SQL = """
SELECT page_id, any_value(issuer_id) AS issuer_id, any_value(file_path) AS file_path,
       coalesce(any_value(html), '') AS html, any_value(fetched_at) AS fetched_at
FROM report_pages GROUP BY page_id"""

VALIDATE_REPORT_TEXTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER w AS rn,
         first_value({'d': doc_id, 'i': issuer_id, 'y': report_year, 'k': kind, 'l': lang,
                      't': text, 'a': loaded_at}) OVER w AS chosen
  FROM report_texts WHERE suffix(doc_id, '.txt')
  WINDOW w AS (PARTITION BY doc_id ORDER BY loaded_at DESC, text DESC NULLS LAST)
)
SELECT doc_id, loaded_at, 'not_txt' AS reason FROM report_texts WHERE NOT suffix(doc_id, '.txt')
UNION ALL
SELECT doc_id, loaded_at,
       CASE WHEN {'d': doc_id, 'i': issuer_id, 'y': report_year, 'k': kind, 'l': lang,
                  't': text, 'a': loaded_at} IS NOT DISTINCT FROM chosen
            THEN 'repeated' ELSE 'superseded' END
FROM ranked WHERE rn > 1"""

VALIDATE_ONTOLOGY_RECORDS_SQL = f"""
WITH tagged AS (
  SELECT id, topic_cd, term,
         CASE WHEN topic_cd IS NULL THEN 'missing_topic'
              WHEN term IS NULL THEN 'missing_term'
              WHEN NOT (regexp_full_match(topic_cd, '{_VALUE}')
                        AND regexp_full_match(term, '{_VALUE}')) THEN 'bad_characters'
         END AS reason
  FROM ontology_terms
)
SELECT id, topic_cd, term, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT id, topic_cd, term, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(topic_cd), lower(term) ORDER BY id) AS rn
  FROM tagged WHERE reason IS NULL) WHERE rn > 1"""

INCREMENTAL_CORPUS_MERGE_SQL = SCORING_CTES + f""",
ch AS (SELECT DISTINCT change_id, doc_id, changed_at,
              lower(regexp_replace(op, '^{_WS}+|{_WS}+$', '', 'g')) AS op
       FROM report_changes),
decide AS (SELECT doc_id, op FROM ch WHERE op IN ('upsert', 'delete')
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT doc_id, issuer_id, text, loaded_at FROM corpus
WHERE doc_id NOT IN (SELECT doc_id FROM decide WHERE op = 'delete')"""

_FILE_PAIRS = f"""
objs AS (
  SELECT file_id, file_name, uploaded_at, unnest(regexp_extract_all(body, '\\{{[^{{}}]*\\}}')) AS j
  FROM ontology_files
),
recs AS (
  SELECT file_id, file_name, uploaded_at,
         json_extract_string(j, '$.topic_cd') AS topic_cd, json_extract_string(j, '$.term') AS term
  FROM objs WHERE json_valid(j)
),
fpairs AS (
  SELECT DISTINCT file_name, lower(topic_cd) AS topic, replace(lower(term), ' ', '_') AS term,
         lower(term) AS phrase
  FROM recs
  WHERE topic_cd IS NOT NULL AND term IS NOT NULL
    AND regexp_full_match(topic_cd, '{_VALUE}') AND regexp_full_match(term, '{_VALUE}')
)"""

READ_ONTOLOGY_FILES_SQL = "WITH" + _FILE_PAIRS + "SELECT * FROM fpairs"

ONTOLOGY_VERSION_DIFF_SQL = "WITH" + _FILE_PAIRS + """,
ord AS (SELECT file_name, lag(file_name) OVER (ORDER BY uploaded_at, file_id) AS prev_name
        FROM ontology_files),
cur AS (SELECT DISTINCT file_name, topic, term FROM fpairs),
prev AS (SELECT o.file_name, c.topic, c.term FROM ord o JOIN cur c ON c.file_name = o.prev_name)
(SELECT file_name, topic, term, 'added' AS change FROM cur
 EXCEPT SELECT file_name, topic, term, 'added' FROM prev)
UNION ALL
(SELECT file_name, topic, term, 'removed' FROM prev
 EXCEPT SELECT file_name, topic, term, 'removed' FROM cur)"""

STREAM_CHANGE_LAG_MONITOR_SQL = """
WITH c AS (SELECT DISTINCT * FROM report_changes)
SELECT arrived_at::DATE AS day, count(*) AS n_changes,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(changed_at) > 86400000000) AS n_late,
       max(trunc((epoch_us(arrived_at) - epoch_us(changed_at)) / 1000000.0))::BIGINT AS max_lag_s
FROM c GROUP BY ALL"""

STREAM_TOPIC_MENTIONS_DAILY_SQL = """WITH rowsx AS (
  SELECT row_number() OVER () AS doc_id, coalesce(text, '') AS text, loaded_at
  FROM (SELECT DISTINCT * FROM report_texts WHERE suffix(doc_id, '.txt'))
),""" + _base_ctes(merge=True, docs="rowsx") + """,
mention AS (
  SELECT t.doc_id, p.topic, count(*) AS n
  FROM (SELECT doc_id, unnest(tokens) AS term FROM tokens) t
  JOIN (SELECT DISTINCT topic, term FROM pairs) p USING (term) GROUP BY ALL
)
SELECT r.loaded_at::DATE AS day, m.topic, sum(m.n)::BIGINT AS mentions, count(*) AS n_docs
FROM mention m JOIN rowsx r USING (doc_id) GROUP BY ALL"""

PHRASE_HITS_SQL = SCORING_CTES + """
SELECT DISTINCT n.doc_id, p.topic, p.phrase FROM normalized n JOIN pairs p ON contains(n.text, p.phrase)"""

TOPIC_WEIGHTS_BY_SECTOR_SQL = SCORING_CTES + f"""
SELECT sector, topic, weight, n_docs, {_ranked('sector')}
FROM (SELECT i.sector, s.topic, sum(s.weight) AS weight, count(*) AS n_docs
      FROM scores s JOIN corpus c USING (doc_id)
      LEFT JOIN (SELECT issuer_id, any_value(sector) AS sector FROM issuers GROUP BY issuer_id) i
        ON i.issuer_id = c.issuer_id
      GROUP BY ALL)"""

TOPIC_WEIGHTS_BY_COUNTRY_SQL = SCORING_CTES + f"""
SELECT country, topic, weight, n_docs, {_ranked('country')}
FROM (SELECT i.country, s.topic, sum(s.weight) AS weight, count(*) AS n_docs
      FROM scores s JOIN corpus c USING (doc_id)
      LEFT JOIN (SELECT issuer_id, any_value(country) AS country FROM issuers GROUP BY issuer_id) i
        ON i.issuer_id = c.issuer_id
      GROUP BY ALL)"""

TOPIC_TERM_TREND_BY_YEAR_SQL = SCORING_CTES + """
SELECT m.topic, m.term, c.report_year, sum(m.weight) AS weight, count(*) AS n_docs
FROM matches m JOIN corpus c USING (doc_id) GROUP BY ALL"""

ISSUER_TOPIC_PEERS_SQL = SCORING_CTES + """,
w AS (SELECT c.issuer_id, s.topic, sum(s.weight) AS weight
      FROM scores s JOIN corpus c USING (doc_id) WHERE c.issuer_id IS NOT NULL GROUP BY ALL),
norms AS (SELECT issuer_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY issuer_id),
dots AS (SELECT a.issuer_id, b.issuer_id AS peer_id, sum(a.weight * b.weight) AS dot
         FROM w a JOIN w b USING (topic) GROUP BY ALL),
both_ways AS (SELECT a.issuer_id, b.issuer_id AS peer_id, coalesce(d.dot, 0) / (a.norm * b.norm) AS similarity
          FROM norms a JOIN norms b ON a.issuer_id <> b.issuer_id
          LEFT JOIN dots d ON d.issuer_id = a.issuer_id AND d.peer_id = b.issuer_id)
SELECT issuer_id, rank, peer_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY issuer_id ORDER BY round(similarity, 6) DESC, peer_id)::INTEGER AS rank
  FROM both_ways) WHERE rank <= 5"""

TOPIC_WEIGHT_SUBTOTALS_SQL = SCORING_CTES + f""",
r AS (SELECT i.sector, i.country, c.report_year,
             lower(regexp_replace(c.kind, '^{_WS}+|{_WS}+$', '', 'g')) AS kind, s.topic, s.weight
      FROM scores s JOIN corpus c USING (doc_id)
      LEFT JOIN (SELECT issuer_id, any_value(sector) AS sector, any_value(country) AS country
                 FROM issuers GROUP BY issuer_id) i ON i.issuer_id = c.issuer_id)
SELECT grouping(sector) = 0, grouping(country) = 0, grouping(report_year) = 0, grouping(kind) = 0,
       sector, country, report_year, kind, topic, sum(weight) AS weight, count(*) AS n_docs
FROM r GROUP BY topic, CUBE (sector, country, report_year, kind)"""

ISSUER_TOPIC_SMOOTHED_TREND_SQL = SCORING_CTES + """,
years AS (SELECT DISTINCT issuer_id, report_year FROM corpus WHERE issuer_id IS NOT NULL AND report_year IS NOT NULL),
w AS (SELECT c.issuer_id, c.report_year, s.topic, sum(s.weight) AS weight
      FROM scores s JOIN corpus c USING (doc_id) GROUP BY ALL)
SELECT y.issuer_id, y.report_year, w.topic,
       coalesce(sum(w.weight) FILTER (WHERE w.report_year = y.report_year), 0) AS weight,
       any_value(n.n_years)::INTEGER AS n_years, sum(w.weight) / any_value(n.n_years) AS mean_weight
FROM years y
JOIN w ON w.issuer_id = y.issuer_id AND w.report_year BETWEEN y.report_year - 2 AND y.report_year
JOIN (SELECT a.issuer_id, a.report_year, count(*) AS n_years
      FROM years a JOIN years b ON b.issuer_id = a.issuer_id AND b.report_year BETWEEN a.report_year - 2 AND a.report_year
      GROUP BY ALL) n ON n.issuer_id = y.issuer_id AND n.report_year = y.report_year
GROUP BY y.issuer_id, y.report_year, w.topic"""

EXACT_DUPLICATE_REPORTS_SQL = SCORING_CTES + """,
grp AS (SELECT text, min(doc_id) AS group_id, count(*) AS n_copies
        FROM normalized GROUP BY text HAVING count(*) > 1)
SELECT n.doc_id, g.group_id, g.n_copies FROM normalized n JOIN grp g USING (text)"""

SQL_BY_JOB = {
    name[:-4].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
