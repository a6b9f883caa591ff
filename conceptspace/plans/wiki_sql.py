"""Plain SQL statements (DuckDB dialect) of the study jobs that SQL can state.

Each constant computes the same rows as the Spark job of the same name over
the input tables registered as views under their table names.  They serve as
independent checks of the Spark plans; the shared CTE prefixes build the
corpus, the kept tokens, tags, lemmas, normalized terms and the vocabulary.
"""

CORPUS_CTE = """
pages AS (
  SELECT DISTINCT page_id, category, title FROM wiki_pages WHERE page_id IS NOT NULL
), ranked_revisions AS (
  SELECT page_id, rev_id, text,
         row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn
  FROM wiki_revisions WHERE page_id IS NOT NULL
), docs AS (
  SELECT p.page_id, p.category, p.title, r.rev_id, r.text AS body,
         coalesce(r.text, '') || ' ' || p.title AS text
  FROM pages p JOIN ranked_revisions r ON r.page_id = p.page_id AND r.rn = 1
), corpus AS (
  SELECT (row_number() OVER (ORDER BY category, page_id) - 1)::BIGINT AS doc_id, * FROM docs
)"""

TOKENS_CTE = CORPUS_CTE + r""",
raw_tokens AS (
  SELECT doc_id, category, unnest(toks) AS raw, generate_subscripts(toks, 1) AS tpos
  FROM (SELECT doc_id, category, regexp_extract_all(text, '[\p{L}\p{N}_]+') AS toks FROM corpus)
), kept AS (
  SELECT doc_id, category, tpos, lower(raw) AS token FROM raw_tokens
  WHERE lower(raw) NOT IN (SELECT word FROM stop_words)
), best_tag AS (
  SELECT token, tag FROM (
    SELECT token, tag, row_number() OVER (PARTITION BY token ORDER BY freq DESC, tag) AS rn FROM pos_lexicon)
  WHERE rn = 1
), tagged AS (
  SELECT t.token, coalesce(b.tag, 'NN') AS tag,
         CASE upper(coalesce(b.tag, 'NN')) WHEN 'JJ' THEN 'a' WHEN 'NN' THEN 'n' WHEN 'VBD' THEN 'v'
           WHEN 'VBN' THEN 'v' WHEN 'VBP' THEN 'v' WHEN 'RB' THEN 'r' ELSE 'n' END AS pos
  FROM (SELECT DISTINCT token FROM kept) t LEFT JOIN best_tag b USING (token)
), candidates AS (
  SELECT token, pos, token AS cand FROM tagged
  UNION ALL
  SELECT t.token, t.pos, e.lemma FROM tagged t JOIN lemma_exceptions e ON e.token = t.token AND e.pos = t.pos
  UNION ALL
  SELECT t.token, t.pos, left(t.token, length(t.token) - length(r.suffix)) || r.replacement
  FROM tagged t JOIN suffix_rules r
    ON r.pos = t.pos AND ends_with(t.token, r.suffix) AND length(t.token) > length(r.suffix)
  WHERE NOT EXISTS (SELECT 1 FROM lemma_exceptions e WHERE e.token = t.token AND e.pos = t.pos)
), best_lemma AS (
  SELECT token, pos, cand FROM (
    SELECT c.token, c.pos, c.cand,
           row_number() OVER (PARTITION BY c.token, c.pos ORDER BY length(c.cand), c.cand) AS rn
    FROM candidates c
    WHERE EXISTS (SELECT 1 FROM lemma_dictionary d WHERE d.lemma = c.cand AND d.pos = c.pos))
  WHERE rn = 1
), lemmas AS (
  SELECT t.token, t.pos, coalesce(b.cand, t.token) AS lemma
  FROM tagged t LEFT JOIN best_lemma b USING (token, pos)
), normalized AS (
  SELECT c.doc_id, c.category,
         coalesce(list(l.lemma ORDER BY k.tpos) FILTER (WHERE l.lemma IS NOT NULL), []) AS terms
  FROM corpus c LEFT JOIN kept k ON k.doc_id = c.doc_id LEFT JOIN lemmas l ON l.token = k.token
  GROUP BY c.doc_id, c.category
)"""

VOCAB_CTE = TOKENS_CTE + """,
term_counts AS (
  SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM normalized) GROUP BY ALL
), term_stats AS (
  SELECT term, sum(tf) AS total_count, count(*) AS doc_freq FROM term_counts GROUP BY term
), n_docs AS (SELECT count(*) AS n FROM corpus
), vocab AS (
  SELECT (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS term_id, term,
         total_count::BIGINT AS total_count, doc_freq::BIGINT AS doc_freq,
         ln((n + 1.0) / (doc_freq + 1.0)) AS idf
  FROM term_stats, n_docs
  QUALIFY term_id < 1000
)"""

BUILD_CORPUS_SQL = "WITH " + CORPUS_CTE + """
SELECT doc_id, page_id, category, title, rev_id, body, text FROM corpus"""

EXPORT_ID_CHECK_SQL = """
WITH stats AS (
  SELECT category, count(*)::BIGINT AS page_rows, count(DISTINCT page_id)::BIGINT AS distinct_page_ids,
         count(*) FILTER (WHERE page_id IS NULL)::BIGINT AS null_page_ids
  FROM wiki_pages GROUP BY category
), distinct_rows AS (
  SELECT category, count(*) AS n FROM (SELECT DISTINCT * FROM wiki_pages) GROUP BY category
)
SELECT s.category, page_rows, distinct_page_ids, null_page_ids, (page_rows - d.n)::BIGINT AS duplicate_rows,
       page_rows = distinct_page_ids AND null_page_ids = 0 AS passed
FROM stats s JOIN distinct_rows d ON s.category IS NOT DISTINCT FROM d.category"""

CLAUSE_SPLIT_SQL = "WITH " + CORPUS_CTE + r""",
pieces AS (
  SELECT doc_id, list_filter(list_transform(string_split_regex(text, '[.,!?]'),
           lambda p: regexp_replace(p, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g')),
         lambda p: length(p) > 0) AS cl
  FROM corpus
)
SELECT doc_id, (generate_subscripts(cl, 1) - 1)::INTEGER AS clause_no, unnest(cl) AS clause FROM pieces"""

TOKENIZE_SQL = CLAUSE_SPLIT_SQL.replace(
    "SELECT doc_id, (generate_subscripts(cl, 1) - 1)::INTEGER AS clause_no, unnest(cl) AS clause FROM pieces",
    r"""SELECT doc_id, clause_no, (generate_subscripts(toks, 1) - 1)::INTEGER AS token_no, lower(unnest(toks)) AS token
FROM (SELECT doc_id, clause_no, regexp_extract_all(clause, '[\p{L}\p{N}_]+') AS toks FROM (
  SELECT doc_id, (generate_subscripts(cl, 1) - 1)::INTEGER AS clause_no, unnest(cl) AS clause FROM pieces))""")

STOPWORD_FILTER_SQL = "SELECT * FROM (" + TOKENIZE_SQL + ") WHERE token NOT IN (SELECT word FROM stop_words)"

POS_TAG_SQL = "WITH " + TOKENS_CTE + "\nSELECT token, tag, pos FROM tagged"

LEMMATIZE_SQL = "WITH " + TOKENS_CTE + "\nSELECT token, pos, lemma FROM lemmas"

NORMALIZE_CORPUS_SQL = "WITH " + TOKENS_CTE + "\nSELECT doc_id, category, terms FROM normalized"

VOCABULARY_TOP_N_SQL = "WITH " + VOCAB_CTE + "\nSELECT term_id, term, total_count, doc_freq, idf FROM vocab"

VOCABULARY_PRUNED_SQL = "WITH " + VOCAB_CTE.replace(
    "FROM term_stats, n_docs\n  QUALIFY",
    "FROM term_stats, n_docs\n  WHERE doc_freq >= 2 AND doc_freq <= 0.9 * n\n  QUALIFY") + \
    "\nSELECT term_id, term, total_count, doc_freq, idf FROM vocab"

TFIDF_WEIGHTS_SQL = "WITH " + VOCAB_CTE + """
SELECT c.doc_id, v.term_id, c.tf::BIGINT AS tf, c.tf * v.idf AS weight FROM term_counts c JOIN vocab v USING (term)"""

TERM_COOCCURRENCE_SQL = "WITH " + VOCAB_CTE + """,
positions AS (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS i FROM normalized),
vocab_positions AS (SELECT p.* FROM positions p JOIN vocab v USING (term)),
cooc AS (
  SELECT least(a.term, b.term) AS term_a, greatest(a.term, b.term) AS term_b, count(*)::BIGINT AS count
  FROM vocab_positions a JOIN vocab_positions b ON a.doc_id = b.doc_id AND b.i > a.i AND b.i <= a.i + 5
  WHERE a.term <> b.term GROUP BY ALL
)"""

PPMI_SQL = TERM_COOCCURRENCE_SQL + """,
total AS (SELECT sum(count) AS t FROM cooc),
marginal AS (
  SELECT term, sum(count) / (2.0 * (SELECT t FROM total)) AS p
  FROM (SELECT term_a AS term, count FROM cooc UNION ALL SELECT term_b, count FROM cooc) GROUP BY term
)
SELECT c.term_a, c.term_b, c.count,
       greatest(0.0, ln((c.count / (SELECT t FROM total)) / (ma.p * mb.p))) AS ppmi
FROM cooc c JOIN marginal ma ON ma.term = c.term_a JOIN marginal mb ON mb.term = c.term_b"""

TERM_COOCCURRENCE_SQL = TERM_COOCCURRENCE_SQL + "\nSELECT term_a, term_b, count FROM cooc"

CORPUS_TEXT_PROFILE_SQL = "WITH " + CORPUS_CTE + r""",
toks AS (
  SELECT doc_id, category, list_transform(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS t FROM corpus
), distinct_tokens AS (
  SELECT category, count(DISTINCT tok)::BIGINT AS n FROM (SELECT category, unnest(t) AS tok FROM toks) GROUP BY category
)
SELECT c.category, count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE body IS NULL)::BIGINT AS null_bodies,
       count(*) FILTER (WHERE body = '')::BIGINT AS empty_bodies,
       sum(len(t.t))::BIGINT AS tokens, coalesce(any_value(d.n), 0)::BIGINT AS distinct_tokens,
       count(*) FILTER (WHERE NOT regexp_matches(c.text, '[.,!?]'))::BIGINT AS no_delimiter,
       count(*) FILTER (WHERE regexp_matches(c.text, '[^\x00-\x7F]'))::BIGINT AS non_ascii,
       count(DISTINCT c.text)::BIGINT AS distinct_texts
FROM corpus c JOIN toks t USING (doc_id) LEFT JOIN distinct_tokens d ON d.category = c.category
GROUP BY c.category"""

DOC_PAIR_JACCARD_SQL = "WITH " + TOKENS_CTE + """,
sets AS (SELECT c.doc_id, c.page_id, c.category, list_distinct(n.terms) AS s
         FROM corpus c JOIN normalized n USING (doc_id)),
resolved AS (
  SELECT r.request_id, a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, a.s AS sa, b.s AS sb
  FROM doc_pair_requests r
  LEFT JOIN sets a ON a.page_id = r.page_a AND a.category = r.category_a
  LEFT JOIN sets b ON b.page_id = r.page_b AND b.category = r.category_b
)
SELECT request_id, doc_id_a, doc_id_b,
  CASE WHEN doc_id_a IS NOT NULL AND doc_id_b IS NOT NULL THEN len(list_intersect(sa, sb))::BIGINT END AS shared,
  CASE WHEN doc_id_a IS NOT NULL AND doc_id_b IS NOT NULL THEN
    CASE WHEN len(sa) + len(sb) = 0 THEN 0.0
         ELSE len(list_intersect(sa, sb)) / (len(sa) + len(sb) - len(list_intersect(sa, sb)))::DOUBLE END END
    AS jaccard
FROM resolved"""

COSINE_SIMILARITY_JOIN_SQL = """
WITH e AS (
  SELECT vec_id, embedding::DOUBLE[] AS v,
         embedding IS NOT NULL AND list_count(embedding) = len(embedding)
           AND len(list_filter(embedding::DOUBLE[], lambda x: isnan(x))) = 0 AS ok
  FROM embeddings
)
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b,
  CASE WHEN NOT (a.ok AND b.ok) OR len(a.v) <> len(b.v) THEN NULL
       WHEN list_dot_product(a.v, a.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN 0.0
       ELSE greatest(-1.0, least(1.0, list_dot_product(a.v, b.v)
            / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))))) END AS score
FROM e a JOIN e b ON a.vec_id < b.vec_id"""

INCREMENTAL_CORPUS_UPSERT_SQL = "WITH " + CORPUS_CTE + """
SELECT page_id, category, title, rev_id, body, text FROM corpus"""
