r"""SQL fragments (DuckDB dialect) that state the shared inputs of the text jobs.

They are written independently of the Spark code and serve as its test: each
query module composes them into a statement of what its result must be.
Tables are addressed by their plain names (``comments``, ``post_lines``...).
"""

# Distinct lower-case stop words, without note lines.
STOP_WORDS_CTE = r"""
stop_words AS (
  SELECT DISTINCT lower(trim(value)) AS word FROM stop_list
  WHERE NOT contains(value, '#') AND lower(trim(value)) <> ''
),
stop_set AS (SELECT coalesce(list(word), []::VARCHAR[]) AS sw FROM stop_words)"""

# The latest crawl of every comment.
CURRENT_COMMENTS_CTE = r"""
current_comments AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC) = 1
)"""

# Cleaned, tokenised current comments.
CLEAN_COMMENTS_CTE = r"""
clean_comments AS (
  SELECT comment_id, community, score, created_utc, normalized,
         list_filter(string_split(lower(normalized), ' '),
                     lambda x: x <> '' AND NOT list_contains(sw, x)) AS tokens
  FROM (SELECT id AS comment_id, subreddit_name AS community, score, created_utc,
               trim(regexp_replace(body, '[^A-Za-z.''?!]+', ' ', 'g')) AS normalized
        FROM current_comments WHERE body <> '[deleted]') c, stop_set
  WHERE normalized <> ''
)"""

# A quoted list item with Python string escapes, and one decoded piece.
_ESC = r"""\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[\\''"nrt])"""
ITEM_RE = (r"''[^''\\]*(?:" + _ESC + r"[^''\\]*)*''|" +
           r'"[^"\\]*(?:' + _ESC + r'[^"\\]*)*"')
PIECE_RE = _ESC + r"|[^\\]+"
WS = r"[ \t\n\v\f\r]"

# Parsed post lines: tag, decoded items, text and tokens.
PARSED_POSTS_CTE = r"""
post_parse AS (
  SELECT file_name, line_no, value, instr(value, ';') > 0 AS has_sep,
         regexp_replace(substr(value, instr(value, ';') + 1), '^WS+|WS+$', '', 'g') AS rest
  FROM post_lines WHERE NOT regexp_full_match(value, 'WS*')
),
post_items AS (
  SELECT *, regexp_extract_all(rest, 'ITEM') AS raw FROM post_parse WHERE has_sep
),
parsed_posts AS (
  SELECT file_name, line_no, file_name || ':' || line_no AS post_id,
         regexp_replace(substr(value, 1, instr(value, ';') - 1), '^WS+|WS+$', '', 'g') AS platform,
         list_transform(raw, lambda r: array_to_string(list_transform(
             regexp_extract_all(substr(r, 2, length(r) - 2), 'PIECE'),
             lambda p: CASE WHEN NOT starts_with(p, '\') THEN p
                            WHEN p = '\n' THEN chr(10) WHEN p = '\r' THEN chr(13)
                            WHEN p = '\t' THEN chr(9)
                            WHEN length(p) = 2 THEN substr(p, 2, 1)
                            ELSE chr(('0x' || substr(p, 3))::INTEGER) END), '')) AS items
  FROM post_items WHERE '[' || array_to_string(raw, ', ') || ']' = rest
),
post_docs AS (
  SELECT file_name, line_no, post_id, platform, items, array_to_string(items, ' ') AS text,
         list_filter(regexp_split_to_array(lower(array_to_string(items, ' ')), 'WS+'),
                     lambda x: x <> '' AND NOT list_contains(sw, x)) AS tokens
  FROM parsed_posts, stop_set
)""".replace("ITEM", ITEM_RE).replace("PIECE", PIECE_RE).replace("WS", WS)

# Every community's TF-IDF corpus and weights.
COMMUNITY_WEIGHTS_CTE = r"""
communities AS (SELECT DISTINCT subreddit_name AS community FROM current_comments),
top_comments AS (
  SELECT subreddit_name AS community, id AS comment_id FROM current_comments
  QUALIFY row_number() OVER (PARTITION BY subreddit_name ORDER BY score DESC, id) <= 25
),
kept AS (
  SELECT c.community, c.comment_id AS doc_ref, c.tokens
  FROM clean_comments c JOIN top_comments t USING (community, comment_id)
),
corpus AS (
  SELECT g.community, p.post_id AS doc_ref, p.platform, 'post' AS kind, p.tokens
  FROM post_docs p CROSS JOIN communities g
  UNION ALL SELECT community, doc_ref, 'reddit', 'comment', tokens FROM kept
),
corpus_size AS (SELECT community, count(*) AS n_docs FROM corpus GROUP BY community),
tf AS (
  SELECT community, doc_ref, platform, kind, term, count(*) AS tf
  FROM (SELECT community, doc_ref, platform, kind, unnest(tokens) AS term FROM corpus)
  GROUP BY ALL
),
df AS (SELECT community, term, count(*) AS df FROM tf GROUP BY ALL),
weights AS (
  SELECT tf.community, doc_ref, platform, kind, tf.term, tf.tf,
         tf.tf * ln((s.n_docs + 1) / (df.df + 1)) AS weight
  FROM tf JOIN df USING (community, term) JOIN corpus_size s USING (community)
)"""

# Cosine similarity of every post/comment pair of a community's corpus.
SIMILARITY_CTE = r"""
norms AS (
  SELECT community, doc_ref, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY ALL
),
dots AS (
  SELECT p.community, p.doc_ref AS post_id, c.doc_ref AS comment_id,
         sum(p.weight * c.weight) AS dot
  FROM weights p JOIN weights c
    ON p.community = c.community AND p.term = c.term AND p.kind = 'post' AND c.kind = 'comment'
  GROUP BY ALL
),
similarity AS (
  SELECT d.community, post_id, comment_id, least(dot / (pn.norm * cn.norm), 1.0) AS similarity
  FROM dots d
  JOIN norms pn ON pn.community = d.community AND pn.doc_ref = d.post_id
  JOIN norms cn ON cn.community = d.community AND cn.doc_ref = d.comment_id
  WHERE dot > 0
)"""


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH`` the given fragments, then ``select``."""
    return "WITH " + ",".join(ctes) + "\n" + select
