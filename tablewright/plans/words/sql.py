"""DuckDB reference queries that define the expected results of the word reports."""

TOP_WORDS = r"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS position, word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '[^ \n\r]+')) AS word FROM documents)
GROUP BY word
QUALIFY position <= 20
"""

COUNT_MATCHING_TOKENS = """
SELECT doc_id, len(tokens)::INT AS n_tokens,
       len([token FOR token IN tokens IF length(token) >= 2 AND token[1] = token[-1]])::INT AS n_matching
FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ ]+') AS tokens FROM documents)
"""
