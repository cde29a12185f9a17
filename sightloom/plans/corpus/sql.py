"""DuckDB reference SQL for the corpus queries."""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \r\n]+')) AS word FROM documents)
GROUP BY word
"""
