"""DuckDB reference SQL for the caption text queries."""

_ENTRIES = """(
    SELECT *,
        CASE
            WHEN row_number() OVER (ORDER BY entry_id) <= 85 * count(*) OVER () // 100 THEN 'train'
            WHEN row_number() OVER (ORDER BY entry_id) <= 90 * count(*) OVER () // 100 THEN 'val'
            ELSE 'test'
        END AS split
    FROM caption_entries
)"""

_TOKEN = r"[\p{L}\p{N}]+|[^\p{Z}\t-\r\x{85}]"

TOKENISED_CAPTIONS = f"""(
    SELECT *, ['<S>'] || regexp_extract_all(lower(raw), '{_TOKEN}') || ['</S>'] AS tokens
    FROM (
        SELECT entry_id, (generate_subscripts(sentences, 1) - 1)::INT AS caption_no, imgid,
            filename, split, unnest(sentences).raw AS raw
        FROM {_ENTRIES}
    )
    WHERE raw IS NOT NULL
)"""

_MODEL_WORDS = "(SELECT * FROM model_weights WHERE tensor = 'word_vectors')"

_LOOKED_UP = f"""(
    SELECT entry_id, caption_no, list(row_no ORDER BY place) AS ids,
        list(row_name ORDER BY place) AS words, list(weights::FLOAT[] ORDER BY place) AS vectors
    FROM (
        SELECT *, if(token IN (SELECT row_name FROM {_MODEL_WORDS}), token, '<UNK>') AS row_name
        FROM (
            SELECT entry_id, caption_no, generate_subscripts(tokens, 1) AS place,
                unnest(tokens) AS token
            FROM {TOKENISED_CAPTIONS}
        )
    ) JOIN {_MODEL_WORDS} USING (row_name)
    GROUP BY entry_id, caption_no
)"""

CAPTION_VOCABULARY = f"""
SELECT word, count(*) AS word_count, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_id
FROM (SELECT unnest(tokens) AS word FROM {TOKENISED_CAPTIONS} WHERE split = 'train')
GROUP BY word
HAVING count(*) >= 2
"""

CAPTION_LENGTH_STATS = f"""
SELECT split, count(DISTINCT entry_id) AS n_entries, count(tokens) AS n_captions,
    min(len(tokens))::INT AS min_length, max(len(tokens))::INT AS max_length,
    avg(len(tokens)) AS mean_length
FROM {_ENTRIES} LEFT JOIN {TOKENISED_CAPTIONS} USING (entry_id, split)
GROUP BY split
"""

CAPTION_ENCODE_DECODE = f"""
SELECT entry_id, caption_no, ids AS token_ids,
    len(list_filter(words, lambda word: word = '<UNK>'))::INT AS n_unknown,
    coalesce(array_to_string(words[2:-2], ' '), '') AS sentence
FROM {_LOOKED_UP}
"""

CAPTION_WORD_VECTORS = f"""
SELECT entry_id, caption_no, len(vectors)::INT AS n_tokens, vectors FROM {_LOOKED_UP}
"""

CAPTION_PADDED_BATCHES = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY entry_id, caption_no) - 1) // 32 AS batch_id
    FROM {_LOOKED_UP}
), sized AS (
    SELECT *, range(1, max(len(ids)) OVER (PARTITION BY batch_id)) AS places FROM batched
)
SELECT entry_id, caption_no, batch_id,
    list_transform(places, lambda i: if(i < len(ids), ids[i], 0)) AS input_ids,
    list_transform(places, lambda i: if(i < len(ids), ids[i + 1], 0)) AS target_ids,
    list_transform(places, lambda i: (i < len(ids))::INT) AS mask
FROM sized
"""

CAPTION_BATCH_LENGTHS = f"""
SELECT batch_id, count(*) AS n_captions, min(len(tokens))::INT AS min_length,
    max(len(tokens))::INT AS max_length, avg(len(tokens)) AS mean_length
FROM (
    SELECT *, (row_number() OVER (ORDER BY entry_id, caption_no) - 1) // 32 AS batch_id
    FROM {TOKENISED_CAPTIONS}
)
GROUP BY batch_id
"""
