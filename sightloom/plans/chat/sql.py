"""DuckDB reference SQL for the request log queries."""

from sightloom.plans.photos.sql import PICTURE_TAGS_SQL

_WORD = r"'[\p{L}\p{N}]+'"

REQUESTS = """(
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.result') AS result
    FROM (SELECT DISTINCT * FROM web_requests)
)"""

_UTTERANCES = f"""(
    SELECT request_id, regexp_extract_all(lower(result ->> 'resolvedQuery'), {_WORD}) AS words
    FROM {REQUESTS}
    WHERE json_type(result, '$.resolvedQuery') = 'VARCHAR'
)"""

_FIRST_RECORDS = """(
    SELECT * FROM lookup_docs
    QUALIFY record_id = min(record_id) OVER (PARTITION BY collection_name, doc_name)
)"""

_RULE_ENTRIES = f"""(
    SELECT *, regexp_extract_all(lower(unnest(entries)), {_WORD}) AS entry FROM agent_rules
)"""

REQUEST_PARAMETERS = f"""
SELECT request_id, member.key AS param_name, member.value AS param_value, endpoint
FROM (
    SELECT *, unnest(map_entries((result -> 'parameters')::MAP(VARCHAR, VARCHAR))) AS member
    FROM {REQUESTS}
    WHERE json_type(result, '$.parameters') = 'OBJECT'
)
WHERE member.value IS NOT NULL
"""

TUTORIAL_REPLY_JOB = f"""
WITH questions AS (
    SELECT request_id, result ->> '$.parameters.prerequisite' AS needs,
        coalesce(needs, result ->> '$.parameters.Tutorial') AS asked
    FROM {REQUESTS} WHERE endpoint = 'tutorial'
)
SELECT request_id, asked, record_id,
    CASE
        WHEN needs IS NOT NULL THEN 'Prerequisites for tutorial ' || asked || ': ' || prerequisite
        ELSE 'Tutorial ' || asked || ' is on ' || held_on || '. Its about ' || description
    END AS speech
FROM questions LEFT JOIN {_FIRST_RECORDS} ON collection_name = 'tutorials' AND doc_name = asked
"""

IMAGE_TAG_REPLY_JOB = f"""
WITH questions AS (
    SELECT request_id, result ->> '$.parameters.image' AS image,
        result ->> '$.parameters.contains' AS wanted
    FROM {REQUESTS} WHERE endpoint = 'image'
), tagged AS (
    SELECT file_path,
        coalesce(list(tag ORDER BY score DESC, tag) FILTER (tag IS NOT NULL), []) AS tags
    FROM image_files LEFT JOIN {PICTURE_TAGS_SQL} USING (file_path)
    GROUP BY file_path
)
SELECT request_id, record_id, list_contains(tags, wanted) AS found,
    CASE
        WHEN tags IS NULL THEN NULL
        WHEN wanted IS NULL THEN 'Image has [' || coalesce(array_to_string(tags, ', '), '') || ']'
        ELSE 'Image ' || image || if(found, ' has ', ' is not ') || wanted
    END AS speech
FROM questions
LEFT JOIN {_FIRST_RECORDS} ON collection_name = 'images' AND doc_name = image
LEFT JOIN tagged ON file_path = url
"""

GALLERY_REPLY_JOB = f"""
WITH winners AS (
    SELECT request_id, rule_id, entries AS links, reply AS speech
    FROM ({REQUEST_PARAMETERS})
    JOIN agent_rules ON kind = 'gallery' AND rule_name = param_name AND rule_value = param_value
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY request_id)
)
SELECT request_id, rule_id, links, speech
FROM {REQUESTS} LEFT JOIN winners USING (request_id)
WHERE endpoint = 'gallery'
"""

INTENT_MATCHING = f"""
WITH scored AS (
    SELECT request_id, rule_id, rule_name,
        coalesce(len(list_intersect(words, entry)), 0)
            / greatest(len(list_distinct(words || entry)), 1) AS score
    FROM {_UTTERANCES} LEFT JOIN {_RULE_ENTRIES} ON kind = 'intent'
)
SELECT request_id, if(score >= 0.2, rule_name, 'fallback') AS intent, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, rule_id) = 1
"""

ENTITY_RESOLUTION = f"""
SELECT request_id, rule_name AS entity, rule_value AS entity_value,
    count(DISTINCT place)::INT AS mentions, (min(place) - 1)::INT AS first_word
FROM (SELECT *, generate_subscripts(words, 1) AS place FROM {_UTTERANCES})
JOIN {_RULE_ENTRIES} ON words[place] = entry[1] AND words[place:place + len(entry) - 1] = entry
WHERE kind = 'entity' AND rule_value IS NOT NULL
GROUP BY ALL
"""

UPLOAD_PAYLOAD_FILES = r"""
WITH uploads AS (
    SELECT DISTINCT request_id,
        regexp_replace(
            regexp_replace(body, '^data:image/(png|jpg|jpeg);base64,', ''), '[\r\n]', '', 'g'
        ) AS text
    FROM web_requests WHERE endpoint = 'upload'
), decoded AS (
    SELECT request_id,
        CASE WHEN length(text) % 4 = 0 AND regexp_full_match(text, '[A-Za-z0-9+/]+={0,2}')
            THEN from_base64(text) END AS payload
    FROM uploads
)
SELECT request_id, payload IS NOT NULL AS ok, octet_length(payload) AS n_bytes,
    sha1(payload) AS sha1, to_base64(payload) AS encoded
FROM decoded
"""
