"""DuckDB SQL equivalents of the photo path and tag queries."""

_CLASS_PHOTOS_SQL = r"""(
    SELECT *, split_part(file_path, '/', 1) AS root, split_part(file_path, '/', 2) AS folder,
        regexp_replace(lower(folder), '[^a-z0-9]+', ' ', 'g') AS label
    FROM image_files
    WHERE regexp_full_match(file_path, '(train|test)/[^/]+/[^/]+\.(png|PNG|jpg|JPG|jpeg|JPEG)')
)"""

PICTURE_TAGS_SQL = """(
    SELECT file_path, concept.tag AS tag, max(concept.score) AS score
    FROM (SELECT file_path, unnest(concepts) AS concept FROM image_files)
    WHERE concept.tag IS NOT NULL AND isfinite(concept.score)
    GROUP BY ALL
)"""

IMAGE_FOLDER_SCAN_SQL = f"""
SELECT file_path, root, folder, label, octet_length(content) AS n_bytes, sha1(content) AS sha1
FROM {_CLASS_PHOTOS_SQL}
WHERE octet_length(content) > 0
"""

STABLE_HASH_SPLIT_SQL = f"""
SELECT file_path, label,
    ('0x' || right(sha1(split_part(file_path, '_nohash_', 1)), 7))::BIGINT % 134217728
        * (100 / 134217727) AS pct,
    CASE WHEN pct < 10 THEN 'validation' WHEN pct < 20 THEN 'testing' ELSE 'training' END AS split
FROM {_CLASS_PHOTOS_SQL}
"""

CLASS_CENSUS_SQL = f"""
SELECT label, count(*) AS n,
    count(*) FILTER (split = 'training') AS n_training,
    count(*) FILTER (split = 'testing') AS n_testing,
    count(*) FILTER (split = 'validation') AS n_validation,
    n < 20 AS too_few, n > 134217727 AS too_many,
    least(n_training, n_testing, n_validation) = 0 AS empty_split,
    count(*) OVER () >= 2 AS enough_classes
FROM ({STABLE_HASH_SPLIT_SQL})
GROUP BY label
"""

LABEL_ENCODING_SQL = f"""
WITH listed AS (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS place
    FROM (SELECT DISTINCT label FROM {_CLASS_PHOTOS_SQL} WHERE root = 'train')
), encoded AS (
    SELECT file_path, label, coalesce(place, -1)::INT AS label_id,
        (SELECT count(*) FROM listed) AS size
    FROM {_CLASS_PHOTOS_SQL} LEFT JOIN listed USING (label)
)
SELECT file_path, label, label_id,
    list_transform(range(size), lambda place: (place = label_id)::INT) AS one_hot,
    CASE WHEN label_id >= 0 THEN label END AS decoded
FROM encoded
"""

IMAGE_TOP_TAGS_SQL = f"""
WITH ranked AS (
    SELECT file_path, count(*) AS n, list(tag ORDER BY score DESC, tag) AS tags,
        list(score ORDER BY score DESC) AS scores
    FROM {PICTURE_TAGS_SQL} GROUP BY file_path
)
SELECT file_path, coalesce(n, 0)::INT AS n_tags, coalesce(tags[:5], []) AS tags,
    coalesce(scores[:5], []) AS scores
FROM image_files LEFT JOIN ranked USING (file_path)
"""

TOP_IMAGES_PER_TAG_SQL = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score DESC, file_path)::INT AS rank_no,
    file_path, score
FROM {PICTURE_TAGS_SQL}
QUALIFY rank_no <= 10
"""
