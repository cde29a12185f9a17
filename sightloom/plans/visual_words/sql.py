"""DuckDB SQL equivalents of the queries that use the pretrained codebook."""

from sightloom.plans.video.sql import USABLE_KEYPOINTS

NEAREST_VISUAL_WORD_SQL = f"""
WITH centres AS (
    SELECT row_no::INT AS cluster, weights AS c FROM model_weights WHERE tensor = 'codebook'
), chosen AS (
    SELECT *, (SELECT min([list_distance(d, c), cluster])[2]::INT FROM centres) AS cluster
    FROM {USABLE_KEYPOINTS}
)
SELECT video_id, frame_no, kp_no, cluster,
    list_sum(list_transform(list_zip(d, c), lambda pair: (pair[1] - pair[2]) ** 2)) AS sq_dist
FROM chosen JOIN centres USING (cluster)
"""

CODEBOOK_COST_SQL = f"""
SELECT video_id, count(*) AS n, count(DISTINCT cluster) AS words_used, sum(sq_dist) AS cost
FROM ({NEAREST_VISUAL_WORD_SQL})
GROUP BY video_id
"""

FRAME_WORD_HISTOGRAMS_SQL = f"""
WITH counted AS (
    SELECT video_id, frame_no, count(cluster) AS n, histogram(cluster::BIGINT) AS counts,
        (SELECT count(*) FROM model_weights WHERE tensor = 'codebook') AS size
    FROM (SELECT DISTINCT video_id, frame_no FROM video_frames)
    LEFT JOIN ({NEAREST_VISUAL_WORD_SQL}) USING (video_id, frame_no)
    GROUP BY video_id, frame_no
)
SELECT video_id, frame_no, n,
    list_transform(range(size), lambda word: coalesce(counts[word] / n, 0)) AS histogram
FROM counted
"""
