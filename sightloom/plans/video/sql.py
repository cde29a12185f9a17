"""DuckDB SQL equivalents of the exact (non-approximate) keypoint queries."""

USABLE_KEYPOINTS = """(
    SELECT DISTINCT video_id, frame_no, kp_no, descriptor::DOUBLE[] AS d
    FROM frame_keypoints
    WHERE isfinite(x) AND isfinite(y) AND len(descriptor) = 128 AND list_count(descriptor) = 128
)"""

ADJACENT_FRAME_MATCHES = f"""
WITH pairs AS (
    SELECT *, lag(frame_no) OVER (PARTITION BY video_id ORDER BY frame_no) AS prev_frame_no
    FROM (SELECT DISTINCT video_id, frame_no FROM video_frames)
), distances AS (
    SELECT pairs.*, later.kp_no, earlier.kp_no AS other,
        round(list_distance(later.d, earlier.d) ** 2)::BIGINT AS squared
    FROM pairs
    JOIN {USABLE_KEYPOINTS} later USING (video_id, frame_no)
    JOIN {USABLE_KEYPOINTS} earlier
        ON earlier.video_id = pairs.video_id AND earlier.frame_no = prev_frame_no
)
SELECT video_id, frame_no, kp_no, prev_frame_no, arg_min(other, squared) AS prev_kp_no,
    min(squared) AS sq_dist, min(squared, 2)[2] AS second_sq_dist
FROM distances
GROUP BY video_id, frame_no, kp_no, prev_frame_no
HAVING 100 * sq_dist < 64 * second_sq_dist
"""
