"""Tests for motion estimation, key frame extraction and template detection.

Results are compared with brute-force references and synthetic ground truth.
"""

import math
from itertools import combinations, islice, pairwise
from operator import itemgetter

import numpy as np
import pytest

from sightloom.operators.arrow import create_small_df
from sightloom.operators.consensus import fit_transforms
from sightloom.operators.keypoints import _detect_keypoints
from sightloom.operators.matching import collect_templates
from sightloom.operators.video import (
    FRAME_MOTION_CRITERIA,
    TEMPLATE_FIT_CRITERIA,
    key_frames,
    locate_templates,
)
from sightloom.plans.photos.sql import PICTURE_TAGS_SQL
from sightloom.plans.video import frames, objects
from sightloom.plans.video.sql import ADJACENT_FRAME_MATCHES, USABLE_KEYPOINTS
from sightloom.sources.png import decode_png
from tests import brute_force
from tests.support import (
    assert_rows,
    group,
    index_by,
    rows,
    share,
    read_output_rows,
    read_output_lines,
)

FRAME_KEY = ("video_id", "frame_no")
DETECTION_KEY = (*FRAME_KEY, "template_id")
MATCH_SCHEMA = (
    "name string, kp_no int, from_x double, from_y double, to_x double, to_y double"
)


def distinct(items, *keys):
    return {
        key: duplicates[0] for key, duplicates in sorted(group(items, *keys).items())
    }


def sample_subsets(count, size, limit=3000):
    """Return all index subsets of ``size``, or ``limit`` random ones if there are more."""
    subsets = list(islice(combinations(range(count), size), limit + 1))
    if len(subsets) <= limit:
        return np.array(subsets)
    return np.random.default_rng(0).random((limit, count)).argsort(axis=1)[:, :size]


def to_homogeneous(points):
    return np.insert(points, 2, 1.0, axis=-1)


def project(transforms, points):
    projected = to_homogeneous(points) @ transforms.mT
    with np.errstate(all="ignore"):
        return projected[..., :2] / projected[..., 2:]


def homography(sources, targets):
    """Fit a homography by direct linear transform (DLT) to one match set or a batch of sets."""
    normalization = np.diag([0.01, 0.01, 1])
    p = to_homogeneous(sources / 100)
    q = targets / 100
    x_terms = (p, 0 * p, -q[..., :1] * p)
    y_terms = (0 * p, p, -q[..., 1:] * p)
    equations = [np.concatenate(terms, -1) for terms in (x_terms, y_terms)]
    solution = np.linalg.svd(np.concatenate(equations, -2)).Vh[..., -1, :]
    return (
        np.linalg.inv(normalization)
        @ solution.reshape(*solution.shape[:-1], 3, 3)
        @ normalization
    )


def signed_edge_distances(corners, points):
    """Return each point's signed distance to each edge of a convex polygon (positive inside)."""
    edges = np.roll(corners, -1, axis=0) - corners
    normals = edges[:, ::-1] * (-1, 1) / np.linalg.norm(edges, axis=1, keepdims=True)
    normals *= np.sign((corners.mean(axis=0) - corners[0]) @ normals[0])
    return ((points[:, None] - corners) * normals).sum(axis=2)


@pytest.fixture(scope="module")
def stills(tables):
    return distinct(tables.rows("video_frames"), *FRAME_KEY)


@pytest.fixture(scope="module")
def keypoints(tables):
    query = f"SELECT * FROM frame_keypoints NATURAL JOIN {USABLE_KEYPOINTS}"
    return distinct(tables.sql(query), *FRAME_KEY, "kp_no")


@pytest.fixture(scope="module")
def pairs(tables, stills, keypoints):
    """Return each adjacent frame pair's index, matched coordinates and best inlier count.

    The count is 0 if no affine transform meets the acceptance threshold.
    """
    matches = group(tables.sql(ADJACENT_FRAME_MATCHES), *FRAME_KEY)
    get_xy = itemgetter("x", "y")
    expected = {}
    for video_id, video_frames in group(stills.values(), "video_id").items():
        for pair_no, (prev_frame_no, frame_no) in enumerate(
            pairwise(row["frame_no"] for row in video_frames)
        ):
            coords = np.array(
                [
                    get_xy(keypoints[video_id, prev_frame_no, match["prev_kp_no"]])
                    + get_xy(keypoints[video_id, frame_no, match["kp_no"]])
                    for match in matches.get((video_id, frame_no), [])
                ]
            )
            n_inliers = 0
            if len(coords) >= 4:
                samples = coords[sample_subsets(len(coords), 3)]
                transforms = (
                    np.linalg.pinv(to_homogeneous(samples[..., :2])) @ samples[..., 2:]
                )
                residuals = np.linalg.norm(
                    to_homogeneous(coords[:, :2]) @ transforms - coords[:, 2:], axis=2
                )
                n_inliers = (residuals <= 5).sum(axis=1).max()
            n_inliers *= n_inliers >= max(4, len(coords) / 2)
            expected[video_id, frame_no] = dict(
                video_id=video_id, pair_no=pair_no, ends=coords, count=n_inliers
            )
    return expected


@pytest.fixture(scope="module")
def template_matches(tables, keypoints):
    matches = []
    for template in tables.rows("object_templates"):
        descriptors = np.array([point["descriptor"] for point in template["keypoints"]])
        for point in keypoints.values():
            sq_dists = ((descriptors - point["descriptor"]) ** 2).sum(axis=1)
            nearest, second_nearest = sq_dists.argsort()[:2]
            if 100 * sq_dists[nearest] < 64 * sq_dists[second_nearest]:
                match = {
                    "template_kp": nearest,
                    "sq_dist": sq_dists[nearest],
                    "template": template,
                }
                matches.append(
                    {**point, "template_id": template["template_id"], **match}
                )
    return matches


@pytest.fixture(scope="module")
def detections(template_matches):
    """Return the match count and corner coordinates of each expected detection."""
    expected = {}
    for key, matches in sorted(group(template_matches, *DETECTION_KEY).items()):
        if len(matches) < 5:
            continue
        template, get_xy = matches[0]["template"], itemgetter("x", "y")
        sources = np.array([get_xy(match) for match in matches])
        targets = np.array(
            [get_xy(template["keypoints"][match["template_kp"]]) for match in matches]
        )
        samples = sample_subsets(len(matches), 4, limit=600)
        projected = project(homography(sources[samples], targets[samples]), sources)
        inlier_mask = max(
            np.linalg.norm(projected - targets, axis=2) <= 0.5, key=np.sum
        )
        if inlier_mask.sum() < 5 or 100 * inlier_mask.sum() < 60 * len(matches):
            continue
        transform = homography(sources[inlier_mask], targets[inlier_mask])
        box = np.array([(0, 0), (1, 0), (1, 1), (0, 1.0)]) * (
            template["width"],
            template["height"],
        )
        corners = project(np.linalg.pinv(transform), box)
        if (
            np.linalg.cond(transform) < 1e6
            and signed_edge_distances(corners, corners).min() > -1e-6
        ):
            expected[key] = {"matches": len(matches), "corners": corners}
    return expected


@pytest.fixture(scope="module")
def chosen(spark, tables, tmp_path_factory):
    """Run key frame extraction twice and return the key frames and the shared output directory."""
    output_dir = tmp_path_factory.mktemp("key_frames")
    paths = tables.path("video_frames"), tables.path("frame_keypoints"), str(output_dir)
    first, second = (
        index_by(rows(frames.extract_key_frames(spark, *paths)), *FRAME_KEY)
        for _ in "12"
    )
    assert first == second
    return first, output_dir


def test_motion_is_detected_wherever_brute_force_detects_it(spark, tables, pairs):
    actual = index_by(rows(frames.adjacent_frame_motion(spark, tables.dir)), *FRAME_KEY)
    assert actual.keys() == pairs.keys()
    for key, row in actual.items():
        coords = pairs[key]["ends"]
        assert row["matches"] == len(coords)
        if row["affine"] is None:
            assert row["inliers"] == pairs[key]["count"] == 0
        else:
            projected = (
                to_homogeneous(coords[:, :2]) @ np.reshape(row["affine"], (2, 3)).T
            )
            assert (
                row["inliers"]
                == (np.linalg.norm(projected - coords[:, 2:], axis=1) <= 5).sum()
            )
            assert row["inliers"] >= max(4, len(coords) / 2)


def test_key_frames_match_brute_force_and_are_written_once(stills, pairs, chosen):
    actual, output_dir = chosen
    pairs_by_video = group(pairs.values(), "video_id")
    max_inliers = {
        video_id: max(pair["count"] for pair in video_pairs)
        for video_id, video_pairs in pairs_by_video.items()
    }
    assert {key: row["pair_no"] for key, row in actual.items()} == {
        key: pair["pair_no"]
        for key, pair in pairs.items()
        if pair["pair_no"] == 0 or pair["count"] < 0.01 * max_inliers[pair["video_id"]]
    }
    files = [file for file in output_dir.glob("key_frames*/**/*") if file.is_file()]
    assert {(file.parent.name, file.name): file.read_bytes() for file in files} == {
        (str(row["video_id"]), f"{row['pair_no']}_{row['ratio']}.png"): stills[key][
            "content"
        ]
        for key, row in actual.items()
        if stills[key]["content"] is not None
    }


def test_inlier_ratio_of_exactly_one_percent_is_not_a_key_frame(spark):
    counts = {1: (200, 180, 1, 2, 190), 2: (0, 0)}
    motion = [
        (video_id, n + 2, n, count)
        for video_id in counts
        for n, count in enumerate(counts[video_id])
    ]
    schema = "video_id bigint, frame_no bigint, pair_no bigint, inliers int"
    actual = index_by(
        rows(key_frames(create_small_df(spark, motion, schema))), "video_id", "pair_no"
    )
    assert actual.keys() == {(1, 0), (1, 2), (2, 0)}


def test_key_frame_tags_and_summary_match_reference(
    spark, tables, stills, chosen, tmp_path
):
    keys = list(chosen[0])
    files = [{**stills[key], "file_path": str(index)} for index, key in enumerate(keys)]
    key_frame_tables = tables.replace(tmp_path, image_files=files)
    tags = key_frame_tables.sql(
        f"SELECT * FROM {PICTURE_TAGS_SQL} ORDER BY score DESC, tag"
    )
    annotations = [
        dict(
            zip(FRAME_KEY, keys[int(n)]),
            tag=row["tag"],
            score=row["score"],
            rank_no=rank,
        )
        for n, frame_tags in group(tags, "file_path").items()
        for rank, row in enumerate(frame_tags, 1)
    ]
    assert_rows(
        frames.key_frame_annotation_job(spark, tables.dir),
        annotations,
        *FRAME_KEY,
        "tag",
    )

    summary = []
    columns = ("video_id", "rank_no", "tag", "n_frames", "best_score", "first_frame_no")
    for video_id, video_annotations in group(annotations, "video_id").items():
        tag_stats = [
            (
                tag,
                len(tag_rows),
                max(r["score"] for r in tag_rows),
                min(r["frame_no"] for r in tag_rows),
            )
            for tag, tag_rows in group(video_annotations, "tag").items()
        ]
        top_tags = sorted(tag_stats, key=lambda row: (-row[1], -row[2], row[0]))[:5]
        summary += [
            dict(zip(columns, (video_id, rank, *row)))
            for rank, row in enumerate(top_tags, 1)
        ]
    assert_rows(
        frames.video_tag_summary(spark, tables.dir), summary, "video_id", "rank_no"
    )


def test_synthetic_scene_cuts_are_detected_from_pixels(spark, tables, tmp_path):
    rng = np.random.default_rng(5)
    scenes = [
        brute_force.resize(rng.random((16, 24, 1)) * 255, 80, 120) for _ in range(3)
    ]
    panned_frames = [
        scene[n : n + 60, 2 * n : 2 * n + 80] for scene in scenes for n in range(5)
    ]
    video = [
        {
            "video_id": 1,
            "frame_no": frame_no,
            "content": brute_force.encode(pixels.astype(np.uint8)),
        }
        for frame_no, pixels in enumerate(panned_frames, 1)
    ]
    video[7]["content"] = None
    synthetic_tables = tables.replace(tmp_path, video_frames=video + video[:3])
    actual = rows(frames.key_frames_from_pixels(spark, synthetic_tables.dir))
    assert sorted(row["frame_no"] for row in actual) == [2, 6, 11]


def test_frame_files_are_read_in_numeric_order(spark, tables, stills):
    expected = []
    for video_frames in group(stills.values(), "video_id").values():
        decoded = ((row, brute_force.decode(row["content"])) for row in video_frames)
        for seq_no, (row, pixels) in enumerate(
            item for item in decoded if item[1] is not None
        ):
            has_valid_fps = row["fps"] is not None and 0 < row["fps"] < math.inf
            ts_ms = (
                math.floor((row["frame_no"] - 1) * 1000 / row["fps"])
                if has_valid_fps
                else None
            )
            values = (
                seq_no,
                ts_ms,
                *pixels.shape[:2],
                brute_force.to_greyscale(pixels).mean(),
            )
            columns = (*FRAME_KEY, "seq_no", "ts_ms", "height", "width", "mean_grey")
            expected.append(
                dict(zip(columns, (row["video_id"], row["frame_no"], *values)))
            )
    assert_rows(frames.frame_file_sequence(spark, tables.dir), expected, *FRAME_KEY)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rule", [FRAME_MOTION_CRITERIA, TEMPLATE_FIT_CRITERIA], ids=["affine", "homography"]
)
def test_known_transform_is_recovered_across_group_sizes(spark, rule):
    rng = np.random.default_rng(6)
    true_transform = np.array(
        [[0.9, 0.2, 30], [-0.1, 1.1, -8], [2e-4 * rule.perspective, 0, 1]]
    )
    sizes = {"one task": (12, 9), "many tasks": (400, 300)}
    sizes |= {"too few agree": (400, 150), "tiny": (2, 2)}
    matches = []
    for name, (n_matches, n_inliers) in sizes.items():
        sources = rng.random((n_matches, 2)) * 400
        targets = project(true_transform, sources)
        targets[n_inliers:] += rng.uniform(40, 400, (n_matches - n_inliers, 2))
        matches += [
            (name, n, *coords) for n, coords in enumerate(np.hstack([sources, targets]))
        ]
    fits = index_by(
        rows(
            fit_transforms(
                create_small_df(spark, matches, MATCH_SCHEMA), ["name"], rule
            )
        ),
        "name",
    )
    counts = {name: (fit["matches"], fit["inliers"]) for name, fit in fits.items()}
    assert counts == {**sizes, "too few agree": (400, 0), "tiny": (2, 0)}
    estimated = np.array(fits["many tasks"]["map"])
    assert np.allclose(estimated / estimated[-1], true_transform.ravel(), atol=1e-5)


@pytest.mark.parametrize(
    ("rule", "inliers"), [(FRAME_MOTION_CRITERIA, 8), (TEMPLATE_FIT_CRITERIA, 0)]
)
def test_degenerate_matches_are_accepted_for_motion_but_not_templates(
    spark, rule, inliers
):
    cases = {
        "one point": lambda n: (5.0, 5.0, 9.0, 9.0),
        "on a line": lambda n: (30.0 * n, 60.0 * n, 30.0 * n + 7, 60.0 * n),
        "all onto one point": lambda n: (30.0 * n, 7.0 * n * n, 9.0, 9.0),
    }
    matches = [
        (name, n, *make_coords(n))
        for name, make_coords in cases.items()
        for n in range(8)
    ]
    fits = rows(
        fit_transforms(create_small_df(spark, matches, MATCH_SCHEMA), ["name"], rule)
    )
    assert [fit["inliers"] for fit in fits] == [inliers] * len(cases)


def test_object_is_detected_from_template_images_and_frame_files(spark, tmp_path):
    rng = np.random.default_rng(8)
    template, scene = (
        brute_force.resize(rng.random((n, n, 1)), 5 * n, 5 * n) for n in (14, 30)
    )
    composite = scene.copy()
    composite[24:94, 40:110] = template
    for name, image in {
        "things/a": template,
        "videos/7/f1": scene,
        "videos/7/f2": composite,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / f"{name}.png").write_bytes(
            brute_force.encode((image * 255).astype(np.uint8))
        )
    templates_df = objects.build_templates(
        spark, f"{tmp_path}/things", f"{tmp_path}/out"
    )
    keypoints_df = frames.detect_frame_keypoints(
        spark, f"{tmp_path}/videos", f"{tmp_path}/out"
    )
    (detection,) = rows(locate_templates(keypoints_df, collect_templates(templates_df)))
    assert itemgetter(*DETECTION_KEY)(detection) == (7, 2, 0)
    assert detection["corners_x"] == pytest.approx([40, 110, 110, 40], abs=1)
    assert detection["corners_y"] == pytest.approx([24, 24, 94, 94], abs=1)


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (frames.adjacent_frame_motion, FRAME_KEY),
        (objects.template_detections, DETECTION_KEY),
    ],
)
def test_splitting_groups_across_tasks_preserves_results(
    spark, tables, request, query, key
):
    baseline = rows(query(spark, tables.dir))
    request.getfixturevalue("as_if_large")
    assert_rows(query(spark, tables.dir), baseline, *key, tolerance=1e-5)


def test_keypoints_are_extracted_per_deduplicated_frame(spark, tables, stills):
    actual = index_by(
        rows(frames.frame_keypoint_extraction(spark, tables.dir)), *FRAME_KEY, "kp_no"
    )
    for frame_key in list(stills)[::20]:
        pixels = brute_force.decode(stills[frame_key]["content"])
        expected_coords = (
            []
            if pixels is None
            else _detect_keypoints(pixels)[0].reshape(-1, 4)[:, :2].tolist()
        )
        frame_keypoints = (
            actual[key] for key in sorted(actual) if key[:2] == frame_key
        )
        assert [[row["x"], row["y"]] for row in frame_keypoints] == expected_coords


def test_regions_detected_from_pixels_correlate_with_templates(spark, tables):
    full_frames = distinct(tables.rows("full_frames"), *FRAME_KEY)
    templates = index_by(tables.rows("template_pictures"), "template_id")

    def compute_correlation(row):
        images = (
            templates[row["template_id"]],
            full_frames[row["video_id"], row["frame_no"]],
        )
        template, scene = (
            brute_force.to_greyscale(decode_png(image["content"]))[..., 0]
            for image in images
        )
        height, width = template.shape
        corners = np.array([(0, 0), (width, 0), (width, height), (0, height)])
        transform = homography(
            corners, np.column_stack([row["corners_x"], row["corners_y"]])
        )
        x, y = (
            np.rint(project(transform, np.argwhere(template >= 0)[:, ::-1]))
            .astype(int)
            .T
        )
        in_bounds = (x >= 0) & (y >= 0) & (x < scene.shape[1]) & (y < scene.shape[0])
        return np.corrcoef(
            template.ravel()[in_bounds], scene[y[in_bounds], x[in_bounds]]
        )[0, 1]

    actual = index_by(
        rows(objects.template_detections_from_pixels(spark, tables.dir)), *DETECTION_KEY
    )
    assert (
        len(actual) >= len(full_frames) / 3
        and min(map(compute_correlation, actual.values())) > 0.8
    )


def test_approximate_template_matches_have_high_precision_and_recall(
    spark, tables, template_matches
):
    result = objects.template_matches_approx(spark, tables.dir)
    exact = set(map(itemgetter(*result.columns), template_matches))
    actual = index_by(rows(result), *result.columns).keys()
    assert len(actual & exact) >= 0.98 * max(len(actual), len(exact))


def test_template_detections_match_brute_force(spark, tables, detections):
    actual = index_by(
        rows(objects.template_detections(spark, tables.dir)), *DETECTION_KEY
    )
    assert actual.keys() == detections.keys()
    for key, row in actual.items():
        corners = np.column_stack([row["corners_x"], row["corners_y"]])
        assert np.linalg.norm(corners - detections[key]["corners"], axis=1).max() < 1
        assert row["matches"] == detections[key]["matches"] >= row["inliers"] >= 5


def test_descriptors_are_extracted_from_inside_earliest_detections(
    spark, tables, keypoints, detections, tmp_path
):
    paths = (
        tables.path("frame_keypoints"),
        tables.path("object_templates"),
        str(tmp_path),
    )
    actual = index_by(
        rows(objects.harvest_descriptors(spark, *paths)), *DETECTION_KEY, "kp_no"
    )
    keypoints_by_frame, margins = group(keypoints.values(), *FRAME_KEY), {}
    for detection_keys in group(detections, 0, 2).values():
        for key in detection_keys[:11]:
            coords = np.array(
                [(point["x"], point["y"]) for point in keypoints_by_frame[key[:2]]]
            )
            distances = signed_edge_distances(
                np.trunc(detections[key]["corners"]), coords
            ).min(axis=1)
            margins |= {
                (*key, point["kp_no"]): d
                for point, d in zip(keypoints_by_frame[key[:2]], distances)
            }
    assert {key for key, margin in margins.items() if margin > 2} <= actual.keys()
    assert actual.keys() <= {key for key, margin in margins.items() if margin > -2}
    assert sorted(read_output_lines(tmp_path / "descriptors")) == sorted(
        f"{template_id},{' '.join(map(str, keypoints[video_id, frame_no, kp_no]['descriptor']))}"
        for video_id, frame_no, template_id, kp_no in actual
    )
    all_keypoints = distinct(tables.rows("frame_keypoints"), *FRAME_KEY, "kp_no")
    assert len(read_output_rows(spark, tmp_path / "quarantine/keypoints")) == len(
        all_keypoints
    ) - len(keypoints)


def test_decision_tree_trained_on_extracted_descriptors_classifies_objects(
    spark, tables, detections
):
    actual = index_by(
        rows(objects.harvest_train_vote(spark, tables.dir)), *DETECTION_KEY
    )
    training_keys = {
        key
        for detection_keys in group(detections, 0, 2).values()
        for key in detection_keys[:11]
    }
    assert actual.keys() == detections.keys()
    assert {key for key, row in actual.items() if row["harvested"]} == training_keys
    assert share(row["winner"] == row["template_id"] for row in actual.values()) >= 0.7
