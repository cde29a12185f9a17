"""Edge-case rows added to the standard tables for testing.

All data is synthetic, including the captions, chat requests and corrupted content.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime
from math import inf, nan

import numpy as np

from tests.brute_force import encode

BASE_ID = 10**9

_rng = np.random.default_rng(7)
_NOISE_PNG = encode(
    _rng.integers(0, 256, (23, 19, 4), np.uint8), filters=(4, 3, 2, 1, 0)
)
# This wall-clock time does not exist in the test session's time zone (DST gap).
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def _make_tags(*pairs: tuple) -> list[dict]:
    return [{"tag": tag, "score": score} for tag, score in pairs]


def _make_request_body(query: object = None, **parameters: object) -> str:
    return json.dumps(
        {"result": {"resolvedQuery": query, "parameters": parameters}}, indent=1
    )


def _make_line_rows(path: str, dataset: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "dataset": dataset, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


def _make_keypoint_row(
    frame_no: int, kp_no: int, descriptor: list | None, x: float = 1.0
) -> dict:
    key = {"video_id": BASE_ID, "frame_no": frame_no, "kp_no": kp_no}
    return {**key, "x": x, "y": 2.0, "descriptor": descriptor}


_IMAGES = [
    (
        "train/ring_aster/_DSC0001.JPG",
        _NOISE_PNG,
        _make_tags(("b", 0.5), ("a", 0.5), ("b", 0.9)),
    ),
    (
        "train/ring_aster/.hidden [1] 50%+{x}.png",
        _NOISE_PNG,
        _make_tags(("a", nan), (None, 1.0)),
    ),
    ("test/_odd: one/a*b?.jpeg", encode(np.full((1, 1, 1), 9, np.uint8)), [None]),
    (
        "test/ring_aster/tall.png",
        encode(_rng.integers(0, 256, (402, 2, 3), np.uint8)),
        [],
    ),
    (
        "test/ring_aster/flat.png",
        encode(np.full((40, 50, 3), 77, np.uint8)),
        _make_tags(("z", inf)),
    ),
    (
        "test/ring_aster/copy.png",
        _NOISE_PNG,
        _make_tags(("\U0001f33c", 0.1), ("\uffee", 0.1), ("", -1.0)),
    ),
    ("train/ring_aster/cut_nohash_1.png", _NOISE_PNG[:-1], None),
    ("../outside.png", _NOISE_PNG, None),
]

_CAPTIONS = [
    (None, ["it's a_b \u00a0\u2003x\u00b2", None, "", " \t", "<S> <UNK>"]),
    (
        "test/ring_aster/tall.png",
        ["e\u0301 \U0001f33c\U0001f33c \uffee\uffee", "a " * 700],
    ),
    ("train/ring_aster/cut_nohash_1.png", ["A cut-off picture."]),
    ("test/ring_aster/flat.png", []),
    ("test/ring_aster/flat.png", [""]),
]

_UPLOAD_BASE64 = base64.b64encode(_NOISE_PNG).decode()
_REQUESTS = [
    (
        "gallery",
        _make_request_body("water dog water, WATER-dog", animals="otter", null="clear"),
    ),
    ("gallery", _make_request_body("", animals="otter")),
    ("gallery", _make_request_body("?!", animals="Otter")),
    ("gallery", _make_request_body(12, null="clear")),
    ("gallery", _make_request_body(animals="otter")),
    ("gallery", _make_request_body("the old tea room", animals="newt") + " trailing"),
    ("gallery", _make_request_body(animals="newt") + "]"),
    ("gallery", "{'result': {'parameters': {'animals': 'newt'}}}"),
    (
        "chat",
        '{"result": {"parameters": [1], "resolvedQuery": "GR\\u00dc\\u00df dich"}}',
    ),
    ("chat", "[1, 2]"),
    (None, _make_request_body("hello", **{"a.b": "", "big": 10**18, "A.B": " x "})),
    ("tutorial", _make_request_body(prerequisite=None, Tutorial="odd one")),
    ("tutorial", _make_request_body(prerequisite="odd one")),
    ("image", _make_request_body(image="odd one")),
    ("image", _make_request_body(image="odd one", contains="a")),
    ("upload", f"data:image/jpg;base64,{_UPLOAD_BASE64[:50]}\r\n{_UPLOAD_BASE64[50:]}"),
    ("upload", f"data:image/gif;base64,{_UPLOAD_BASE64}"),
    ("upload", "QUJ"),
    ("upload", "QQ==QQ=="),
    ("upload", "QQ=="),
]

_MODEL_OUTPUTS = [
    (0, 1.0, [0.0] * 10),
    (9, 0.5, [-128.0] + [1e3] * 9),
    (3, 1.0, [-128.0, None] + [0.0] * 8),
    (3, inf, [1.0] * 10),
    (3, 1.0, [inf] + [0.0] * 9),
    (10, 1.0, [2.0] * 10),
    (2, 1.0, [0.0] * 11),
    (2, nan, []),
]

EDGE_CASE_ROWS = {
    "image_files": [
        dict(zip(("file_path", "content", "concepts"), row)) for row in _IMAGES
    ],
    "feature_cache": [
        {"file_path": path, "model_version": "v2", "line": line}
        for path, line in (
            ("train/ring_aster/cut_nohash_1.png", "+1e-2," * 64),
            ("test/ring_aster/flat.png", "1e999," * 64),
        )
    ],
    "caption_entries": [
        {
            "entry_id": -i,
            "filename": name,
            "sentences": [{"raw": raw} for raw in captions],
        }
        for i, (name, captions) in enumerate(_CAPTIONS, 1)
    ],
    "video_frames": [
        {"video_id": BASE_ID, "frame_no": frame_no, "fps": fps, "content": _NOISE_PNG}
        for frame_no, fps in ((1, 0.0), (9, nan), (10, 29.97), (10, 29.97), (100, -1.0))
    ],
    "frame_keypoints": [
        *(
            _make_keypoint_row(1, kp_no, [value] * 128)
            for kp_no, value in enumerate((0, 2, 2, 200))
        ),
        *(
            _make_keypoint_row(9, kp_no, [value] * 128)
            for kp_no, value in enumerate((1, 2, 190, 210))
        ),
        _make_keypoint_row(10, 0, [190] * 128),
        _make_keypoint_row(10, 1, [190] * 127 + [None]),
        _make_keypoint_row(10, 2, [190] * 128, x=inf),
        _make_keypoint_row(100, 0, [190] * 128),
    ],
    "text_lines": [
        *_make_line_rows(
            "odd/p", "points", "+1 2e0 3.0 ", "1 2 3  ", "1 2 1e999", ".5 1 2", "1 2 3d"
        ),
        *_make_line_rows(
            "odd/r",
            "regression",
            "1e999," + "1 " * 8,
            "1,," + "1 " * 8,
            "-1E0," + "1 " * 8,
        ),
        *_make_line_rows(
            "odd/d", "descriptors_test", "3," + "1 " * 128, "1.0," + "1 " * 128, first=7
        ),
        *_make_line_rows("odd/n", "descriptors_train", "1,-1" + " 1" * 127),
        *_make_line_rows(
            "odd/flat.csv",
            "stopping",
            "dist,speed",
            "1,0.1",
            "2,0.1",
            "3,0.1",
            "3,1e999",
        ),
        *_make_line_rows(
            "odd/short.csv", "stopping", "speed,,dist", "1,,2", "2,x,5", "3,7", "4,,8,"
        ),
        *_make_line_rows("odd/unnamed.csv", "stopping", "Speed,dist", "1,2", "2,3"),
        *_make_line_rows(
            "odd/headless.csv", "stopping", "speed,dist", "1,2", "2,3", first=2
        ),
    ],
    "web_requests": [
        {
            "request_id": BASE_ID + i,
            "session_id": "odd",
            "sent_at": _DST_GAP_TIMESTAMP,
            "endpoint": endpoint,
            "body": body,
        }
        for i, (endpoint, body) in enumerate(_REQUESTS)
    ],
    "lookup_docs": [
        {
            "record_id": BASE_ID + i,
            "doc_name": "odd one",
            "collection_name": collection,
            **fields,
        }
        for i, (collection, fields) in enumerate(
            (
                ("tutorials", {"prerequisite": "100% {held_on}"}),
                ("tutorials", {"held_on": "never", "description": "nothing"}),
                ("images", {"url": "test/ring_aster/flat.png"}),
            )
        )
    ],
    "agent_rules": [
        dict(zip(("rule_id", "kind", "rule_name", "rule_value", "entries"), rule))
        for rule in (
            (-3, "gallery", "animals", None, ["never"]),
            (-2, "gallery", "animals", "Otter", ['a "quoted" \\ link', "\U0001f33c"]),
            (-1, "intent", "wordless", None, ["", "?!"]),
            (BASE_ID, "intent", "shadowed", None, ["There, hello there!"]),
            (BASE_ID + 1, "intent", "without phrases", None, []),
            (
                BASE_ID + 2,
                "entity",
                "place",
                "pond",
                ["water dog water water", "WATER"],
            ),
        )
    ],
    "eval_outputs": [
        {
            "output_id": BASE_ID + i,
            "run_id": BASE_ID,
            "global_step": min(i, 4),
            "example_id": 1,
            "logged_at": _DST_GAP_TIMESTAMP,
            "label": label,
            "weight": weight,
            "logits": logits,
        }
        for i, (label, weight, logits) in enumerate(_MODEL_OUTPUTS)
    ],
    "embeddings": [
        {"vec_id": BASE_ID + i, "embedding": vector}
        for i, vector in enumerate(
            (None, [], [nan] * 64, [None] * 64, [1e4] * 64, [0.0] * 65)
        )
    ],
    "documents": [
        {"doc_id": BASE_ID + i, "text": text}
        for i, text in enumerate((None, "", "\ufeffa\tb  \r\n\U0001f33cx e\u0301\r(y"))
    ],
}
