"""Test PII detection against reference regexes and on held-out sentences.

All addresses, numbers and credentials in this module are synthetic.
"""

import re
import string
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightloom.llm import pii
from sightloom.llm.boosting import BoostedTrees, fit_calibration, sigmoid
from sightloom.llm.pii_candidates import base_spans
from sightloom.llm.pii_examples import example, generate_synthetic_examples
from tests.llm.corpus import make_partitioned_df, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-_ +(a1é٣\n",
    "a@b.c",
    "255.",
    "256",
    "0007.",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+4912345",
]


def reference_pii_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            checksum = sum(
                sum(map(int, str(digit << i % 2))) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and checksum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert base_spans(text) == list(reference_pii_spans(text))


def test_boosted_trees_learn_xor_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=10, depth=3)
    assert np.mean((trees.score(features[2000:]) > 0) == labels[2000:]) > 0.95
    scores = rng.normal(0, 4, 50_000)
    coefficients = fit_calibration(
        scores, rng.random(len(scores)) < sigmoid(0.5 * scores - 1)
    )
    assert coefficients == pytest.approx((0.5, -1), abs=0.05)


def test_precision_and_recall_on_held_out_sentences(model):
    rng = Random("held out")
    predicted = set()
    expected = set()
    for i in range(600):
        text, spans = example(rng)
        expected |= {(i, span) for span in spans}
        predicted |= {
            (i, span) for span_group in model.find(text) for span in span_group
        }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_depends_on_context(spark, model):
    expected = {
        "😀 Write to a.b@mail.example.com or 10.0.0.1.": "😀 Write to [EMAIL] or [IP].",
        "You can reach me: jane [at] example [dot] org": "You can reach me: [EMAIL]",
        "Phone is 2025550143, not order 2025550143.": "Phone is [PHONE], not order 2025550143.",
        "Born on 1984-03-12, published 1984-03-12": "Born on [BIRTH_DATE], published 1984-03-12",
        'Set password = "hunter2hunter2" now': 'Set password = "[SECRET]" now',
        "Both +1 (202) 555-0143 49.154.250.187 here": "Both [PHONE] [IP] here",
        "For josé.81@mail.example.com only": "For [EMAIL] only",
        "Overlap: +1 202.55.5.143 here": "Overlap: [PHONE] here",
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of version 4.0.": None,
        prose(0): None,
        None: None,
    }
    redacted_df = pii.redact_pii(
        make_partitioned_df(spark, enumerate(expected)), model, keep=["text"]
    )
    assert dict(redacted_df.collect()) == expected


@pytest.mark.parametrize(
    "line",
    [
        "Set token={}.",
        'password = "{}" now',
        f"https://example.org/{'a/' * 150}?token={{}}",
    ],
)
def test_long_secret_is_fully_redacted(model, line):
    # The tokens are synthetic strings of random characters.
    def random_string(length):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    rng = Random(0)
    for _ in range(10):
        jwt = f"eyJ{random_string(33)}.{random_string(319)}.{random_string(43)}"
        url_encoded = "%2F".join(random_string(37) for _ in range(10)) + "%3D"
        for text in map(line.format, (jwt, url_encoded)):
            assert pii.redact(text, sum(model.find(text), [])) == line.format(
                "[SECRET]"
            )


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "a@", "+1", ":", "1\n", "=.", "?a=", "?a", "."]
)
def test_repetitive_input_does_not_take_quadratic_time(model, unit):
    start_time = time.process_time()
    model.find(unit * 100_000 + " 1@")
    assert time.process_time() - start_time < 10


def test_training_without_candidates_raises(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        pii.fit_pii_model(generate_synthetic_examples(spark, 0))
