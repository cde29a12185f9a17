"""Synthetic labelled sentences for training the PII model without real personal data.

Each sentence contains randomly generated values: PII, which is labelled, and hard negatives such
as order numbers and checksums, which are not.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sightloom.llm.pii_candidates import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from sightloom.operators.arrow import map_batches
from sightloom.session import pin

SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint>>"

# In a template, each placeholder expands to a random character from its alphabet, and * expands to
# a random word. Alternatives are separated by |.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "23456789",
    "?": string.ascii_letters + string.digits,
}

_ValueGenerator = Callable[[Random], str]


def _word(draw: Random) -> str:
    return "".join(draw.choices("aaeeiioubcdfghklmnprstéü", k=draw.randint(2, 9)))


def _template_generator(templates: str) -> _ValueGenerator:
    def render_template(draw: Random) -> str:
        template = draw.choice(templates.split("|"))
        return "".join(
            _word(draw) if c == "*" else draw.choice(_PLACEHOLDER_ALPHABETS.get(c, c))
            for c in template
        )

    return render_template


def _generate_card_number(draw: Random) -> str:
    templates = (
        "!###############|################|!### #### #### ####|!###-####-####-####"
    )
    number = _template_generator(f"{templates}|!###.####.####.####|3### ###### #####")(
        draw
    )
    # Include invalid checksums, since a mistyped card number still leaks most of the real one.
    if draw.random() < 0.4:
        return number
    candidates = (number[:-1] + digit for digit in string.digits)
    return next(
        candidate for candidate in candidates if passes_luhn(extract_digits(candidate))
    )


def _generate_bank_account(draw: Random) -> str:
    country, bban_length = draw.choice(
        [("DE", 18), ("FR", 23), ("ES", 20), ("GB", 18), ("NL", 14)]
    )
    bban = _template_generator(
        ("^^^^" if country in ("GB", "NL") else "####") + "#" * (bban_length - 4)
    )(draw)
    iban = f"{country}{98 - iban_remainder(f'{country}00{bban}'):02d}{bban}"
    return draw.choice(["", " "]).join(iban[i : i + 4] for i in range(0, len(iban), 4))


_DATE_GENERATOR = _template_generator(
    "19##-0!-1#|20##-1#-2#|0!/2#/19##|1#.0!.20##|!/!/##"
)
_DIGEST_GENERATOR = _template_generator(
    "|".join("%" * size for size in (18, 24, 32, 40, 64))
)

# Each spec is (PII kind or None for a hard negative, value generator, |-separated prefixes).
_EXAMPLE_SPECS: list[tuple[str | None, _ValueGenerator, str]] = [
    (
        "email",
        _template_generator(
            "*.*@*.com|*##@*.*.org|* [at] * [dot] com|*(at)*.net|* at * dot com"
        ),
        "||email: ",
    ),
    (
        "ip",
        _template_generator(
            "2001:db8:%%%%::%%%|2%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%|fe80::%%%:%%%%"
        ),
        "|client ",
    ),
    ("card", _generate_card_number, "|||card |Visa: |credit card number |Karte "),
    (
        "phone",
        _template_generator(
            "(!##) !##-####|!##-!##-####|!##.!##.####|+1 (!##) !##-####"
        ),
        "||call |Tel. ",
    ),
    (
        "phone",
        _template_generator(
            "0!# ########|0! ## ## ## ##|0!# #### ####|+!# !## ### ###"
        ),
        "|phone: |mobile ",
    ),
    (
        "phone",
        _template_generator("!#########|!##-####|0!##/######"),
        "phone: |call me on |Tel. |fax ",
    ),
    (
        "national_id",
        _template_generator("###-##-####"),
        "|SSN: |social security number ",
    ),
    (
        "national_id",
        _template_generator("#########|### ## ####"),
        "SSN |ssn: |national id ",
    ),
    ("bank_account", _generate_bank_account, "|IBAN |IBAN: |account "),
    ("birth_date", _DATE_GENERATOR, "born |born on |DOB: |date of birth: |geboren am "),
    (
        "secret",
        _template_generator(
            f"AKIA{'^' * 16}|ghp_{'?' * 36}|sk-{'?' * 32}|AIza{'?' * 35}"
        ),
        "||key: |id = ",
    ),
    (
        "secret",
        _DIGEST_GENERATOR,
        'token = "|api_key=|password=|secret: |Bearer |auth token ',
    ),
    (
        "secret",
        _template_generator("????????|*##!?|????????????????|*_*#"),
        'password: |pwd=|password = "|secret=',
    ),
    (None, _DIGEST_GENERATOR, "commit |sha256: |md5=|checksum |hash: "),
    (None, _template_generator("%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"), "|uuid: |id="),
    (None, _DATE_GENERATOR, "||published |updated: |on "),
    (
        None,
        _template_generator("#########|##########|################|###-##-####"),
        "order |invoice no. |tracking ",
    ),
    (
        None,
        _template_generator(
            "978-#-###-#####-#|978##########|17###########|!######|!#######"
        ),
        "|ISBN |ref ",
    ),
    (
        None,
        _template_generator(
            "!########|19##-20##|19## 19## 20## 20##|## ## ## ## ## ## ## ##|! ### ###"
        ),
        "|total ",
    ),
    (
        None,
        _template_generator(
            "#.#######|!#.##############|!.#.##|!.##.#.####|3##.4##.5##.6##|1#:##:##"
        ),
        "|version ",
    ),
    (
        None,
        _template_generator("^^##^^^^####^^^^|*-*-*-20##|*_*_*_v#|*/*/*#/*"),
        "|serial |part |file ",
    ),
    (
        None,
        _template_generator("**|*_*|https://*.org/*|*.*|*-*"),
        "note: |name=|color = |see |url: |type: ",
    ),
    (None, _template_generator("* at *.com|* at *.*"), "|look |available "),
]


def example(draw: Random) -> tuple[str, list[Span]]:
    """Generate one sentence and its labelled PII spans."""
    text, spans = "", []
    for kind, generate_value, prefixes in draw.choices(
        _EXAMPLE_SPECS, k=draw.randint(1, 3)
    ):
        text += "".join(
            f"{_word(draw)} " for _ in range(draw.choice([0, 0, 1, 2, 4, 7]))
        )
        text += draw.choice(prefixes.split("|"))
        value = generate_value(draw)
        closing_quote = '"' if text.endswith('"') else ""
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + closing_quote + draw.choice([" ", " ", ". ", ", ", "\n"])
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, deterministically for a given ``seed``.

    The result is materialised eagerly. A task that both generated and scanned the examples would
    start a second Python worker, which the executor keeps alive and which can grow to use as much
    memory as the first in later jobs.
    """

    def generate_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield list(
            zip(
                *(
                    example(Random(f"{seed}/{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
        )

    return pin(
        map_batches(
            spark.range(count), generate_batch, f"text string, spans {SPANS_SCHEMA}"
        )
    )
