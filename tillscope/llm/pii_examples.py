"""A small, fully synthetic labelled dataset for bootstrapping the PII tagger."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.pii import SPANS_SCHEMA
from tillscope.llm.pii_patterns import passes_luhn, find_pattern_spans
from tillscope.sources.tables import create_literal_table

# Entries are (kind, prefixes, value templates). Placeholders: # digit, ~ word, ^ capitalised word,
# % eight hex digits, & IPv4 octet, $ card number. Kind None marks hard negatives that resemble PII.
PII_TEMPLATES = (
    (
        "email",
        ("", "", "mail "),
        ("~@~.com", "~.##@~#.~.org", "^.^@~.net", "^.##@~#.~.com"),
    ),
    ("ip", ("", "", "host "), ("&.&.&.&",)),
    ("card", ("", "", "card "), ("$",)),
    (
        "phone",
        ("", "call "),
        ("+# (###) ###-####", "(###) ###-####", "###-###-####", "+###########"),
    ),
    ("national_id", ("", "SSN "), ("###-##-####",)),
    (
        "secret",
        ("token = ", "password: ", "api_key = ", "secret: "),
        ('"%%%%%"', "%%%%", '"%%"'),
    ),
    ("name", ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. "), ("^ ^", "^ ^", "^")),
    (
        None,
        ("", "version ", "order "),
        ("#.#", "#.", "####", "####-##-##", "#.#.#", "##:##", "###"),
    ),
    (
        None,
        ("", "~ = "),
        ("^ ^", "^ ^ ^", "~-~", "####-####", "(####)", "9##.&.&.&", "|", "%%%%%"),
    ),
    (
        None,
        ("",),
        ("^.~", "~.~", "^.^", "^,~", "~'~", "^-~", "~/~", "https://~.org/~", "é~.~"),
    ),
    (None, ("",), ("CC BY-NC #.#.", "(c) ####", "##,###")),
    (None, ("", "", "order "), ("################", "###############")),
)


def generate_training_examples(
    spark: SparkSession, rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate labelled examples with ``text`` and ``spans`` columns.

    Each text has one templated value surrounded by random words with varied case and punctuation.
    """
    rng = Random(seed)

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 14)))

    def generate_card_number():
        payload = "".join(rng.choices(string.digits, k=rng.choice([14, 15, 15])))
        return next(
            payload + digit for digit in string.digits if passes_luhn(payload + digit)
        )

    def generate_punctuation():
        return rng.choice([""] * 8 + [".", ".", ",", "!!", "?", "***", " |"])

    def generate_filler():
        case_fns = rng.choices(
            [str.lower, str.title, str.upper], [6, 3, 1], k=rng.randint(0, 5)
        )
        return [
            case_fn(generate_word()) + generate_punctuation() for case_fn in case_fns
        ]

    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": generate_word,
        "^": lambda: generate_word().title() + rng.choice("aenrs"),
        "%": lambda: f"{rng.getrandbits(32):08x}",
        "&": lambda: str(rng.randrange(256)),
        "$": generate_card_number,
    }

    def render_template(choices):
        return re.sub(
            r"[#~^%&$]", lambda match: generators[match[0]](), rng.choice(choices)
        )

    examples = []
    while len(examples) < rows:
        kind, cues, templates = rng.choice(PII_TEMPLATES)
        prefix = " ".join([*generate_filler(), render_template(cues)])
        value = render_template(templates)
        if kind or not find_pattern_spans(value):
            span = {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
            text = " ".join(
                [prefix + value + generate_punctuation(), *generate_filler()]
            )
            examples.append((text, [span] if kind else []))
    return create_literal_table(spark, examples, f"text string, spans {SPANS_SCHEMA}")
