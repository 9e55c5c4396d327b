"""Synthetic sentences containing PII, used to train the span model without labelled data.

All names, numbers and keys are randomly generated.
"""

import random
import re
import string
from typing import NamedTuple

from wickwork.llm.pii.patterns import Span

# In a template, `x{n}` or `x{n,m}` expands to n (or n to m) characters from alphabet x, and `@`
# expands to a random name.
ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + string.digits,
    "w": string.ascii_letters + string.digits,
}

# Context words that precede a person's name.
PERSON_CUES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Dear",
    "name is",
    "Name:",
    "Signed by",
    "Regards,",
    "Sincerely,",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)
# Config keys that hold credentials.
SECRET_CUES = ("password", "passwd", "secret", "token", "key")

# A cue may appear in lowercase mid-sentence, and the name may follow on the next line.
_PERSON_TEMPLATES = "|".join(
    f"{variant}{separator}{{}}"
    for cue in PERSON_CUES
    for variant in (cue, cue.lower())
    for separator in " \n"
)
_ASSIGNMENT_FORMATS = (' = "{}"', "='{}'", "={}", ": {}", '": "{}"')
_SECRET_TEMPLATES = "|".join(
    f"{prefix}{cue}{assignment}"
    for cue in SECRET_CUES
    for prefix in ("", "api_", "access_")
    for assignment in _ASSIGNMENT_FORMATS
)


class _EntityTemplate(NamedTuple):
    """Context phrases and value formats for an entity type, each as `|`-separated alternatives."""

    kind: str | None
    phrases: str
    formats: str


_PII_TEMPLATES = (
    _EntityTemplate(
        "account",
        "{}|{}|card {}|account number {}",
        "d{16}|d{16}|d{15}|d{4} d{4} d{4} d{4}|d{4}-d{4}-d{4}-d{4}",
    ),
    _EntityTemplate(
        "account",
        "{}|IBAN {}|IBAN: {}",
        "u{2}d{20}|u{2}d{2} d{4} d{4} d{4} d{4} d{2}|u{2}d{2} u{4} d{4} d{4} d{4} d{2}",
    ),
    _EntityTemplate(
        "secret", _SECRET_TEMPLATES, "h{16,32}|h{40}|h{64}|h{8}-h{4}-h{4}-h{4}-h{12}"
    ),
    _EntityTemplate(
        "secret", f"{_SECRET_TEMPLATES}|Bearer {{}}", "w{20,48}|w{6,12}d{1,2}|@d{2,4}"
    ),
    _EntityTemplate(
        "secret",
        "{}|{}|key: {}",
        "AKIAk{16}|AKIAu{16}|ghp_w{36}|sk-w{32,48}|sk_live_w{24}",
    ),
    _EntityTemplate(
        "national_id", "{}|SSN {}|social security number: {}", "d{3}-d{2}-d{4}"
    ),
    _EntityTemplate(
        "national_id", "SSN: {}|passport {}|passport number {}", "d{9}|u{1,2}d{7,8}"
    ),
    _EntityTemplate(
        "local_phone",
        "{}|call {}|Tel. {}|phone: {}",
        "(d{3}) d{3}-d{4}|d{3}-d{3}-d{4}|d{3}.d{3}.d{4}|0d{2} d{4} d{4}|0d{2,4} d{6,8}|"
        "0d{1} d{2} d{2} d{2} d{2}",
    ),
    _EntityTemplate(
        "ipv6",
        "{}|from {}|[{}]",
        "h{4}:h{4}:h{4}:h{4}:h{4}:h{4}:h{4}:h{4}|h{4}:h{3,4}:h{2,4}::h{4}:h{3,4}|fe80::h{4}:h{4}",
    ),
    _EntityTemplate(
        "birth_date",
        "born {}|born on {}|DOB: {}|date of birth: {}|geboren am {}",
        "19d{2}-0d{1}-d{2}|d{2}/0d{1}/19d{2}|d{2}.0d{1}.19d{2}|d{1,2} @ 19d{2}",
    ),
    _EntityTemplate(
        "address",
        "{}|at {}|Address: {}",
        "d{1,4} @ Street|d{1,4} @ @ Street|d{1,4} @ Road|d{1,4} @ Avenue|d{1,4} @ Lane|"
        "d{1,3} rue @|Calle @ d{1,3}",
    ),
    _EntityTemplate("person", _PERSON_TEMPLATES, "@ @|@ @|@ u{1}. @|@ @-@"),
    _EntityTemplate("person", _PERSON_TEMPLATES, "@|@ @"),
)
# Hard negatives: non-PII values that resemble PII.
_NON_PII_TEMPLATES = (
    _EntityTemplate(
        None,
        "{}|in {}|on {}|at {}|page {}|version {}|Version {}|${}|({})",
        "d{1,4}|19d{2}|20d{2}|d{1}.d{1}|d{1,2}.d{1,2}.d{1,2}|d{1,3},d{3},d{3}|d{2}:d{2}:d{2}|"
        "20d{2}-0d{1}-d{2}|d{2}/0d{1}/19d{2}|19d{2}-20d{2}|d{1,2} @ 19d{2}|19d{2}-0d{1}-d{2}|"
        "d{1,3} @ @|d{1,3} d{1,3} d{1,3} d{1,3}|d{1}.d{15}|u{2}-u{2} d{1}",
    ),
    _EntityTemplate(
        None,
        "order {}|invoice #{}|ISBN {}|size = {}|id={}|{}",
        "d{5,10}|978-d{1}-d{4}-d{4}-d{1}|1d{12}|u{1,3}d{1,4}|d{3}.d{1,3}.d{1,3}.d{1,3}",
    ),
    _EntityTemplate(None, 'commit {}|sha256: {}|checksum = "{}"', "h{7}|h{40}|h{64}"),
    _EntityTemplate(
        None,
        "{}|the {}|is {}|is. {}|by {}|by. {}|name. {}|Dear reader, {}|the key: a {}",
        "@|@|@ @|@ @ @",
    ),
    _EntityTemplate(
        None,
        "|".join(f"l{{2,9}}{assignment}" for assignment in _ASSIGNMENT_FORMATS),
        "l{2,9}d{1,2}|@d{1,4}|h{8}|h{16,32}|w{6,20}|l{3,12}|d{1,10}",
    ),
    _EntityTemplate(
        None,
        "{}|{}|'{}'|\"{}\"|`{}`|l{2,6}({}, l{1,5})|l{2,6}.{}()|['{}', |/{}/|l{2,6}_{}|= {}",
        "l{1,9}d{1,2}|l{3,12}d{1,4}|@d{1,3}|@@d{1,2}|l{1,4}d{1,2}l{2,7}|u{2,4}d{1,2}@|d{1,2}l{1,8}|"
        "0xh{2,8}|0xh{8}|0bd{4,9}|h{6,16}|@@@|d{1,2}.d{8,17}|u{20,24}|l{20,30}",
    ),
    _EntityTemplate(
        None,
        "{}|{}|Copyright (c) {}|the {}|d{1,2}. {}|- {}",
        "19d{2} @ @ @|20d{2} @ @|20d{2}-20d{2} @ @|@ @ d{1}.d{1,2}|@ d{1}.d{1} @ @|@ @ d{1,2}|"
        "@ of @ @. @|d{1,3} l{3,7} @|d{1,2} @ 20d{2}",
    ),
)

_COMMON_WORDS = "the of and a to in is on at by de la der und".split()
_PLACEHOLDER = re.compile(r"([dhlukw])\{(\d+)(?:,(\d+))?\}|@")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts and their PII spans. Some are uppercased or noisy to mimic web text."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    add_noise = rng.random() < 0.2
    text, spans = _random_filler(rng, add_noise), []
    for is_last in (False, True):
        kind, phrases, formats = rng.choice(_PII_TEMPLATES + 2 * _NON_PII_TEMPLATES)
        prefix, suffix = _render_random_format(rng, phrases).split("{}")
        if add_noise and kind in ("secret", None):
            prefix = prefix.replace(" ", _random_separator(rng, add_noise))
        value = _render_random_format(rng, formats)
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix
        # Sometimes end the text on the last value, as in a signature.
        if not is_last or rng.random() < 0.8:
            text += _random_separator(rng, add_noise) + _random_filler(
                rng, add_noise, least=1
            )
    uppercase = rng.random() < 0.1 and all(
        span.kind not in ("person", "address") for span in spans
    )
    return (text.upper() if uppercase else text), spans


def _render_random_format(rng: random.Random, formats: str) -> str:
    return _PLACEHOLDER.sub(
        lambda match: _fill_placeholder(rng, match), rng.choice(formats.split("|"))
    )


def _fill_placeholder(rng: random.Random, placeholder: re.Match) -> str:
    alphabet, min_length, max_length = placeholder.groups()
    if not alphabet:
        return _random_word(rng).title()
    length = rng.randint(int(min_length), int(max_length or min_length))
    return "".join(rng.choices(ALPHABETS[alphabet], k=length))


def _random_filler(rng: random.Random, add_noise: bool, least: int = 0) -> str:
    text = ""
    for _ in range(rng.randint(least, 3)):
        word = rng.choice([rng.choice(_COMMON_WORDS), _random_word(rng)])
        if rng.random() < 0.3:
            # Teach the model that capitalisation at the start of a sentence or line does not
            # imply a name, even next to noise symbols.
            separator = (
                _random_separator(rng, add_noise).lstrip()
                if add_noise
                else rng.choice(" \n")
            )
            word += f".{separator}{_random_word(rng).title()}"
        text += (
            word.title() if text.endswith((". ", "\n")) else word
        ) + _random_separator(rng, add_noise)
    return text


def _random_separator(rng: random.Random, add_noise: bool) -> str:
    if add_noise:
        return rng.choice(["", " "]) + rng.choice("!#$%&*|~") * rng.randint(1, 3) + " "
    return rng.choices([" ", ", ", ". ", "\n"], [12, 2, 3, 1])[0]


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))
