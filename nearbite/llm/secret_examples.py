"""Synthetic labelled examples for the secret tagger. All credentials are randomly generated; none are real.

Corpora have no labels for secrets, and pattern-based labels would only teach a model those patterns. Instead, synthetic
secrets in common formats and benign lookalikes (hard negatives) are injected into corpus passages and small files.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# In a template, <name:low-high> expands to between low and high random characters from the named alphabet.
_ALPHABETS = {
    "any": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "digit": digits,
    "hex": digits + "abcdef",
    "lower": ascii_lowercase,
    "password": ascii_letters + 2 * digits + "!#$%*@",
    "upper": ascii_uppercase + digits,
    "url": ascii_letters + digits + "-_",
}
_PLACEHOLDER = re.compile(r"<(\w+):(\d+)-(\d+)>")

# Values that are secrets in any context.
_KEY_TEMPLATES = (
    "AKIA<upper:16-16>",
    "AIza<url:35-35>",
    "ghp_<any:36-36>",
    "glpat-<any:20-20>",
    "sk-<any:32-48>",
    "sk_live_<any:24-24>",
    "xoxb-<digit:11-12>-<digit:11-12>-<any:24-24>",
    "eyJ<any:17-33>.eyJ<any:24-60>.<url:43-43>",
    "<hex:32-64>",
    "<any:28-48>",
)
# Values that are secrets when they appear in one of the config templates below.
_SECRET_VALUE_TEMPLATES = (
    "<password:8-18>",
    "<any:8-24>",
    "<lower:5-9><digit:2-4>",
    "<base64:22-42>==",
    "<hex:16-31>",
)
_SECRET_CONFIG_TEMPLATES = (
    'password = "{}"',
    "password: {}",
    "passwd={}",
    "pwd={}",
    "passphrase: {}",
    "DB_PASS={}",
    "export SECRET_KEY='{}'",
    '"client_secret": "{}",',
    "private_key: {}",
    "api_key = '{}'",
    "X-Api-Key: {}",
    'token = "{}"',
    "credential => '{}'",
    "Authorization: Bearer {}",
    "--password {}",
    "my password is {}",
    "the access key is {}",
)
# Non-secret values such as numbers, addresses and names, and the config templates they appear in.
_BENIGN_VALUE_TEMPLATES = (
    "<digit:1-18>",
    "<digit:16-16>",
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "+<digit:1-2> (<digit:3-3>) <digit:3-3>-<digit:4-4>",
    "20<digit:2-2>-0<digit:1-1>-1<digit:1-1>T1<digit:1-1>:3<digit:1-1>:00Z",
    "<lower:2-14>.<digit:2-2>@<lower:4-6><digit:0-1>.example.com",
    "https://<lower:4-9>.example.org/<lower:2-8>/<digit:2-6>?page=<digit:1-2>",
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "v<digit:1-2>.<digit:1-2>.<digit:1-2>",
    "#<hex:6-6>",
    "<lower:3-8><digit:1-3>",
    "<lower:3-30>",
    "get<upper:1-1><lower:3-8>From<upper:1-1><lower:3-8>",
    "/usr/<lower:3-6>/<lower:3-9>_<lower:3-6>.txt",
)
_BENIGN_CONFIG_TEMPLATES = (
    'name = "{}"',
    "host: {}",
    "version={}",
    '"id": "{}",',
    "export HOME='{}'",
    "--output {}",
)
_BENIGN_PHRASES = (
    "the password is required",
    "reset your password today",
    "a token of thanks",
    "the secret is patience",
    "the key is under the mat",
    "password = None",
    "token = read_token()",
    "api_key: ${API_KEY}",
    "Version 2.0.",
)


class Example(NamedTuple):
    """A text with the (start, end) span of each secret, in code points."""

    text: str
    spans: list[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples, most built from a short excerpt of ``passages``, which must not contain secrets."""
    rng = random.Random(seed)
    for _ in range(count):
        is_prose = bool(passages) and rng.random() < 0.7
        words = rng.choice(passages).split() if is_prose else []
        start = rng.randrange(len(words) + 1)
        parts = [Example(word, []) for word in words[start : start + 12]]
        for _ in range(rng.randint(1, 2 if is_prose else 4)):
            parts.insert(
                rng.randrange(len(parts) + 1),
                (
                    _make_secret_example(rng)
                    if rng.random() < 0.5
                    else _make_benign_example(rng)
                ),
            )
        yield _join_examples(parts, " " if is_prose else "\n")


def _make_secret_example(rng: random.Random) -> Example:
    is_standalone = rng.random() < 0.3
    value = _fill_template(
        rng.choice(
            _KEY_TEMPLATES
            if is_standalone or rng.random() < 0.4
            else _SECRET_VALUE_TEMPLATES
        ),
        rng,
    )
    prefix, suffix = (
        ("", "") if is_standalone else rng.choice(_SECRET_CONFIG_TEMPLATES).split("{}")
    )
    return Example(prefix + value + suffix, [(len(prefix), len(prefix) + len(value))])


def _make_benign_example(rng: random.Random) -> Example:
    if rng.random() < 0.2:
        return Example(rng.choice(_BENIGN_PHRASES), [])
    config_template = (
        rng.choice(_BENIGN_CONFIG_TEMPLATES) if rng.random() < 0.4 else "{}"
    )
    return Example(
        config_template.format(
            _fill_template(rng.choice(_BENIGN_VALUE_TEMPLATES), rng)
        ),
        [],
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _join_examples(parts: Sequence[Example], separator: str) -> Example:
    spans, offset = [], 0
    for part in parts:
        spans += [(offset + start, offset + end) for start, end in part.spans]
        offset += len(part.text) + len(separator)
    return Example(separator.join(part.text for part in parts), spans)
