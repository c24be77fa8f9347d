"""License signature rules. See `rules.txt` for the built-in rules and the file format."""

import re
from pathlib import Path
from typing import NamedTuple

BASE, DENIAL = "base", "denial"

# Confidence for each kind of evidence, ordered from lowest to highest priority.
CONFIDENCE = {
    BASE: 0.6,
    "notice": 0.5,
    "family": 0.7,
    "name": 0.9,
    "url": 0.95,
    "text": 0.95,
    "tag": 1.0,
    DENIAL: 0.0,
}

SHORTHANDS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "SPDX": "spdx license identifier",
    "LATER": "(?:of the license )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "CC": "(?:cc|creative commons|creativecommons org licenses)",
    "GAP": "(?:[^ ]+ ){0,8}?",
}


class Rule(NamedTuple):
    """A regex over normalised text, evaluated only if one of its `keywords` occurs as a word."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the `rules.txt` format and return them highest priority first."""
    rules = []
    for line in text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, kind, keywords, pattern = (
                field.strip() for field in line.split(";")
            )
            expanded = re.sub(
                "|".join(SHORTHANDS), lambda match: SHORTHANDS[match[0]], pattern
            )
            rules.append(Rule(label, kind, tuple(keywords.split()), expanded))
    return sorted(rules, key=lambda rule: -list(CONFIDENCE).index(rule.kind))


def built_in_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        Path(__file__).with_name("rules.txt").read_text(encoding="utf-8")
    )
