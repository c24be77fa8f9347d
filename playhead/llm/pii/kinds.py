"""PII kind definitions: candidate patterns, validation rules and word lists for the labelers.

Patterns use possessive quantifiers and start only at the beginning of a character run, so matching
takes linear time and constant stack space on any text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from playhead.llm.pii import gazetteers as words


class Kind(NamedTuple):
    """A kind of PII. `pattern` extracts candidates from texts passing the cheap `needs` prefilter.

    `well_formed` is a SQL predicate on a match's `value`. For a `base` kind, a match that satisfies
    it is always PII. The word lists configure the labelers; one with an empty list is skipped.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    base: bool = False
    well_formed: str | None = None
    starts: Sequence[str] = ()
    first_words: Sequence[str] = ()
    later_words: Sequence[str] = ()
    harmless: Sequence[str] = ()
    cues: Sequence[str] = ()


_DIGITS = "regexp_count(value, '[0-9]')"

_PASSES_LUHN = """
    aggregate(
        transform(regexp_extract_all(reverse(value), '[0-9]', 0), (d, i) -> int(d) * (i % 2 + 1)),
        0,
        (total, worth) -> total + if(worth > 9, worth - 9, worth)
    ) % 10 = 0"""

# IBAN checksum: move the first four characters to the end and map letters to 10-35.
_PASSES_MOD_97 = """
    aggregate(
        regexp_extract_all(substr(value, 5) || left(value, 4), '[0-9A-Z]', 0),
        0,
        (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97
    ) = 1"""

_LOOKS_RANDOM = (
    "value RLIKE '[0-9][A-Za-z]' AND size(array_distinct(split(value, ''))) >= 10"
)

KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        base=True,
        well_formed="true",
        later_words=words.MAIL_DOMAINS,
        harmless=words.ROLE_MAILBOXES,
        cues=words.MAIL_CUES,
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        base=True,
        well_formed=r"value RLIKE r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$'",
        harmless=("127.0.0.1", "0.0.0.0", "255.255.255"),
        cues=words.IP_CUES,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        base=True,
        well_formed=f"{_DIGITS} BETWEEN 14 AND 19 AND {_PASSES_LUHN}",
        starts=words.CARD_PREFIXES,
        cues=words.CARD_CUES,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        well_formed=f"{_DIGITS} BETWEEN 10 AND 15",
        starts=[f"+{code}" for code in words.CALLING_CODES],
        cues=words.PHONE_CUES,
    ),
    Kind(
        "local_phone",
        r"[(0-9](?<![0-9].)(?:[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[1-9](?:[ .][0-9]{2}){4})\b",
        well_formed=r"value RLIKE r'^(?:\(?[2-9]|0[1-9][ .])'",
        cues=words.PHONE_CUES,
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        well_formed=_LOOKS_RANDOM,
        starts=words.TOKEN_PREFIXES,
        cues=words.SECRET_CUES,
    ),
    Kind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        well_formed=_PASSES_MOD_97,
        starts=words.IBAN_COUNTRIES,
        cues=words.BANK_CUES,
    ),
    Kind(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}\b",
        well_formed="value RLIKE '^(?!000|666|9)...-(?!00)..-(?!0000)'",
        cues=words.SSN_CUES,
    ),
    Kind(
        "birth_date",
        r"[0-9](?<![0-9].)(?:[0-9]?[./][0-9]{1,2}[./][0-9]{4}|[0-9]{3}-[01][0-9]-[0-3][0-9])\b",
        cues=words.BIRTH_CUES,
    ),
    Kind(
        "address",
        r"[0-9](?<![0-9].)[0-9]{0,4}+ (?:\p{Lu}\p{Ll}++ ){1,3}"
        rf"(?:{'|'.join(words.STREET_TYPES)})\b",
        well_formed="value RLIKE '^[1-9]'",
        later_words=words.STREET_NAMES,
        cues=words.ADDRESS_CUES,
    ),
    # Match two capitalised words, unless the first is a salutation or precedes a full name.
    Kind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?=\p{Lu})"
        r"(?<!\b(?:Dear|Mr|Mrs|Ms|Dr|Herr|Frau|Madame|Monsieur) )"
        rf"(?!(?iu:{'|'.join(words.GIVEN_NAMES)}) \p{{Lu}})\p{{Lu}}\p{{Ll}}++",
        needs="",
        first_words=words.GIVEN_NAMES,
        later_words=words.SURNAMES,
        harmless=words.NON_PERSON_WORDS,
        cues=words.NAME_CUES,
    ),
)
