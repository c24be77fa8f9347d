"""Word classes used by the grammar, and the built-in English lexicon."""

from collections.abc import Mapping
from enum import IntEnum, auto


class Symbol(IntEnum):
    """The transducer alphabet. `ATTACK` is only emitted by transducers, never read from text."""

    OTHER = 0
    INSULT = auto()
    PROFANITY = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    SELF = auto()
    NEGATION = auto()
    CONTRAST = auto()
    REPORT = auto()
    QUOTE = auto()
    ATTACK = auto()


WORDS = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch braindead clown clowns coward creep cretin
        degenerate dimwit disgusting dumb dumbass filth fool fools freak halfwit idiot idiotic
        idiots imbecile jerk loser losers lowlife moron moronic morons pathetic prick repulsive scum
        scumbag stupid trash ugly vermin vile worthless
    """,
    Symbol.PROFANITY: "crap damn fuck fucking goddamn shit shitty",
    Symbol.INTENSIFIER: "absolute absolutely complete really such total totally utter very",
    Symbol.INTENT: "will i'll we'll gonna going shall should want",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    Symbol.TARGET: "you you're your yourself yourselves him her them he's she's they're",
    Symbol.SELF: "i i'm myself",
    Symbol.NEGATION: """
        not never neither nobody isn't aren't wasn't weren't ain't don't doesn't didn't won't
        wouldn't shouldn't can't cannot
    """,
    Symbol.CONTRAST: "but however yet though ,",
    Symbol.REPORT: """
        said says wrote writes told claimed claims called quoted reported alleged shouted tweeted
    """,
    Symbol.QUOTE: '" “ ” „ « »',
}

BUILT_IN_LEXICON = {
    word: symbol for symbol, words in WORDS.items() for word in words.split()
}

STEM_LENGTHS = (8, 7, 6, 5, 4)
STEM_MARK = "*"


def expand_terms(*words: str) -> list[str]:
    """Return the learnable terms for `words`: the exact words, then their stems, longest first."""
    stems = [
        word[:n] + STEM_MARK for n in STEM_LENGTHS for word in words if n < len(word)
    ]
    return [*words, *stems]


def classify(word: str, learned_weights: Mapping[str, float]) -> tuple[Symbol, float]:
    """Return a word's symbol and weight, using the most specific learned insult term, if any."""
    symbol = BUILT_IN_LEXICON.get(word, Symbol.OTHER)
    if symbol is Symbol.OTHER:
        for term in expand_terms(word):
            if term in learned_weights:
                return Symbol.INSULT, learned_weights[term]
    return symbol, learned_weights.get(word, 1.0)
