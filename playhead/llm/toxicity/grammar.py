"""Weighted finite-state transducers for abusive clauses, and their composition.

A transducer maps a state and an input symbol to a next state, an output symbol and a weight. Each
consumes the previous one's output, and their weights are multiplied. The first two detect attacks,
and the rest reweight them by context. A clause's score is the sum of its attack weights.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence

from playhead.llm.toxicity.lexicon import Symbol

START = None
Arc = tuple[Hashable, Symbol, float]
Transducer = Callable[[Hashable, Symbol], Arc]

# Scope of each marker, as the number of following words it affects.
INTENT_REACH = 3
OBJECT_REACH = 3
TARGET_REACH = 4
NEGATION_REACH = 4


def insult(emphatic: bool | None, symbol: Symbol) -> Arc:
    """Emit an attack for an insult, upweighted after an intensifier; profanity has a low weight."""
    if symbol is Symbol.INSULT:
        return True, Symbol.ATTACK, 1.5 if emphatic else 1.0
    if symbol is Symbol.PROFANITY:
        return True, Symbol.ATTACK, 0.3
    return symbol is Symbol.INTENSIFIER or START, symbol, 1.0


def threat(state: tuple | None, symbol: Symbol) -> Arc:
    """Emit an attack for a harm verb whose object is a person, upweighted if intent is stated."""
    expected, weight, reach = state or (None, 1.0, 0)
    if symbol is Symbol.TARGET and expected is Symbol.TARGET:
        return START, Symbol.ATTACK, weight
    if symbol is Symbol.HARM:
        return (
            (Symbol.TARGET, 3.0 if expected is Symbol.HARM else 0.7, OBJECT_REACH),
            symbol,
            1.0,
        )
    if symbol is Symbol.INTENT:
        return (Symbol.HARM, 1.0, INTENT_REACH), symbol, 1.0
    in_scope = reach > 1 and symbol is not Symbol.CONTRAST
    return (expected, weight, reach - 1) if in_scope else START, symbol, 1.0


def target(state: tuple | None, symbol: Symbol) -> Arc:
    """Upweight attacks that closely follow their target, and downweight self-directed ones."""
    if symbol in (Symbol.TARGET, Symbol.SELF):
        return (2.0 if symbol is Symbol.TARGET else 0.4, TARGET_REACH), symbol, 1.0
    # A person mentioned before a harm verb is its subject, not its target.
    factor, reach = state if state and symbol is not Symbol.HARM else (1.0, 0)
    weight = factor if symbol is Symbol.ATTACK else 1.0
    return (factor, reach - 1) if reach > 1 else START, symbol, weight


def negation(reach: int | None, symbol: Symbol) -> Arc:
    """Downweight attacks in a negation's scope, which a contrast or second negation ends early."""
    if symbol is Symbol.NEGATION and not reach:
        return NEGATION_REACH, symbol, 1.0
    if symbol in (Symbol.NEGATION, Symbol.CONTRAST) or not reach:
        return START, symbol, 1.0
    return reach - 1 or START, symbol, 0.1 if symbol is Symbol.ATTACK else 1.0


def reported_speech(within: Symbol | None, symbol: Symbol) -> Arc:
    """Downweight attacks inside quotation marks or after a reporting verb."""
    if symbol is Symbol.QUOTE:
        return START if within is Symbol.QUOTE else symbol, symbol, 1.0
    if symbol is Symbol.REPORT:
        return within or symbol, symbol, 1.0
    return within, symbol, 0.2 if within and symbol is Symbol.ATTACK else 1.0


CASCADE = (insult, threat, target, negation, reported_speech)


class Grammar:
    """Transducers composed into a single transition table over their reachable state tuples."""

    def __init__(self, cascade: Sequence[Transducer] = CASCADE):
        states = [(START,) * len(cascade)]
        state_ids = {states[0]: 0}
        self.arcs: list[list[tuple[int, float]]] = []
        while len(self.arcs) < len(states):
            arcs = []
            for symbol in Symbol:
                next_state, attack_weight = _compose_arc(
                    cascade, states[len(self.arcs)], symbol
                )
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append((state_ids[next_state], attack_weight))
            self.arcs.append(arcs)

    def weigh(self, clause: Iterable[tuple[Symbol, float]]) -> float:
        """Return the total attack weight of a clause, given one `(symbol, weight)` per word."""
        state, total = 0, 0.0
        for symbol, word_weight in clause:
            state, attack_weight = self.arcs[state][symbol]
            total += attack_weight * word_weight
        return total


def _compose_arc(cascade: Sequence[Transducer], states: tuple, symbol: Symbol) -> tuple:
    next_states, arc_weight = [], 1.0
    for transducer, state in zip(cascade, states, strict=True):
        state, symbol, weight = transducer(state, symbol)
        next_states.append(state)
        arc_weight *= weight
    return tuple(next_states), arc_weight if symbol is Symbol.ATTACK else 0.0
