"""Word-level finite automata for matching license templates.

A template is license text with markup from the SPDX matching guidelines: ``<<beginOptional>>`` and
``<<endOptional>>`` delimit optional regions, which may be nested, and ``<<var;...>>`` marks replaceable text.
A variable takes ``words=1-8`` to match any one to eight words, or ``match=a|b`` to match one of the listed words.
Matching ignores case, punctuation and line breaks; all other words must match the template exactly.
"""

import re
from collections.abc import Iterator, Sequence

from linetally.llm.support.words import ALPHANUMERIC_TABLE

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r"var;(?:name=[^;]*;)?(?:words=(\d+)-(\d+)|match=([\w|]+))")


def words_in(text: bytes) -> list[bytes]:
    return text.translate(ALPHANUMERIC_TABLE).split()


class Template:
    """A bit-parallel NFA with one state before each template word and a final accepting state.

    State sets are stored as integer bitmasks, so all active states consume a word in a single step.
    """

    def __init__(self, label: str, markup: str):
        self.label = label
        self.mandatory: list[bytes] = []
        self._accepting, self._any_word = 1, 0
        self._expecting: dict[bytes, int] = {}
        self._skips: list[tuple[int, int]] = []
        optional_starts: list[int] = []
        for index, part in enumerate(_MARKUP.split(markup)):
            if index % 2 == 0:
                self._add_wording(part, mandatory=not optional_starts)
            elif part == "beginOptional":
                optional_starts.append(self._accepting)
            elif part == "endOptional" and optional_starts:
                self._skips.append((optional_starts.pop(), self._accepting))
            elif variable_match := _VARIABLE.fullmatch(part):
                self._add_variable(*variable_match.groups())
            else:
                raise ValueError(f"template {label}: unexpected <<{part}>>")
        if optional_starts or not self.mandatory:
            raise ValueError(
                f"template {label}: an optional region is left open, or no word is mandatory"
            )
        self._skips.sort()
        self.required = frozenset(self.mandatory)

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield non-overlapping leftmost-longest matches as ``(start, end)`` word offsets."""
        initial_states, last_end = self._after_skips(1), 0
        start_words = {
            word for word, states in self._expecting.items() if states & initial_states
        }
        for start, word in enumerate(words):
            if (
                word in start_words or initial_states & self._any_word
            ) and start >= last_end:
                if match_end := self._longest_match(words, start, initial_states):
                    yield start, (last_end := match_end)

    def _longest_match(
        self, words: Sequence[bytes], position: int, states: int
    ) -> int | None:
        end = None
        while states and position < len(words):
            states = self._after_skips(
                (states & (self._expecting.get(words[position], 0) | self._any_word))
                << 1
            )
            position += 1
            if states & self._accepting:
                end = position
        return end

    def _after_skips(self, states: int) -> int:
        """Return the epsilon closure of ``states``. Skips only point forward, so one pass in sorted order suffices."""
        for source, target in self._skips:
            if states & source:
                states |= target
        return states

    def _add_wording(self, text: str, mandatory: bool) -> None:
        for word in words_in(text.encode()):
            self._add_state([word])
            if mandatory:
                self.mandatory.append(word)

    def _add_variable(
        self, min_words: str | None, max_words: str | None, alternatives: str | None
    ) -> None:
        if alternatives:
            self._add_state(words_in(alternatives.encode()))
            return
        exit_state = self._accepting << int(max_words)
        for count in range(int(max_words)):
            if count >= int(min_words):
                self._skips.append((self._accepting, exit_state))
            self._any_word |= self._accepting
            self._add_state([])

    def _add_state(self, words: list[bytes]) -> None:
        for word in words:
            self._expecting[word] = self._expecting.get(word, 0) | self._accepting
        self._accepting <<= 1
