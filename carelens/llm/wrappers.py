"""Wrapper induction: infer a site's template as a union-free regular expression (Crescenzi, Mecca and Merialdo, 2001).

The wrapper is initialised from the first page and generalised at each mismatch with later pages. A text mismatch
creates a data field. A tag mismatch is first tried as a repetition of the terms just matched, which creates a repeated
group. Otherwise, the unmatched part of the wrapper or page becomes optional.
"""

from collections import Counter
from collections.abc import Iterator

from carelens.llm.html_tokens import TEXT

_MAX_GROUP_LENGTH = 8


class Term:
    """An element or text node in a wrapper. `terms` match an element's children; `loops` are ranges that repeat."""

    def __init__(self, symbol: str, is_optional: bool = False) -> None:
        self.symbol = symbol
        self.is_optional = is_optional
        self.terms: list[Term] = []
        self.loops: set[tuple[int, int]] = set()
        self.visits = 0
        self.values: Counter[str] = Counter()

    def align(self, nodes: list) -> list["Term"]:
        """Return the matching term for each child node, generalising the wrapper in place as needed."""
        symbols = [node[0] for node in nodes]
        matched = []
        term_index = 0
        for symbol_index, symbol in enumerate(symbols):
            if term_index == len(self.terms) or self.terms[term_index].symbol != symbol:
                term_index = self._resolve(term_index, symbols, symbol_index)
            matched.append(self.terms[term_index])
            term_index += 1
        self._skip(term_index, len(self.terms))
        self.visits += 1
        return matched

    def _resolve(self, term_index: int, symbols: list[str], symbol_index: int) -> int:
        """Resolve a mismatch and return the term index at which matching resumes."""
        symbol, terms = symbols[symbol_index], self.terms
        for start, stop in sorted(self.loops, reverse=True):
            if start < term_index <= stop and terms[start].symbol == symbol:
                self._skip(term_index, stop)
                return start
        for start in reversed(
            range(max(0, term_index - _MAX_GROUP_LENGTH), term_index)
        ):
            if terms[start].symbol == symbol and self._is_square(
                start, term_index, symbols, symbol_index
            ):
                self.loops.add((start, term_index))
                return start
        for next_index in range(term_index + 1, len(terms)):
            if terms[next_index].symbol == symbol:
                self._skip(term_index, next_index)
                return next_index
        terms.insert(
            term_index,
            Term(symbol, is_optional=self.visits > 0 or term_index < len(terms)),
        )
        self.loops = {
            (start + (start >= term_index), stop + (stop > term_index))
            for start, stop in self.loops
        }
        return term_index

    def _is_square(self, start: int, stop: int, symbols: list[str], index: int) -> bool:
        """Check that the symbols from `index` repeat `terms[start:stop]`, and no loop partially overlaps that range."""
        if any(a < start < b < stop or start < a < stop < b for a, b in self.loops):
            return False
        for pos in range(start, stop):
            term, match_start = self.terms[pos], index
            while symbols[index : index + 1] == [term.symbol] and (
                index == match_start or (pos, pos + 1) in self.loops
            ):
                index += 1
            if index == match_start and not term.is_optional:
                return False
        return True

    def _skip(self, start: int, stop: int) -> None:
        for term in self.terms[start:stop]:
            term.is_optional = True

    def __str__(self) -> str:
        """Render the expression: `<tag>...</>` elements, `(...)+`, `(...)?`, quoted constants and `#text` fields."""
        if self.symbol == TEXT:
            pattern = repr(next(iter(self.values))) if len(self.values) == 1 else TEXT
        else:
            pattern = f"<{self.symbol}>{''.join(self._spell_terms())}</>"
        return f"({pattern})?" if self.is_optional else pattern

    def _spell_terms(self) -> Iterator[str]:
        for pos, term in enumerate(self.terms):
            yield "(" * sum(start == pos for start, _ in self.loops)
            yield str(term)
            yield ")+" * sum(stop == pos + 1 for _, stop in self.loops)
