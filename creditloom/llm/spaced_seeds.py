"""Spaced seed masks over word positions, and seed sets that guarantee a match within a substitution limit."""

from dataclasses import dataclass
from functools import cache
from itertools import combinations

# Candidate covers kept per window for each of two rankings: fewest seeds and lowest random hit cost.
_MAX_COVERS_PER_KIND = 8

# A mask and its starting word offset within a window.
Placement = tuple[str, int]


def match_positions(mask: str, start: int = 0) -> list[int]:
    """Return the mask's match positions (``#``), offset by ``start``. Wildcard positions (``-``) are skipped."""
    return [start + i for i, char in enumerate(mask) if char == "#"]


def random_hit_cost(mask: str) -> float:
    """Estimate a mask's relative random hit rate: 1 for six match positions, quadrupling for each one fewer."""
    return 4.0 ** (6 - mask.count("#"))


@cache
def _find_minimal_covers(
    placements: tuple[Placement, ...], length: int, substitutions: int
) -> list[tuple[int, ...]]:
    """Find minimal sets of placement indices in which at least one placement matches for any substitution pattern."""
    position_sets = [set(match_positions(*placement)) for placement in placements]
    patterns = combinations(range(length), substitutions)
    match_sets = sorted(
        (
            {
                i
                for i, positions in enumerate(position_sets)
                if positions.isdisjoint(pattern)
            }
            for pattern in patterns
        ),
        key=len,
    )
    covers, frontier = [], {frozenset()}
    while frontier:
        next_frontier = set()
        for candidate in sorted(frontier, key=sorted):
            if not any(cover <= candidate for cover in covers):
                uncovered = next(
                    (
                        matches
                        for matches in match_sets
                        if candidate.isdisjoint(matches)
                    ),
                    None,
                )
                covers += [candidate] if uncovered is None else []
                next_frontier.update(candidate | {i} for i in uncovered or ())
        frontier = next_frontier
    covers_by_cost = sorted(
        covers, key=lambda cover: sum(random_hit_cost(placements[i][0]) for i in cover)
    )
    return sorted(
        {
            tuple(sorted(cover))
            for ranking in (covers, covers_by_cost)
            for cover in ranking[:_MAX_COVERS_PER_KIND]
        }
    )


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks guaranteed to detect every such overlap.

    An overlap is a run of ``window`` words with at most ``substitutions`` mismatches. A shorter item is treated as
    a single window of its own length and allows one substitution per ``words_per_substitution`` words.
    """

    masks: tuple[str, ...] = ("#--#--#--#", "####-##", "###-#--##")
    window: int = 13
    substitutions: int = 2
    words_per_substitution: int = 7

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window or self.words_per_substitution < 2:
            raise ValueError("An overlap must have fewer substitutions than words")
        if not self.covers(self.window):
            raise ValueError(
                f"The masks can miss {self.window} words with {self.substitutions} substitutions"
            )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of this length."""
        return min(
            self.substitutions,
            length if length == self.window else length // self.words_per_substitution,
        )

    def placements(self, length: int) -> tuple[Placement, ...]:
        """Return all mask placements in a window. Short windows are split into ``tolerance + 1`` interleaved masks."""
        if length == self.window:
            return tuple(
                (mask, start)
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            )
        stride = self.tolerance(length) + 1
        return tuple(
            (("-" * (stride - 1)).join("#" * len(range(start, length, stride))), start)
            for start in range(stride)
        )

    def covers(self, length: int) -> list[tuple[int, ...]]:
        """Return sets of indices into :meth:`placements`, each sufficient to detect every overlap with a window."""
        return _find_minimal_covers(
            self.placements(length), length, self.tolerance(length)
        )
